"""How long landed prices keep changing after their date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.parsing import BAR_MEASURES
from tickerlake.operators.bars import normalize_bars


def _utc_day(moment: str) -> Column:
    """Days from 1970-01-01 to the UTC date of a timestamp, in any session time zone."""
    return F.floor(F.unix_seconds(moment) / 86_400)


def price_settling(bars: DataFrame) -> DataFrame:
    """Per lag in days, how many (ticker, fecha) got their lasting figures then.

    A key settles with the first complete bar from which on all its bars agree;
    ``unrevised`` counts the keys whose first bar was that one.  Dates before a
    ticker's first fetch are left out, since only its back-fill brings them.
    ``settled_share`` is the share of all keys settled at this lag or sooner.
    Bars without a ticker or a valid date take no part.  Repeated rows change
    nothing: they stand side by side in a key's order and agree.
    """
    since = bars.groupBy("ticker").agg(F.min(_utc_day("fetched_at")).alias("since"))
    figures = F.struct(*BAR_MEASURES)
    landed = normalize_bars(bars).join(since, "ticker").where(F.unix_date("fecha") >= F.col("since"))
    deliveries = landed.select("ticker", "fecha", "fetched_at", "fetch_id", figures.alias("figures"))
    in_order = Window.partitionBy("ticker", "fecha").orderBy("fetched_at", "fetch_id", "figures")
    # The first bar differs from the null before it.
    changes = deliveries.withColumn("before", F.lag("figures").over(in_order)).where("not figures <=> before")
    keys = changes.groupBy("ticker", "fecha").agg(F.max("fetched_at").alias("settled_at"), F.count("*").alias("versions"))
    lags = keys.groupBy((_utc_day("settled_at") - F.unix_date("fecha")).cast("int").alias("lag_days")).agg(
        F.count_if(F.col("versions") == 1).alias("unrevised"), F.count_if(F.col("versions") > 1).alias("revised")
    )
    # One row per lag is left, so a single task can add them up.
    counted = F.sum(F.col("unrevised") + F.col("revised"))
    share = counted.over(Window.orderBy("lag_days")) / counted.over(Window.partitionBy())
    return lags.withColumn("settled_share", share)
