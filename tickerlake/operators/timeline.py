"""How values stood over time: versions of revised values, and newest records month by month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.operators.latest import latest_per_key, newest_per_key

METRIC = ["metric_type", "metric_key"]


def value_versions(deliveries: DataFrame, keys: Sequence[str], value: str, order_by: Sequence[str]) -> DataFrame:
    """Each value that a key has had, with the span of time in which it applied.

    ``deliveries`` holds a key's values in the order of ``order_by``, whose
    first column is the time.  Repeats of the value before form one version
    with it (null equals null); a value that returns after another is a new
    version.  Returns the keys, version (from 1), the value, valid_from and
    valid_to (null for the current version).
    """
    in_order = Window.partitionBy(*keys).orderBy(*order_by, value)
    before = F.lag(F.struct(value)).over(in_order)
    starts = deliveries.withColumn("__before", before).where(
        F.col("__before").isNull() | ~F.col(f"__before.{value}").eqNullSafe(F.col(value))
    )
    time = order_by[0]
    return starts.select(
        *keys,
        F.row_number().over(in_order).cast("long").alias("version"),
        value,
        F.col(time).alias("valid_from"),
        F.lead(time).over(in_order).alias("valid_to"),
    )


def _metric(rows: DataFrame, kind: str, key: str, value: str, secondary: str | None = None) -> DataFrame:
    return rows.select(
        F.lit(kind).alias("metric_type"),
        F.col(key).alias("metric_key"),
        "month",
        "fecha",
        F.col(value).alias("value"),
        (F.col(secondary) if secondary else F.lit(None).cast("double")).alias("secondary_value"),
    )


def newest_by_month(prices: DataFrame, macro: DataFrame, rates: DataFrame) -> DataFrame:
    """Each metric's newest record within every month that has one, whole and with its own date.

    Ties of an exchange house on a date go to the greater rate, then the greater gap.
    """
    month = F.trunc("fecha", "month").alias("month")
    closes = newest_per_key(prices.select("ticker", month, "fecha", "close"), ["ticker", "month"], "fecha", ["close"])
    values = macro.select("series_id", month, "fecha", "valor").where(F.col("valor").isNotNull())
    values = newest_per_key(values, ["series_id", "month"], "fecha", ["valor"])
    sold = rates.select("casa", month, "fecha", "venta", "brecha_pct").where(F.col("venta").isNotNull())
    order = [F.desc("fecha"), F.desc("venta"), F.desc_nulls_last("brecha_pct")]
    sold = latest_per_key(sold, ["casa", "month"], order)
    return (
        _metric(closes, "price", "ticker", "close")
        .unionByName(_metric(values, "macro", "series_id", "valor"))
        .unionByName(_metric(sold, "fx", "casa", "venta", "brecha_pct"))
    )


def month_by_month(newest: DataFrame, last_month: Column) -> DataFrame:
    """The record in force at the end of every month, from a metric's first month to ``last_month``.

    A month without a record of its own keeps the one before.  change_pct
    compares with the month before; it is null in the first month and after 0.
    """
    by_month = Window.partitionBy(*METRIC).orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), last_month)
    carried = newest.withColumn("until", until).withColumn(
        "month", F.explode(F.sequence("month", "until", F.expr("interval 1 month")))
    )
    before = F.lag("value").over(by_month)
    return carried.select(
        F.last_day("month").alias("month_end"),
        *METRIC,
        "fecha",
        "value",
        "secondary_value",
        F.when(before != 0, (F.col("value") / before - 1) * 100).alias("change_pct"),
    )


def compare_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every metric of two snapshots with what changed between them.

    ``status`` is added, removed, moved (another date), revised (same date,
    another value) or same.
    """
    columns = [*METRIC, "fecha", "value", F.lit(True).alias("there")]
    old, new = before.select(*columns).alias("old"), after.select(*columns).alias("new")
    change = F.when(F.col("old.value") != 0, (F.col("new.value") / F.col("old.value") - 1) * 100)
    status = (
        F.when(F.col("old.there").isNull(), "added")
        .when(F.col("new.there").isNull(), "removed")
        .when(~F.col("old.fecha").eqNullSafe(F.col("new.fecha")), "moved")
        .when(~F.col("old.value").eqNullSafe(F.col("new.value")), "revised")
        .otherwise("same")
    )
    return old.join(new, METRIC, "full_outer").select(
        *METRIC,
        status.alias("status"),
        F.col("old.fecha").alias("old_fecha"),
        F.col("new.fecha").alias("new_fecha"),
        F.col("old.value").alias("old_value"),
        F.col("new.value").alias("new_value"),
        change.alias("change_pct"),
    )
