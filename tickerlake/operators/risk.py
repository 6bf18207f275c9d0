"""Risk figures of assets, and indexes of asset classes, over whole price histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asset_risk_report(prices: DataFrame, index: str) -> DataFrame:
    """One row per ticker: return, volatility, worst fall and sensitivity to ``index``.

    Closes of 0 or less take no part.  Histories are ordered per ticker, whose
    size is bounded by the calendar; the index's returns meet those of the
    others on the date.
    """
    by_day = Window.partitionBy("ticker").orderBy("fecha")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    daily = prices.where("close > 0").select(
        "ticker",
        "fecha",
        "close",
        (F.col("close") / F.lag("close").over(by_day) - 1).alias("change"),
        (F.col("close") / F.max("close").over(so_far) - 1).alias("fall"),
    )
    market = daily.where((F.col("ticker") == index) & F.col("change").isNotNull())
    both = daily.join(market.select("fecha", F.col("change").alias("market")), "fecha", "left")
    variance = F.var_samp(F.when(F.col("change").isNotNull(), F.col("market")))
    return both.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("days"),
        (F.max_by("close", "fecha") / F.min_by("close", "fecha") - 1).alias("total_return"),
        F.stddev_samp("change").alias("volatility"),
        F.min("fall").alias("max_drawdown"),
        F.when(variance > 0, F.covar_samp("change", "market") / variance).alias("beta"),
    )


def asset_class_index(prices: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per asset_type and date with returns: assets, class_return and level.

    ``class_return`` is the plain mean of the class's daily returns, each from
    the ticker's previous close whatever the gap, and ``level`` compounds it
    from 100.  Closes of 0 or less take no part.  A ticker listed several times
    has the least of its types; one without a type is ``unknown``.
    """
    types = catalog.groupBy("ticker").agg(F.min("asset_type").alias("asset_type"))
    before = F.lag("close").over(Window.partitionBy("ticker").orderBy("fecha"))
    daily = prices.where("close > 0").select("ticker", "fecha", (F.col("close") / before - 1).alias("change"))
    classes = (
        daily.where("change is not null")
        .join(types, "ticker", "left")
        .groupBy(F.coalesce("asset_type", F.lit("unknown")).alias("asset_type"), "fecha")
        .agg(F.count(F.lit(1)).alias("assets"), F.avg("change").alias("class_return"))
    )
    # Returns exceed -1, so their product is the exponential of a sum of logarithms.
    growth = F.sum(F.log1p("class_return")).over(Window.partitionBy("asset_type").orderBy("fecha"))
    return classes.withColumn("level", 100 * F.exp(growth))


def _monthly_moves(table: DataFrame, key: str, value: str) -> DataFrame:
    """Last ``value`` of each ``key`` and month, and the one of the month before where there is one."""
    month = F.year("fecha") * 12 + F.month("fecha")
    last = table.where(F.col(value).isNotNull()).groupBy(key, month.alias("month")).agg(F.max_by(value, "fecha").alias("last"))
    by_month = Window.partitionBy(key).orderBy("month")
    follows = F.lag("month").over(by_month) == F.col("month") - 1
    return last.withColumn("before", F.when(follows, F.lag("last").over(by_month))).where("before is not null")


def indicator_links(prices: DataFrame, macro: DataFrame, catalog: DataFrame, least_months: int = 12) -> DataFrame:
    """Correlation of every asset class's monthly return with every indicator's monthly change.

    Returns asset_type, series_id, the months in which both moved from the
    month before, and their correlation: null below ``least_months`` or when
    one side always moved alike.  A month without a value is not filled.
    Histories are reduced to months before they meet.
    """
    classes = _monthly_moves(asset_class_index(prices, catalog), "asset_type", "level")
    series = _monthly_moves(macro, "series_id", "valor")
    gains = classes.select("asset_type", "month", (F.col("last") / F.col("before") - 1).alias("gain"))
    changes = series.select("series_id", "month", (F.col("last") - F.col("before")).alias("change"))
    varied = (F.min("gain") < F.max("gain")) & (F.min("change") < F.max("change"))
    # corr() divides by zero when a side does not vary.
    correlation = F.try_divide(F.covar_pop("gain", "change"), F.stddev_pop("gain") * F.stddev_pop("change"))
    # Rounding can take a perfect correlation just past 1.
    correlation = F.when(F.abs(correlation) > 1, F.signum(correlation)).otherwise(correlation)
    return (
        gains.join(changes, "month")
        .groupBy("asset_type", "series_id")
        .agg(
            F.count(F.lit(1)).alias("months"),
            F.when((F.count(F.lit(1)) >= least_months) & varied, correlation).alias("correlation"),
        )
    )
