"""Gaps in the price history that landed bars could not fill."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.parsing import bar_date, is_complete_bar


def refetch_plan(bars: DataFrame, prices: DataFrame) -> DataFrame:
    """Date ranges per ticker whose every delivery was incomplete.

    Missing dates belong to one range while no covered date, one with a
    complete bar or a loaded price, lies between them.
    """
    landed = bars.select(
        "ticker", bar_date("bar_ts").alias("fecha"), is_complete_bar().alias("usable"), F.lit(1).alias("landed")
    ).where("fecha is not null")
    loaded = prices.select("ticker", "fecha", F.lit(True).alias("usable"), F.lit(0).alias("landed"))
    days = (
        landed.union(loaded)
        .groupBy("ticker", "fecha")
        .agg(F.max("usable").alias("covered"), F.sum("landed").alias("bars"))
    )
    covered_before = F.sum(F.col("covered").cast("int")).over(Window.partitionBy("ticker").orderBy("fecha"))
    return (
        days.withColumn("range", covered_before)
        .where("not covered")
        .groupBy("ticker", "range")
        .agg(
            F.min("fecha").alias("desde"),
            F.max("fecha").alias("hasta"),
            F.count(F.lit(1)).alias("missing_dates"),
            F.sum("bars").alias("failed_bars"),
        )
        .drop("range")
    )
