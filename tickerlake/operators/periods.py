"""Daily prices rolled up into longer bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERIODS = ("week", "month", "year")


def period_bars(prices: DataFrame) -> DataFrame:
    """Weekly (from Monday), monthly and yearly bars of every ticker.

    ``open`` and ``close`` are those of the period's first and last day with a
    row, ``days`` counts its rows.  Tasks aggregate before the shuffle, so a
    ticker with much history forwards one row per period.
    """
    starts = F.array(
        *(F.struct(F.lit(p).alias("period"), F.trunc("fecha", p).alias("period_start")) for p in PERIODS)
    )
    return (
        prices.select("*", F.inline(starts))
        .groupBy("ticker", "period", "period_start")
        .agg(
            F.min_by("open", "fecha").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "fecha").alias("close"),
            F.sum("volume").alias("volume"),
            F.count(F.lit(1)).alias("days"),
        )
    )
