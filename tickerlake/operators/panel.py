"""Daily prices with the rates and indicators in force."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def named(values: DataFrame, key: str, value: str, names: Mapping[str, str]) -> DataFrame:
    """(name, fecha, value) of the keys in ``names``, which gives each its name."""
    name = F.create_map(*(F.lit(text) for pair in names.items() for text in pair))[F.col(key)]
    return values.select(name.alias("name"), "fecha", F.col(value).alias("value")).where("name is not null and value is not null")


def in_force(dates: DataFrame, values: DataFrame, names: Sequence[str]) -> DataFrame:
    """For each date, one column per name with the newest value dated on or before it.

    ``values`` has name, fecha and value.  The size is bounded by the calendar.
    """
    asked = dates.select(
        F.explode(F.array(*map(F.lit, names))).alias("name"), "fecha", F.lit(None).cast("double").alias("value"), F.lit(True).alias("asked")
    )
    known = values.select("name", "fecha", "value", F.lit(False).alias("asked"))
    by_day = Window.partitionBy("name").orderBy("fecha")
    filled = (
        asked.union(known)
        .groupBy("name", "fecha")
        .agg(F.max("value").alias("value"), F.max("asked").alias("asked"))
        .withColumn("value", F.last("value", ignorenulls=True).over(by_day))
        .where("asked")
    )
    return filled.groupBy("fecha").agg(
        *(F.max(F.when(F.col("name") == name, F.col("value"))).alias(name) for name in names)
    )


def market_panel(
    prices: DataFrame, macro: DataFrame, rates: DataFrame, houses: Mapping[str, str], series: Mapping[str, str]
) -> DataFrame:
    """Every daily price with its return, the exchange rates and the indicators in force that day.

    ``houses`` and ``series`` map exchange houses and series to their columns;
    one house has the column ``parallel_rate``, which also converts the close.
    """
    values = named(rates, "casa", "venta", houses).union(named(macro, "series_id", "valor", series))
    daily = in_force(prices.select("fecha").distinct(), values, [*houses.values(), *series.values()])
    before = F.lag("close").over(Window.partitionBy("ticker").orderBy("fecha"))
    returns = prices.select("ticker", "fecha", "close", F.when(before != 0, F.col("close") / before - 1).alias("daily_return"))
    return returns.join(daily, "fecha", "left").select(
        "ticker",
        "fecha",
        "close",
        "daily_return",
        *houses.values(),
        (F.col("close") * F.col("parallel_rate")).alias("close_bob"),
        *series.values(),
    )
