"""Audits of what the next load would change in Bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PRICE_FIELDS = ("open", "high", "low", "close", "volume")


def price_revisions(raw_prices: DataFrame, winners: DataFrame) -> DataFrame:
    """Keys already in Bronze whose winning delivery differs in any measure.

    ``winners`` holds one bar per (ticker, fecha); keys new to Bronze are not
    listed.  Comparison is exact.
    """
    old = raw_prices.select("ticker", "fecha", *[F.col(c).alias(f"old_{c}") for c in _PRICE_FIELDS])
    new = winners.select("ticker", "fecha", *[F.col(c).alias(f"new_{c}") for c in _PRICE_FIELDS])
    changed = F.lit(False)
    for c in _PRICE_FIELDS:
        changed = changed | ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    return old.join(new, ["ticker", "fecha"], "inner").where(changed).select(
        "ticker", "fecha", "old_open", "new_open", "old_close", "new_close", "old_volume", "new_volume"
    )


def macro_revisions(raw_macro: DataFrame, winners: DataFrame) -> DataFrame:
    """Keys already in Bronze whose winning observation carries another
    value: both numbers and unequal, or exactly one of them missing (a later
    ``.`` erasing a number counts)."""
    old = raw_macro.select("series_id", "fecha", F.col("valor").alias("old_valor"))
    new = winners.select("series_id", "fecha", F.col("valor").alias("new_valor"))
    return (
        old.join(new, ["series_id", "fecha"], "inner")
        .where(~F.col("old_valor").eqNullSafe(F.col("new_valor")))
        .select("series_id", "fecha", "old_valor", "new_valor")
    )


def load_effect(bronze: DataFrame, winners: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """One row: how many keys a load would write, and how many of them are
    new to Bronze, carry changed values, or repeat what Bronze holds.

    ``winners`` holds one row per key (the winning delivery); Bronze is
    unique on ``keys``, so the left join does not multiply rows.
    """
    old = bronze.select(*keys, *[F.col(c).alias(f"old_{c}") for c in values], F.lit(True).alias("in_bronze"))
    new = winners.select(*keys, *[F.col(c).alias(f"new_{c}") for c in values])
    changed = F.lit(False)
    for c in values:
        changed = changed | ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    joined = new.join(old, keys, "left")
    known = F.col("in_bronze").isNotNull()
    return joined.agg(
        F.count(F.lit(1)).alias("keys_loaded"),
        F.count_if(~known).alias("keys_inserted"),
        F.count_if(known & changed).alias("keys_changed"),
        F.count_if(known & ~changed).alias("keys_unchanged"),
    )
