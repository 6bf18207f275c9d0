"""Dimensions over observed keys, tolerant of uncatalogued keys.

A dimension holds every key seen in the facts, joined to its hand-kept
catalog; a key the catalog lacks still gets a row with default attributes,
and catalog entries never observed are left out.  Catalogs are small but not
bounded by anything we control, so joins to them are plain joins: adaptive
execution turns them into broadcasts when the measured size is below
``spark.sql.autoBroadcastJoinThreshold`` and keeps a shuffle join otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Defaults for keys the catalog does not describe.  A callable default is a
# function of the key column (the display name falls back to the key itself).
ASSET_DEFAULTS = {"asset_type": lambda key: F.lit("unknown"), "display_name": lambda key: key}
INDICATOR_DEFAULTS = {"display_name": lambda key: key, "unit": lambda key: F.lit("unknown")}


def observed_dimension(
    keys: DataFrame, catalog: DataFrame, key: str, defaults: Mapping[str, object]
) -> DataFrame:
    """Distinct ``key`` values of ``keys`` left-joined to ``catalog``.

    Each attribute is the catalog's value or its default when there is no
    catalog row or the value is null.  A key listed twice in the catalog gives
    two rows, as the catalog does.  Keys compare exactly (case and spaces).
    """
    observed = keys.select(key).distinct()
    joined = observed.join(catalog.select(key, *defaults.keys()), key, "left")
    attrs = []
    for name, default in defaults.items():
        fallback = default(F.col(key)) if callable(default) else F.lit(default)
        attrs.append(F.coalesce(F.col(name), fallback).alias(name))
    return joined.select(key, *attrs)


def one_row_per_key(dim: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """Collapse a dimension to one row per key, taking all attributes from the
    same catalog entry (the smallest one) when a key is listed twice."""
    pick = F.min(F.struct(*[F.col(a) for a in attributes])).alias("__pick")
    return dim.groupBy(key).agg(pick).select(key, *[F.col(f"__pick.{a}").alias(a) for a in attributes])


def catalog_labels(catalog: DataFrame, key: str, defaults: Mapping[str, object]) -> DataFrame:
    """One row per catalog key with its defaulted attributes, taken from the
    smallest entry when the key is listed twice: the same choice as
    ``one_row_per_key`` over the dimension, computed on the catalog alone."""
    attrs = []
    for name, default in defaults.items():
        fallback = default(F.col(key)) if callable(default) else F.lit(default)
        attrs.append(F.coalesce(F.col(name), fallback).alias(name))
    pick = F.min(F.struct(*attrs)).alias("__pick")
    return (
        catalog.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(pick)
        .select(key, *[F.col(f"__pick.{a}").alias(a) for a in defaults])
    )


def label_keys(rows: DataFrame, catalog: DataFrame, key: str, defaults: Mapping[str, object]) -> DataFrame:
    """``rows`` (one per key) with the catalog's attributes or their defaults."""
    labels = catalog_labels(catalog, key, defaults)
    joined = rows.join(labels, key, "left")
    out = [F.col(c) for c in rows.columns]
    for name, default in defaults.items():
        fallback = default(F.col(key)) if callable(default) else F.lit(default)
        out.append(F.coalesce(F.col(name), fallback).alias(name))
    return joined.select(*out)


def dim_asset(stg_prices: DataFrame, asset_catalog: DataFrame) -> DataFrame:
    """Every observed ticker with asset_type (default ``unknown``) and
    display_name (default: the ticker)."""
    return observed_dimension(stg_prices, asset_catalog, "ticker", ASSET_DEFAULTS)


def dim_indicator(stg_macro: DataFrame, indicator_catalog: DataFrame) -> DataFrame:
    """Every observed series (all-null ones included) with display_name
    (default: the series id) and unit (default ``unknown``)."""
    return observed_dimension(stg_macro, indicator_catalog, "series_id", INDICATOR_DEFAULTS)


def observed_keys(stg_prices: DataFrame, stg_macro: DataFrame) -> DataFrame:
    """Distinct tickers (kind ``ticker``) and series ids (kind ``series``)."""
    tickers = stg_prices.select(F.lit("ticker").alias("kind"), F.col("ticker").alias("obs_key")).distinct()
    series = stg_macro.select(F.lit("series").alias("kind"), F.col("series_id").alias("obs_key")).distinct()
    return tickers.unionByName(series)


def _uncatalogued(bronze: DataFrame, catalog: DataFrame, key: str, kind: str) -> DataFrame:
    counts = bronze.groupBy(key).agg(F.count(F.lit(1)).alias("bronze_rows"))
    missing = counts.join(catalog.select(key), key, "left_anti")
    return missing.select(F.lit(kind).alias("kind"), F.col(key).alias("obs_key"), "bronze_rows")


def uncatalogued_keys(
    raw_prices: DataFrame, raw_macro: DataFrame, asset_catalog: DataFrame, indicator_catalog: DataFrame
) -> DataFrame:
    """Observed keys without an exactly matching catalog entry, with their
    Bronze row counts: these are the keys that get default labels."""
    return _uncatalogued(raw_prices, asset_catalog, "ticker", "ticker").unionByName(
        _uncatalogued(raw_macro, indicator_catalog, "series_id", "series")
    )
