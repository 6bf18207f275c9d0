"""Gold: facts with surrogate keys, labelled facts and the market overview.

The overview is a long snapshot, one row per (metric_type, metric_key):
the newest close of every ticker, the newest non-missing value of every
series and the newest sell rate of every exchange house, each on its own
date.  Rows are ranked first and labelled afterwards, so the dimension join
sees one row per key.  Newest price and macro rows are ``max_by`` aggregates
(the date is unique per key in Bronze): partial aggregation sends one row per
key and map task across the network, with no sort.  Exchange houses can
quote twice a day, so their top-1 is a window with tie-breakers (a partial
``WindowGroupLimit`` before the shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.keys import surrogate_key
from tickerlake.functions.text import fx_label
from tickerlake.operators.dimensions import (
    ASSET_DEFAULTS,
    INDICATOR_DEFAULTS,
    label_keys,
    one_row_per_key,
)
from tickerlake.operators.latest import latest_per_key, newest_per_key

OVERVIEW_COLUMNS = ["metric_type", "metric_key", "metric_label", "fecha", "value", "secondary_value", "unit"]
PRICE_UNIT = "USD"
FX_UNIT = "BOB"


def fct_daily_prices(stg_prices: DataFrame) -> DataFrame:
    """Silver prices with ``price_key`` = MD5 of ``ticker-fecha``."""
    return stg_prices.select(
        surrogate_key("ticker", "fecha").alias("price_key"),
        "ticker", "fecha", "open", "high", "low", "close", "volume",
    )


def fct_macro_indicators(stg_macro: DataFrame) -> DataFrame:
    """Silver macro observations with ``indicator_key``; null values kept."""
    return stg_macro.select(
        surrogate_key("series_id", "fecha").alias("indicator_key"), "series_id", "fecha", "valor"
    )


def labelled_prices(fct: DataFrame, dim: DataFrame) -> DataFrame:
    """Price facts with the asset's display name (one row per matching
    dimension row, so a ticker listed twice doubles its facts).  The
    dimension is broadcast when its checked size allows, so the fact table is
    not shuffled on a possibly hot ticker."""
    return fct.join(dim.select("ticker", "display_name"), "ticker", "inner").select(
        "price_key", "ticker", "fecha", "open", "high", "low", "close", "volume", "display_name"
    )


def labelled_macro(fct: DataFrame, dim: DataFrame) -> DataFrame:
    """Macro facts with the indicator's display name and unit (dimension
    broadcast behind a size check, as for prices)."""
    return fct.join(dim.select("series_id", "display_name", "unit"), "series_id", "inner").select(
        "indicator_key", "series_id", "fecha", "valor", "display_name", "unit"
    )


def newest_closes(fct: DataFrame) -> DataFrame:
    """(ticker, fecha, close) of every ticker's newest date."""
    return newest_per_key(fct, ["ticker"], "fecha", ["close"])


def newest_values(fct: DataFrame) -> DataFrame:
    """(series_id, fecha, valor) of every series' newest non-null value."""
    present = fct.where(F.col("valor").isNotNull())
    return newest_per_key(present, ["series_id"], "fecha", ["valor"])


def _price_metrics(newest: DataFrame, dim: DataFrame | None) -> DataFrame:
    if dim is not None:
        newest = newest.join(one_row_per_key(dim, "ticker", ["display_name"]), "ticker", "inner")
    return newest.select(
        F.lit("price").alias("metric_type"),
        F.col("ticker").alias("metric_key"),
        F.col("display_name").alias("metric_label"),
        "fecha",
        F.col("close").alias("value"),
        F.lit(None).cast("double").alias("secondary_value"),
        F.lit(PRICE_UNIT).alias("unit"),
    )


def _macro_metrics(newest: DataFrame, dim: DataFrame | None) -> DataFrame:
    if dim is not None:
        newest = newest.join(one_row_per_key(dim, "series_id", ["display_name", "unit"]), "series_id", "inner")
    return newest.select(
        F.lit("macro").alias("metric_type"),
        F.col("series_id").alias("metric_key"),
        F.col("display_name").alias("metric_label"),
        "fecha",
        F.col("valor").alias("value"),
        F.lit(None).cast("double").alias("secondary_value"),
        "unit",
    )


def latest_price_rows(fct: DataFrame, dim: DataFrame) -> DataFrame:
    """Newest close per ticker as a ``price`` metric in USD, labelled with the
    dimension's display name (one label per ticker even if listed twice)."""
    return _price_metrics(newest_closes(fct), dim)


def latest_macro_rows(fct: DataFrame, dim: DataFrame) -> DataFrame:
    """Newest non-null value per series as a ``macro`` metric.  Nulls are
    dropped before ranking, so trailing gaps fall back to older dates and an
    all-null series has no row."""
    return _macro_metrics(newest_values(fct), dim)


def latest_price_rows_from_catalog(stg_prices: DataFrame, asset_catalog: DataFrame) -> DataFrame:
    """``latest_price_rows`` labelled straight from the catalog: the ranked
    rows are exactly the observed tickers, so the dimension's label is the
    catalog's (collapsed to one per ticker) or the default.  The price table
    is scanned and ranked once; the other join side is catalog-sized."""
    display_only = {"display_name": ASSET_DEFAULTS["display_name"]}
    return _price_metrics(label_keys(newest_closes(stg_prices), asset_catalog, "ticker", display_only), None)


def latest_macro_rows_from_catalog(stg_macro: DataFrame, indicator_catalog: DataFrame) -> DataFrame:
    """``latest_macro_rows`` labelled straight from the catalog (labels of
    series without a value are never needed)."""
    return _macro_metrics(
        label_keys(newest_values(stg_macro), indicator_catalog, "series_id", INDICATOR_DEFAULTS), None
    )


def latest_fx_rows(stg_fx: DataFrame) -> DataFrame:
    """Newest non-null sell rate per exchange house as an ``fx`` metric in
    BOB, each house on its own date.  Ties on a date go to the greater sell
    rate, then the greater gap (nulls last); the gap is that row's own, even
    when null."""
    present = stg_fx.select("casa", "fecha", "venta", "brecha_pct").where(F.col("venta").isNotNull())
    latest = latest_per_key(
        present, ["casa"], [F.desc("fecha"), F.desc("venta"), F.col("brecha_pct").desc_nulls_last()]
    )
    return latest.select(
        F.lit("fx").alias("metric_type"),
        F.col("casa").alias("metric_key"),
        fx_label(F.col("casa")).alias("metric_label"),
        "fecha",
        F.col("venta").alias("value"),
        F.col("brecha_pct").alias("secondary_value"),
        F.lit(FX_UNIT).alias("unit"),
    )


def fx_labels(stg_fx: DataFrame) -> DataFrame:
    """Display label of every distinct exchange house."""
    return stg_fx.select("casa").distinct().select("casa", fx_label(F.col("casa")).alias("metric_label"))


def market_overview(
    fct_prices: DataFrame,
    dim_asset: DataFrame,
    fct_macro: DataFrame,
    dim_indicator: DataFrame,
    stg_fx: DataFrame,
) -> DataFrame:
    """The long snapshot: price, macro and fx rows stacked (``union all``)."""
    return (
        latest_price_rows(fct_prices, dim_asset)
        .unionByName(latest_macro_rows(fct_macro, dim_indicator))
        .unionByName(latest_fx_rows(stg_fx))
    )


def market_overview_from_silver(
    stg_prices: DataFrame,
    stg_macro: DataFrame,
    stg_fx: DataFrame,
    asset_catalog: DataFrame,
    indicator_catalog: DataFrame,
) -> DataFrame:
    """The market overview straight from Silver, reading each table once.

    Equivalent to building the dimensions first: the ranked rows already hold
    one row per observed key, so the catalogs are joined to those keys only
    instead of to a separate distinct scan of the full fact tables.
    """
    return (
        latest_price_rows_from_catalog(stg_prices, asset_catalog)
        .unionByName(latest_macro_rows_from_catalog(stg_macro, indicator_catalog))
        .unionByName(latest_fx_rows(stg_fx))
    )
