"""Loads that continue from the last one and log what they did.

Every load publishes a new Bronze version on top of the one before and then
appends a row to the load history, a stored table.  A failed load leaves the
version before it and no row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.parsing import bar_date, is_complete_bar, utc_date
from tickerlake.operators import macro
from tickerlake.operators.revisions import load_effect
from tickerlake.operators.upsert import last_per_key
from tickerlake.plans import bronze
from tickerlake.session import new_work_dir
from tickerlake.sources.tables import RAW_MACRO, RAW_PRICES, Tables
from tickerlake.sources.versions import VersionedTable

HISTORY_SCHEMA = (
    "table_name string, load_year int, loaded_at timestamp, version bigint, landed bigint, loadable bigint, "
    "skipped bigint, inserted bigint, changed bigint, unchanged bigint"
)
PRICE_MEASURES = ["open", "high", "low", "close", "volume"]


def _stored(table: DataFrame, label: str) -> DataFrame:
    """``table``, worked out once and read from a new folder from then on."""
    path = new_work_dir(table.sparkSession, label)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _publish_and_log(
    history: str, store: VersionedTable, name: str, year: int, at: dt.datetime, landed: int, loadable: int,
    seed: DataFrame | None, batch: DataFrame, keys: list[str], measures: list[str],
) -> bronze.LoadResult:
    """Load a batch and log it; the load and its log share one search for each key's last delivery."""
    winners = _stored(last_per_key(batch, keys, bronze.DELIVERY_ORDER), "winners")
    earlier = store.latest_version()
    result = replace(bronze.publish_load(store, seed, winners, keys, at), batch_rows=loadable)
    if earlier is not None:
        before = store.read(earlier, result.years)
    else:
        before = seed if seed is not None else store.spark.createDataFrame([], store.schema)
    effect = load_effect(before, winners, keys, measures).first()
    version = result.version if loadable else None
    row = (name, year, at, version, landed, loadable, landed - loadable, *effect[1:])
    store.spark.createDataFrame([row], HISTORY_SCHEMA).coalesce(1).write.mode("append").parquet(history)
    return result


def load_landed_prices(
    landed: DataFrame,
    store: VersionedTable,
    history: str,
    year: int,
    *,
    seed: DataFrame | None = None,
    tickers: Sequence[str] | None = None,
    since: dt.date | None = None,
    until: dt.date | None = None,
) -> bronze.LoadResult:
    """Load landed bars, by default all of them, on top of the store's last version, and log the load.

    ``tickers``, ``since`` and ``until`` (inclusive dates) limit the load.
    """
    landed = bronze.bars_in_scope(landed, tickers, since, until)
    usable = is_complete_bar() & bar_date("bar_ts").isNotNull() & F.col("ticker").isNotNull()
    count, loadable, at = landed.agg(F.count(F.lit(1)), F.count_if(usable), F.max("fetched_at")).first()
    batch = bronze.price_batch(landed.where(usable))
    return _publish_and_log(
        history, store, "prices", year, at, count, loadable, seed, batch, bronze.PRICE_KEYS, PRICE_MEASURES
    )


def load_landed_macro(
    landed: DataFrame,
    store: VersionedTable,
    history: str,
    year: int,
    *,
    seed: DataFrame | None = None,
    series: Sequence[str] | None = None,
    since: dt.date | None = None,
) -> bronze.LoadResult:
    """Load landed payloads, by default all of them, on top of the store's last version, and log the load.

    ``series`` and ``since``, the first date to load, limit the load.
    Observations that cannot be loaded are left out.
    """
    classified = _stored(bronze.observations_in_scope(landed, series, since), "observations")
    count, loadable = classified.agg(F.count(F.lit(1)), F.count_if(F.col("status") == macro.OK)).first()
    at = bronze.landing_time(landed)
    batch = macro.batch_from_classified(classified)
    return _publish_and_log(history, store, "macro", year, at, count, loadable, seed, batch, bronze.MACRO_KEYS, ["valor"])


def load_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the landings year by year (UTC) on top of the given Bronze tables; the log of these loads."""
    tables, work = Tables(spark, base_dir), new_work_dir(spark, "load-history")
    history = f"{work}/history"
    year = F.year(utc_date("fetched_at"))
    jobs = [
        (tables.price_bars, load_landed_prices, "raw_prices", RAW_PRICES, tables.raw_prices),
        (tables.macro_payloads, load_landed_macro, "raw_macro", RAW_MACRO, tables.raw_macro),
    ]
    for landings, load, name, schema, seed in jobs:
        store = VersionedTable(spark, f"{work}/{name}", schema, "fecha")
        # Dealt out by year once, so that each load reads only its own landings.
        dealt = f"{work}/{name}-landings"
        landings.withColumn("load_year", year).write.partitionBy("load_year").parquet(dealt)
        for (number,) in landings.select(year).distinct().orderBy(year).collect():
            landed = spark.read.schema(landings.schema).parquet(f"{dealt}/load_year={number}")
            load(landed, store, history, number, seed=seed)
    return spark.read.schema(HISTORY_SCHEMA).parquet(history)
