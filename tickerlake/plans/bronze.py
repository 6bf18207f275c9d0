"""Bronze loads: keyed upserts of landed bars and payloads, published atomically.

A load reads the landing table with its declared schema, validates it,
upserts the winning rows into the current Bronze version and publishes the
result as a new version (``sources.versions``).  If anything fails, nothing
is published and the previous version stays current.  The ``*_SQL``
constants state the loaded tables in DuckDB SQL for the test suite; there
the load time is the newest landing time of the input, as in the registered
jobs, so results are repeatable.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.parsing import bar_date, is_complete_bar, is_valid_value_text
from tickerlake.operators import bars, macro, revisions
from tickerlake.operators.upsert import last_per_key, touched_slices, upsert
from tickerlake.plans.landing import BAR_DATE_SQL, COMPLETE_BAR_SQL, PAYLOAD_OBSERVATIONS_SQL, VALID_VALUE_TEXT_SQL, DECIMAL_TEXT_SQL
from tickerlake.session import new_work_dir
from tickerlake.sources.tables import RAW_MACRO, RAW_PRICES, Tables, table_path
from tickerlake.sources.versions import VersionedTable, path_exists

log = logging.getLogger(__name__)

PRICE_KEYS = ["ticker", "fecha"]
MACRO_KEYS = ["series_id", "fecha"]
DELIVERY_ORDER = ["fetched_at", "fetch_id"]

# ---------------------------------------------------------------- SQL
PRICE_BATCH_SQL = f"""
SELECT ticker, {BAR_DATE_SQL} AS fecha, open, high, low, close,
       CAST(trunc(volume) AS BIGINT) AS volume, fetch_id, fetched_at
FROM price_bars WHERE {COMPLETE_BAR_SQL}
"""

PRICE_WINNERS_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, fecha ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM ({PRICE_BATCH_SQL})) WHERE rn = 1
"""

UPSERTED_PRICES_SQL = f"""
WITH w AS ({PRICE_WINNERS_SQL})
SELECT ticker, fecha, open, high, low, close, volume, ingested_at FROM raw_prices r
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.ticker = r.ticker AND w.fecha = r.fecha)
UNION ALL
SELECT ticker, fecha, open, high, low, close, volume, (SELECT max(fetched_at) FROM price_bars) FROM w
"""

MACRO_BATCH_SQL = f"""
SELECT series_id, fecha,
       CASE WHEN {DECIMAL_TEXT_SQL} THEN CAST(value_text AS DOUBLE) END AS valor, fetched_at, fetch_id
FROM ({PAYLOAD_OBSERVATIONS_SQL}) WHERE {VALID_VALUE_TEXT_SQL}
"""

MACRO_WINNERS_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id, fecha ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM ({MACRO_BATCH_SQL})) WHERE rn = 1
"""

UPSERTED_MACRO_SQL = f"""
WITH w AS ({MACRO_WINNERS_SQL})
SELECT series_id, fecha, valor, ingested_at FROM raw_macro r
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.series_id = r.series_id AND w.fecha = r.fecha)
UNION ALL
SELECT series_id, fecha, valor, (SELECT max(fetched_at) FROM macro_payloads) FROM w
"""

PRICE_REVISIONS_SQL = f"""
SELECT r.ticker, r.fecha, r.open AS old_open, w.open AS new_open, r.close AS old_close,
       w.close AS new_close, r.volume AS old_volume, w.volume AS new_volume
FROM raw_prices r JOIN ({PRICE_WINNERS_SQL}) w ON w.ticker = r.ticker AND w.fecha = r.fecha
WHERE r.open IS DISTINCT FROM w.open OR r.high IS DISTINCT FROM w.high OR r.low IS DISTINCT FROM w.low
   OR r.close IS DISTINCT FROM w.close OR r.volume IS DISTINCT FROM w.volume
"""

MACRO_REVISIONS_SQL = f"""
SELECT r.series_id, r.fecha, r.valor AS old_valor, w.valor AS new_valor
FROM raw_macro r JOIN ({MACRO_WINNERS_SQL}) w ON w.series_id = r.series_id AND w.fecha = r.fecha
WHERE r.valor IS DISTINCT FROM w.valor
"""

_LOAD_EFFECT_SQL = """
SELECT count(*) AS keys_loaded, count(*) FILTER (WHERE r.k IS NULL) AS keys_inserted,
       count(*) FILTER (WHERE r.k IS NOT NULL AND ({changed})) AS keys_changed,
       count(*) FILTER (WHERE r.k IS NOT NULL AND NOT ({changed})) AS keys_unchanged
FROM ({winners}) w LEFT JOIN (SELECT *, true AS k FROM {bronze}) r ON {on}
"""

LOAD_SUMMARY_SQL = f"""
SELECT 'prices' AS load, l.*, e.* FROM (
  SELECT count(*) AS landed_rows, count(*) FILTER (WHERE {COMPLETE_BAR_SQL}) AS loadable_rows,
         count(*) FILTER (WHERE NOT ({COMPLETE_BAR_SQL})) AS skipped_rows FROM price_bars) l,
 ({_LOAD_EFFECT_SQL.format(
     winners=PRICE_WINNERS_SQL, bronze="raw_prices", on="r.ticker = w.ticker AND r.fecha = w.fecha",
     changed=" OR ".join(f"r.{c} IS DISTINCT FROM w.{c}" for c in ("open", "high", "low", "close", "volume")),
 )}) e
UNION ALL
SELECT 'macro', l.*, e.* FROM (
  SELECT o.n + p.n AS landed_rows, o.valid AS loadable_rows, o.n + p.n - o.valid AS skipped_rows
  FROM (SELECT count(*) AS n, count(*) FILTER (WHERE {VALID_VALUE_TEXT_SQL}) AS valid
        FROM ({PAYLOAD_OBSERVATIONS_SQL})) o,
       (SELECT count(*) AS n FROM macro_payloads
        WHERE NOT json_valid(payload) OR coalesce(json_type(payload, '$.observations'), 'NULL') <> 'ARRAY') p) l,
 ({_LOAD_EFFECT_SQL.format(
     winners=MACRO_WINNERS_SQL, bronze="raw_macro", on="r.series_id = w.series_id AND r.fecha = w.fecha",
     changed="r.valor IS DISTINCT FROM w.valor",
 )}) e
"""

RAW_TABLE_BOOTSTRAP_SQL = """
SELECT 'raw_prices' AS table_name, count(*) AS row_count, false AS created FROM raw_prices
UNION ALL
SELECT 'raw_macro', count(*), false FROM raw_macro
"""


# ---------------------------------------------------------------- batches
def price_batch(price_bars: DataFrame, strict: bool = True) -> DataFrame:
    """Complete bars in observation shape, ready to upsert.

    Incomplete bars are skipped; with ``strict`` any remaining invalid bar
    (no ticker, no valid date) fails the job inside the same scan.
    """
    complete = bars.drop_incomplete_bars(price_bars)
    if strict:
        complete = bars.strict_bars(complete)
    return bars.normalize_bars(complete)


def macro_batch(macro_payloads: DataFrame, strict: bool = False) -> DataFrame:
    """Loadable observations (quarantine by default, see ``operators.macro``)."""
    return macro.observation_batch(macro_payloads, strict=strict)


def landing_time(landed: DataFrame) -> dt.datetime | None:
    """Newest landing time of the input: the repeatable load time used by
    the registered jobs (one aggregate over a single pruned column)."""
    return landed.agg(F.max("fetched_at")).first()[0]


def upsert_price_batch(target: DataFrame, batch: DataFrame, load_time=None) -> DataFrame:
    """Bronze prices after upserting ``batch``; later deliveries win."""
    return upsert(target, batch, PRICE_KEYS, order_by=DELIVERY_ORDER, load_time=load_time)


def upsert_macro_batch(target: DataFrame, batch: DataFrame, load_time=None) -> DataFrame:
    """Bronze macro after upserting ``batch``; the latest payload wins, and its
    missing value replaces an older number."""
    return upsert(target, batch, MACRO_KEYS, order_by=DELIVERY_ORDER, load_time=load_time)


# ---------------------------------------------------------------- load jobs
def bars_in_scope(
    price_bars: DataFrame, tickers: Sequence[str] | None, since: dt.date | None, until: dt.date | None
) -> DataFrame:
    """Landed bars of the given tickers and inclusive dates; None sets no limit."""
    day = bar_date("bar_ts")
    if tickers is not None:
        price_bars = price_bars.where(F.col("ticker").isin(list(tickers)))
    if since is not None:
        price_bars = price_bars.where(day >= F.lit(since))
    if until is not None:
        price_bars = price_bars.where(day <= F.lit(until))
    return price_bars


def observations_in_scope(macro_payloads: DataFrame, series: Sequence[str] | None, since: dt.date | None) -> DataFrame:
    """Classified observations of the given series from ``since`` on; None sets no limit.

    What has no valid date stays, so that it is reported.
    """
    if series is not None:
        macro_payloads = macro_payloads.where(F.col("series_id").isin(list(series)))
    classified = macro.classified_observations(macro_payloads)
    if since is not None:
        classified = classified.where(F.col("fecha").isNull() | (F.col("fecha") >= F.lit(since)))
    return classified


@dataclass
class LoadResult:
    """Outcome of a Bronze load: the published table (or the unchanged one
    for an empty batch), its version, the number of keys upserted, the
    number of batch rows processed (repeated keys included) and the years of
    their dates."""

    table: DataFrame
    version: int | None
    loaded: int
    batch_rows: int = 0
    years: Sequence[int] = ()


def _current(store: VersionedTable, seed: DataFrame | None) -> DataFrame:
    if store.exists():
        return store.read()
    if seed is not None:
        return seed
    return store.read_or_empty()


def publish_load(
    store: VersionedTable,
    seed: DataFrame | None,
    batch: DataFrame,
    keys: list[str],
    load_time: dt.datetime | Column | None,
) -> LoadResult:
    """Upsert a batch of deliveries and publish the result, unless the batch is empty.

    The first version starts from ``seed``.  Later ones read and write only
    the years of the batch if the store keeps yearly slices.
    """
    touched = touched_slices(batch, keys[0], "fecha")
    batch_rows = touched.rows
    if batch_rows == 0:
        log.info("empty batch for %s: nothing written", store.root)
        touched.table.unpersist()
        return LoadResult(_current(store, seed), store.latest_version(), 0, 0)
    years = touched.years if store.date_col and store.exists() else None
    current = store.read(years=years) if years else _current(store, seed)
    stamp = load_time if load_time is not None else dt.datetime.now()
    counted = Observation()
    result = upsert(
        current, batch, keys, order_by=DELIVERY_ORDER, load_time=stamp, slice_by=touched, counted=counted
    )
    try:
        version = store.publish(result, sort_by=keys, years=years)
    finally:
        touched.table.unpersist()
    published = store.read(version)
    loaded = counted.get["loaded"]
    log.info("published %s version %d: %d batch rows, %d keys upserted", store.root, version, batch_rows, loaded)
    return LoadResult(published, version, loaded, batch_rows, touched.years)


def load_prices(
    price_bars: DataFrame,
    store: VersionedTable,
    *,
    seed: DataFrame | None = None,
    load_time: dt.datetime | None = None,
    skip_log_path: str | None = None,
    tickers: Sequence[str] | None = None,
    since: dt.date | None = None,
    until: dt.date | None = None,
) -> LoadResult:
    """Daily price load: skip incomplete bars (their counts per ticker and
    date go to ``skip_log_path``), fail on an invalid bar, upsert the latest
    delivery of every (ticker, fecha) and publish a new Bronze version.

    ``seed`` is the Bronze table to start from when ``store`` has no version.
    ``tickers``, ``since`` and ``until`` (inclusive dates) limit the load.
    """
    price_bars = bars_in_scope(price_bars, tickers, since, until)
    if skip_log_path is not None:
        skipped = bars.skipped_bar_counts(price_bars)
        skipped.write.mode("errorifexists").parquet(skip_log_path)
        total = store.spark.read.parquet(skip_log_path).agg(F.sum("skipped")).first()[0] or 0
        log.info("skipped %d incomplete bars (per ticker and date in %s)", total, skip_log_path)
    return publish_load(store, seed, price_batch(price_bars, strict=True), PRICE_KEYS, load_time)


def load_macro(
    macro_payloads: DataFrame,
    store: VersionedTable,
    *,
    seed: DataFrame | None = None,
    load_time: dt.datetime | None = None,
    strict: bool = True,
    quarantine_path: str | None = None,
    staging_path: str | None = None,
    series: Sequence[str] | None = None,
    since: dt.date | None = None,
) -> LoadResult:
    """Weekly macro load: parse payloads, upsert the latest payload's
    observation of every (series_id, fecha) and publish a new version.

    Strict mode (the default) fails the whole load on a payload without
    observations or a junk value.  Quarantine mode leaves those out and, with
    ``quarantine_path``, writes them with a reason.  With ``staging_path``
    the payloads are parsed once into a written table there, from which both
    the quarantine and the upsert read (JSON parsing is the costly step).
    ``series`` and ``since``, the first date to load, limit the load.
    """
    if series is not None:
        macro_payloads = macro_payloads.where(F.col("series_id").isin(list(series)))
    if strict:
        batch = macro_batch(macro_payloads, strict=True)
        if since is not None:
            batch = batch.where(F.col("fecha") >= F.lit(since))
        return publish_load(store, seed, batch, MACRO_KEYS, load_time)
    classified = observations_in_scope(macro_payloads, None, since)
    if staging_path is not None:
        classified.write.mode("errorifexists").parquet(staging_path)
        classified = macro_payloads.sparkSession.read.parquet(staging_path)
    if quarantine_path is not None:
        macro.errors_from_classified(classified).write.mode("errorifexists").parquet(quarantine_path)
    batch = macro.batch_from_classified(classified)
    return publish_load(store, seed, batch, MACRO_KEYS, load_time)


def bootstrap_bronze(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Create each absent Bronze table as an empty table of its declared
    schema, never touching existing ones; then report every table's row count
    and whether it was created now."""
    rows = []
    for name, schema in (("raw_prices", RAW_PRICES), ("raw_macro", RAW_MACRO)):
        path = table_path(bronze_dir, name)
        created = not path_exists(spark, path)
        if created:
            spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
        scan = spark.read.schema(schema).parquet(path)
        rows.append(
            scan.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count", F.lit(created).alias("created")
            )
        )
    return rows[0].unionByName(rows[1])


# ---------------------------------------------------------------- registered jobs
def upsert_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bronze prices after upserting every complete landed bar, later
    deliveries winning (computed, not written)."""
    t = Tables(spark, base_dir)
    batch = bars.normalize_bars(t.price_bars)
    return upsert_price_batch(t.raw_prices, batch, load_time=landing_time(t.price_bars))


def upsert_macro(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bronze macro after upserting every loadable observation, the latest
    payload winning even with a missing value (computed, not written)."""
    t = Tables(spark, base_dir)
    batch = macro_batch(t.macro_payloads, strict=False)
    return upsert_macro_batch(t.raw_macro, batch, load_time=landing_time(t.macro_payloads))


def daily_price_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the price load into a fresh Bronze store and return the published
    table."""
    t = Tables(spark, base_dir)
    work = new_work_dir(spark, "daily-price-load")
    store = VersionedTable(spark, f"{work}/raw_prices", RAW_PRICES, "fecha")
    result = load_prices(
        t.price_bars, store, seed=t.raw_prices, load_time=landing_time(t.price_bars),
        skip_log_path=f"{work}/skipped_bars",
    )
    return result.table


def weekly_macro_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the macro load (quarantine mode) into a fresh Bronze store and
    return the published table."""
    t = Tables(spark, base_dir)
    work = new_work_dir(spark, "weekly-macro-load")
    store = VersionedTable(spark, f"{work}/raw_macro", RAW_MACRO, "fecha")
    result = load_macro(
        t.macro_payloads, store, seed=t.raw_macro, load_time=landing_time(t.macro_payloads),
        strict=False, quarantine_path=f"{work}/quarantine", staging_path=f"{work}/observations",
    )
    return result.table


def raw_table_bootstrap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create-if-absent and scan both Bronze tables of ``base_dir``."""
    return bootstrap_bronze(spark, base_dir)


def price_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bronze prices the next load would change."""
    t = Tables(spark, base_dir)
    winners = last_per_key(bars.normalize_bars(t.price_bars), PRICE_KEYS, DELIVERY_ORDER)
    return revisions.price_revisions(t.raw_prices, winners)


def price_load_summary(price_bars: DataFrame, raw_prices: DataFrame) -> DataFrame:
    """What a price load over ``price_bars`` would do to ``raw_prices``."""
    complete = is_complete_bar()
    landed = price_bars.agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.count_if(complete).alias("loadable_rows"),
        F.count_if(~complete).alias("skipped_rows"),
    )
    winners = last_per_key(bars.normalize_bars(price_bars), PRICE_KEYS, DELIVERY_ORDER)
    effect = revisions.load_effect(raw_prices, winners, PRICE_KEYS, ["open", "high", "low", "close", "volume"])
    return _summary_row("prices", landed, effect)


def macro_load_summary(macro_payloads: DataFrame, raw_macro: DataFrame) -> DataFrame:
    """What a quarantine-mode macro load would do to ``raw_macro``; a
    payload without observations counts as one skipped landed row."""
    obs = macro.payload_observations(macro_payloads)
    counted = obs.agg(F.count(F.lit(1)).alias("n"), F.count_if(is_valid_value_text("value_text")).alias("valid"))
    errors = macro.payloads_without_observations(macro_payloads).agg(F.count(F.lit(1)).alias("e"))
    landed = counted.withColumn("k", F.lit(1)).join(errors.withColumn("k", F.lit(1)), "k").select(
        (F.col("n") + F.col("e")).alias("landed_rows"),
        F.col("valid").alias("loadable_rows"),
        (F.col("n") + F.col("e") - F.col("valid")).alias("skipped_rows"),
    )
    winners = last_per_key(macro_batch(macro_payloads, strict=False), MACRO_KEYS, DELIVERY_ORDER)
    return _summary_row("macro", landed, revisions.load_effect(raw_macro, winners, MACRO_KEYS, ["valor"]))


def _summary_row(load: str, landed: DataFrame, effect: DataFrame) -> DataFrame:
    # Both sides are single-row aggregates, joined on a constant key.
    return landed.withColumn("load", F.lit(load)).join(effect.withColumn("load", F.lit(load)), "load").select(
        "load", "landed_rows", "loadable_rows", "skipped_rows",
        "keys_loaded", "keys_inserted", "keys_changed", "keys_unchanged",
    )


def load_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per Bronze load (prices, macro): landed, loadable and skipped
    rows, and how many keys the load would insert, change or leave as is."""
    t = Tables(spark, base_dir)
    return price_load_summary(t.price_bars, t.raw_prices).unionByName(macro_load_summary(t.macro_payloads, t.raw_macro))


def macro_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bronze macro values the next load would change or erase."""
    t = Tables(spark, base_dir)
    winners = last_per_key(macro_batch(t.macro_payloads, strict=False), MACRO_KEYS, DELIVERY_ORDER)
    return revisions.macro_revisions(t.raw_macro, winners)
