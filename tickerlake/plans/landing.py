"""Jobs over the landing tables: vendor price bars and macro payloads.

Each function takes ``(spark, base_dir)`` and returns a lazy DataFrame.  The
``*_SQL`` constants state the same results in DuckDB SQL over tables
registered under their names; the test suite compares both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickerlake.operators import bars, coverage, macro, settling
from tickerlake.sources.tables import Tables

# Default request of the trailing-history scan: the tracked tickers (one of
# them never delivered), five calendar days up to the last day of data.
HISTORY_TICKERS = ("^ZX500", "QBT-USD", "XQ=F", "YG=F", "NOSUCH=X")
HISTORY_PERIOD = "5d"
HISTORY_AS_OF = dt.date(2026, 6, 30)

# ---------------------------------------------------------------- SQL pieces
BAR_DATE_SQL = (
    "CASE WHEN regexp_full_match(split_part(bar_ts, ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN try_cast(split_part(bar_ts, ' ', 1) AS DATE) END"
)


def nan_sql(col: str) -> str:
    """NaN test that does not lean on Parquet min/max statistics (which omit
    NaN and can make ``isnan`` answer false for a NaN)."""
    return f"(lower(CAST({col} AS VARCHAR)) LIKE '%nan')"


COMPLETE_BAR_SQL = " AND ".join(
    f"{m} IS NOT NULL AND NOT {nan_sql(m)}" for m in ("open", "high", "low", "close", "volume")
)
BAR_COLUMNS_SQL = "fetch_id, ticker, bar_ts, open, high, low, close, volume, fetched_at"
DECIMAL_TEXT_SQL = r"regexp_full_match(value_text, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')"
VALID_VALUE_TEXT_SQL = f"coalesce(value_text = '.' OR {DECIMAL_TEXT_SQL}, false)"

# One row per observation element of every payload that has an array.
PAYLOAD_OBSERVATIONS_SQL = """
SELECT fetch_id, series_id, fetched_at,
       CASE WHEN regexp_full_match(o.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(o.date AS DATE) END AS fecha,
       o.value AS value_text
FROM (
  SELECT fetch_id, series_id, fetched_at,
         unnest(from_json(json_extract(payload, '$.observations'), '[{"date":"VARCHAR","value":"VARCHAR"}]')) AS o
  FROM macro_payloads
  WHERE json_valid(payload) AND json_type(payload, '$.observations') = 'ARRAY')
"""

PAYLOADS_WITHOUT_OBSERVATIONS_SQL = """
SELECT * FROM macro_payloads
WHERE NOT json_valid(payload) OR coalesce(json_type(payload, '$.observations'), 'NULL') <> 'ARRAY'
"""

PRICE_HISTORY_SCAN_SQL = f"""
SELECT {BAR_COLUMNS_SQL} FROM price_bars
WHERE ticker IN ('^ZX500', 'QBT-USD', 'XQ=F', 'YG=F', 'NOSUCH=X')
  AND {BAR_DATE_SQL} BETWEEN DATE '2026-06-26' AND DATE '2026-06-30'
"""

DROP_INCOMPLETE_BARS_SQL = f"SELECT {BAR_COLUMNS_SQL} FROM price_bars WHERE {COMPLETE_BAR_SQL}"

NORMALIZE_BARS_SQL = f"""
SELECT ticker, {BAR_DATE_SQL} AS fecha, open, high, low, close,
       CAST(trunc(volume) AS BIGINT) AS volume, fetch_id, fetched_at
FROM price_bars WHERE {COMPLETE_BAR_SQL}
"""

VALIDATE_PRICES_SQL = f"""
SELECT fetch_id, ticker, bar_ts, reason FROM (
  SELECT fetch_id, ticker, bar_ts,
         CASE WHEN ticker IS NULL OR open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL
                   OR volume IS NULL OR ({BAR_DATE_SQL}) IS NULL THEN 'missing'
              WHEN {nan_sql("open")} OR {nan_sql("high")} OR {nan_sql("low")} OR {nan_sql("close")} THEN 'nan_price'
              WHEN {nan_sql("volume")} OR isinf(volume) THEN 'bad_volume' END AS reason
  FROM price_bars)
WHERE reason IS NOT NULL
"""

BAR_BATCH_DEDUPE_SQL = f"""
WITH c AS (
  SELECT ticker, {BAR_DATE_SQL} AS fecha, open, high, low, close, volume AS raw_volume,
         CAST(trunc(volume) AS BIGINT) AS volume, fetch_id, fetched_at
  FROM price_bars WHERE {COMPLETE_BAR_SQL}),
w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, fecha ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM c) WHERE rn = 1),
g AS (
  SELECT ticker, fecha, count(*) AS deliveries,
         count(DISTINCT close) > 1 OR count(DISTINCT raw_volume) > 1 AS revised
  FROM c GROUP BY ticker, fecha)
SELECT w.ticker, w.fecha, w.open, w.high, w.low, w.close, w.volume, w.fetch_id, w.fetched_at,
       g.deliveries, g.revised
FROM w JOIN g ON g.ticker = w.ticker AND g.fecha IS NOT DISTINCT FROM w.fecha
"""

SKIPPED_BARS_SQL = f"""
SELECT ticker, {BAR_DATE_SQL} AS fecha, count(*) AS skipped
FROM price_bars WHERE NOT ({COMPLETE_BAR_SQL})
GROUP BY ALL
"""

MACRO_PAYLOAD_PARSE_SQL = PAYLOAD_OBSERVATIONS_SQL

QUARANTINE_REPORT_SQL = """
SELECT series_id, reason, count(*) AS rows, count(DISTINCT fetch_id) AS payloads,
       min(fecha) AS first_fecha, max(fecha) AS last_fecha
FROM ({errors}) GROUP BY series_id, reason
"""

PARSE_MISSING_VALUES_SQL = f"""
SELECT value_text, {VALID_VALUE_TEXT_SQL} AS valid,
       CASE WHEN {DECIMAL_TEXT_SQL} THEN CAST(value_text AS DOUBLE) END AS valor
FROM (SELECT DISTINCT value_text FROM ({PAYLOAD_OBSERVATIONS_SQL}))
"""

MACRO_PARSE_ERRORS_SQL = f"""
SELECT fetch_id, series_id, CAST(NULL AS DATE) AS fecha, CAST(NULL AS VARCHAR) AS value_text,
       'no_observations' AS reason
FROM ({PAYLOADS_WITHOUT_OBSERVATIONS_SQL})
UNION ALL
SELECT fetch_id, series_id, fecha, value_text, 'bad_value'
FROM ({PAYLOAD_OBSERVATIONS_SQL}) WHERE NOT {VALID_VALUE_TEXT_SQL}
"""


QUARANTINE_REPORT_SQL = QUARANTINE_REPORT_SQL.format(errors=MACRO_PARSE_ERRORS_SQL)


# ---------------------------------------------------------------- jobs
def price_history_scan(
    spark: SparkSession,
    base_dir: str,
    tickers=HISTORY_TICKERS,
    period: str = HISTORY_PERIOD,
    as_of: dt.date = HISTORY_AS_OF,
) -> DataFrame:
    """Every landed delivery of ``tickers`` dated in the trailing ``period``."""
    return bars.price_history_scan(Tables(spark, base_dir).price_bars, tickers, as_of, period)


def drop_incomplete_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed bars with all five measures present."""
    return bars.drop_incomplete_bars(Tables(spark, base_dir).price_bars)


def normalize_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete bars in price-observation shape."""
    return bars.normalize_bars(Tables(spark, base_dir).price_bars)


def skipped_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incomplete bars a price load skips, per ticker and bar date."""
    return bars.skipped_bar_counts(Tables(spark, base_dir).price_bars)


def validate_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed bars that break the observation rules, with the reason."""
    return bars.validate_prices(Tables(spark, base_dir).price_bars)


def bar_batch_dedupe(spark: SparkSession, base_dir: str) -> DataFrame:
    """One winning bar per (ticker, fecha) with delivery counts."""
    return bars.bar_batch_dedupe(Tables(spark, base_dir).price_bars)


def macro_payload_parse(spark: SparkSession, base_dir: str, observation_start=None) -> DataFrame:
    """One row per observation element of every landed payload."""
    return macro.payload_observations(Tables(spark, base_dir).macro_payloads, observation_start)


def parse_missing_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict and number for every distinct landed value text."""
    return macro.parse_missing_values(macro.payload_observations(Tables(spark, base_dir).macro_payloads))


def macro_parse_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payloads and observations a macro load cannot take."""
    return macro.macro_parse_errors(Tables(spark, base_dir).macro_payloads)


def quarantine_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a quarantine-mode macro load sets aside, per series and reason:
    rows, distinct payloads, and the span of observation dates involved."""
    return macro.quarantine_summary(macro.macro_parse_errors(Tables(spark, base_dir).macro_payloads))


REFETCH_PLAN_SQL = f"""
WITH days AS (
  SELECT ticker, fecha, bool_or(usable) AS covered, sum(landed) AS bars FROM (
    SELECT ticker, try_cast(split_part(bar_ts, ' ', 1) AS DATE) AS fecha, 1 AS landed,
           ({COMPLETE_BAR_SQL}) AS usable
    FROM price_bars
    UNION ALL SELECT ticker, fecha, 0, true FROM raw_prices)
  WHERE fecha IS NOT NULL GROUP BY ticker, fecha),
ranges AS (
  SELECT *, sum(covered::INT) OVER (PARTITION BY ticker ORDER BY fecha) AS range FROM days)
SELECT ticker, min(fecha) AS desde, max(fecha) AS hasta, count(*) AS missing_dates, CAST(sum(bars) AS BIGINT) AS failed_bars
FROM ranges WHERE NOT covered GROUP BY ticker, range
"""


def refetch_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price history to fetch again because no delivery of it was usable."""
    tables = Tables(spark, base_dir)
    return coverage.refetch_plan(tables.price_bars, tables.raw_prices)


PRICE_SETTLING_SQL = f"""
WITH deliveries AS (
  SELECT DISTINCT ticker, fecha, fetched_at, fetch_id, row(open, high, low, close, volume) AS figures
  FROM ({NORMALIZE_BARS_SQL}) JOIN (
    SELECT ticker, CAST(min(fetched_at) AS DATE) AS since FROM price_bars GROUP BY ticker) USING (ticker)
  WHERE fecha >= since),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, fecha ORDER BY fetched_at, fetch_id) AS n,
         first_value(figures) OVER (PARTITION BY ticker, fecha ORDER BY fetched_at DESC, fetch_id DESC) AS lasting
  FROM deliveries),
settled AS (
  SELECT *, 1 + coalesce(max(CASE WHEN figures <> lasting THEN n END) OVER (PARTITION BY ticker, fecha), 0) AS settling
  FROM numbered),
lags AS (
  SELECT CAST(CAST(fetched_at AS DATE) - fecha AS INT) AS lag_days,
         count(*) FILTER (WHERE n = 1) AS unrevised, count(*) FILTER (WHERE n > 1) AS revised
  FROM settled WHERE n = settling GROUP BY lag_days)
SELECT *, sum(unrevised + revised) OVER (ORDER BY lag_days) / sum(unrevised + revised) OVER () AS settled_share FROM lags
"""


def price_settling(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long prices keep arriving and changing, to choose the days each load fetches again."""
    return settling.price_settling(Tables(spark, base_dir).price_bars)
