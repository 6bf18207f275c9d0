"""Serving jobs: what the API and dashboard read, over a folder of tables.

Each function takes ``(spark, base_dir)``.  Latest views derive from the
market overview; history queries from the facts; request jobs answer the
whole serving log at once.  ``*_SQL`` constants restate the results in
DuckDB SQL for the test suite.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators import dimensions, documents, marts, serving, staging
from tickerlake.plans import gold
from tickerlake.session import new_work_dir
from tickerlake.sources.tables import Tables
from tickerlake.sources.versions import VersionedTable

# Defaults of the single-key history queries and of the dashboard chart.
SERIES_TICKER = "^ZX500"
SERIES_DESDE = dt.date(2025, 1, 1)
SERIES_HASTA = None
MACRO_SERIES_ID = "XBOND10"
CHART_TICKERS = 2

# ---------------------------------------------------------------- SQL
LATEST_PRICES_SQL = f"""
SELECT metric_key AS ticker, metric_label AS display_name, fecha, value AS close, unit
FROM ({gold.LATEST_PRICE_ROWS_SQL}) ORDER BY ticker
"""

LATEST_MACRO_SQL = f"""
SELECT metric_key AS series_id, metric_label AS display_name, fecha, value AS valor, unit
FROM ({gold.LATEST_MACRO_ROWS_SQL}) ORDER BY series_id
"""

_FX_RECORD_SQL = """
  (SELECT {'fecha': fecha, 'value': value} FROM fx WHERE metric_key = 'oficial') AS oficial,
  (SELECT {'fecha': fecha, 'value': value} FROM fx WHERE metric_key = 'binance') AS binance,
  (SELECT secondary_value FROM fx WHERE metric_key = 'binance') AS brecha_pct
"""

LATEST_FX_SQL = f"""
WITH fx AS ({gold.LATEST_FX_ROWS_SQL})
SELECT {_FX_RECORD_SQL}
"""

OVERVIEW_DOCUMENT_SQL = f"""
WITH ov AS ({gold.MARKET_OVERVIEW_SQL}),
fx AS (SELECT * FROM ov WHERE metric_type = 'fx')
SELECT
  coalesce((SELECT list({{'ticker': metric_key, 'display_name': metric_label, 'fecha': fecha,
                          'close': value, 'unit': unit}} ORDER BY metric_key)
            FROM ov WHERE metric_type = 'price'), []) AS prices,
  coalesce((SELECT list({{'series_id': metric_key, 'display_name': metric_label, 'fecha': fecha,
                          'valor': value, 'unit': unit}} ORDER BY metric_key)
            FROM ov WHERE metric_type = 'macro'), []) AS macro,
  (SELECT {{'oficial': oficial, 'binance': binance, 'brecha_pct': brecha_pct}}
   FROM (SELECT {_FX_RECORD_SQL})) AS fx
"""

PRICE_SERIES_SQL = """
SELECT ticker, fecha, open, high, low, close, volume FROM raw_prices
WHERE ticker = '^ZX500' AND fecha >= DATE '2025-01-01' ORDER BY fecha
"""

MACRO_SERIES_SQL = "SELECT series_id, fecha, valor FROM raw_macro WHERE series_id = 'XBOND10' ORDER BY fecha"

_PRICE_REQUEST_ROWS_SQL = """
SELECT r.request_id, r.path_key, r.requested_at,
       EXISTS (SELECT 1 FROM raw_prices p WHERE p.ticker = r.path_key) AS known,
       (SELECT count(*) FROM raw_prices p WHERE p.ticker = r.path_key
          AND (r.desde IS NULL OR p.fecha >= r.desde) AND (r.hasta IS NULL OR p.fecha <= r.hasta)) AS n
FROM api_requests r WHERE r.route = 'prices'
"""

TICKER_LOOKUP_SQL = f"""
SELECT request_id, path_key,
       CASE WHEN NOT known THEN 'not_found' WHEN n = 0 THEN 'empty' ELSE 'ok' END AS status, n AS rows
FROM ({_PRICE_REQUEST_ROWS_SQL})
"""

SERIES_LOOKUP_SQL = """
SELECT request_id, path_key, CASE WHEN n = 0 THEN 'not_found' ELSE 'ok' END AS status, n AS rows
FROM (SELECT r.request_id, r.path_key,
             (SELECT count(*) FROM raw_macro m WHERE m.series_id = r.path_key) AS n
      FROM api_requests r WHERE r.route = 'macro')
"""

REQUEST_STATUS_REPORT_SQL = f"""
WITH outcome AS (
  SELECT request_id, status, rows FROM ({TICKER_LOOKUP_SQL})
  UNION ALL SELECT request_id, status, rows FROM ({SERIES_LOOKUP_SQL})
  UNION ALL SELECT request_id, 'ok', 0 FROM api_requests WHERE route NOT IN ('prices', 'macro'))
SELECT CAST(timezone('UTC', r.requested_at) AS DATE) AS day, r.route, o.status,
       count(*) AS requests, CAST(sum(o.rows) AS BIGINT) AS rows_served
FROM api_requests r JOIN outcome o ON o.request_id = r.request_id
GROUP BY ALL
"""

CHART_SERIES_SQL = f"""
WITH chosen AS (SELECT ticker, display_name FROM ({LATEST_PRICES_SQL}) ORDER BY ticker LIMIT 2)
SELECT c.ticker, c.display_name, p.fecha, p.close
FROM raw_prices p JOIN chosen c ON c.ticker = p.ticker
ORDER BY p.ticker, p.fecha
"""

PRICE_SERIES_BATCH_SQL = """
SELECT r.request_id, p.ticker, p.fecha, p.open, p.high, p.low, p.close, p.volume
FROM api_requests r JOIN raw_prices p ON p.ticker = r.path_key
 AND (r.desde IS NULL OR p.fecha >= r.desde) AND (r.hasta IS NULL OR p.fecha <= r.hasta)
WHERE r.route = 'prices'
ORDER BY r.request_id, p.fecha
"""

MACRO_SERIES_BATCH_SQL = """
SELECT r.request_id, m.series_id, m.fecha, m.valor
FROM api_requests r JOIN raw_macro m ON m.series_id = r.path_key
WHERE r.route = 'macro'
ORDER BY r.request_id, m.fecha
"""


# ---------------------------------------------------------------- jobs
def latest_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest price of every ticker, sorted by ticker."""
    return serving.latest_prices(gold.latest_price_rows(spark, base_dir))


def latest_macro(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest non-missing value of every indicator, sorted by series id."""
    return serving.latest_macro(gold.latest_macro_rows(spark, base_dir))


def latest_fx(spark: SparkSession, base_dir: str) -> DataFrame:
    """One record with the official and parallel rates and the gap."""
    return serving.latest_fx(gold.latest_fx_rows(spark, base_dir))


def overview_document(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dashboard's single nested record."""
    return serving.overview_document(gold.market_overview(spark, base_dir))


def price_series(
    spark: SparkSession, base_dir: str, ticker: str = SERIES_TICKER, desde=SERIES_DESDE, hasta=SERIES_HASTA
) -> DataFrame:
    """One ticker's history within optional inclusive bounds."""
    return serving.price_series(gold.fct_daily_prices(spark, base_dir), ticker, desde, hasta)


def macro_series(spark: SparkSession, base_dir: str, series_id: str = MACRO_SERIES_ID) -> DataFrame:
    """One indicator's full history."""
    return serving.macro_series(gold.fct_macro_indicators(spark, base_dir), series_id)


def chart_series(spark: SparkSession, base_dir: str, n: int = CHART_TICKERS) -> DataFrame:
    """Close history of the first ``n`` tickers of the latest-price list."""
    t = Tables(spark, base_dir)
    prices = staging.stg_prices(t.raw_prices)
    chosen = serving.first_tickers(prices, n)
    labelled = dimensions.one_row_per_key(
        dimensions.observed_dimension(chosen, t.asset_catalog, "ticker", dimensions.ASSET_DEFAULTS),
        "ticker",
        ["display_name"],
    )
    return serving.chart_series(labelled, marts.fct_daily_prices(prices))


def ticker_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome and rows served of every logged price-history request."""
    t = Tables(spark, base_dir)
    return serving.ticker_lookup(t.api_requests, staging.stg_prices(t.raw_prices))


def series_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome and rows served of every logged macro-history request."""
    t = Tables(spark, base_dir)
    return serving.series_lookup(t.api_requests, staging.stg_macro(t.raw_macro))


def request_status_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily request counts by route and outcome with rows served."""
    t = Tables(spark, base_dir)
    return serving.request_status_report(
        t.api_requests, staging.stg_prices(t.raw_prices), staging.stg_macro(t.raw_macro)
    )


def price_series_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows served to every logged price-history request."""
    t = Tables(spark, base_dir)
    return serving.price_series_batch(t.api_requests, marts.fct_daily_prices(staging.stg_prices(t.raw_prices)))


def macro_series_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows served to every logged macro-history request."""
    t = Tables(spark, base_dir)
    return serving.macro_series_batch(t.api_requests, marts.fct_macro_indicators(staging.stg_macro(t.raw_macro)))


def export_json(overview: DataFrame, path: str) -> DataFrame:
    """Write the overview as JSON-lines files at ``path`` and return the
    documents read back as (metric_type, metric_key, json)."""
    serving.json_documents(overview).select("json").write.mode("errorifexists").text(path)
    docs = overview.sparkSession.read.text(path)
    return docs.select(
        F.get_json_object("value", "$.metric_type").alias("metric_type"),
        F.get_json_object("value", "$.metric_key").alias("metric_key"),
        F.col("value").alias("json"),
    )


def json_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The market overview exported as JSON documents."""
    return export_json(gold.market_overview(spark, base_dir), f"{new_work_dir(spark, 'json-export')}/overview")


def publish_documents(spark: SparkSession, base_dir: str, table: VersionedTable) -> int:
    """Write the answers of all data routes as one new version of ``table``.

    Files hold ranges of paths in order, so that a filter on ``path`` reads
    little more than its document.  Readers see all documents of a run or none.
    """
    answers = (
        documents.latest_answers(overview_document(spark, base_dir))
        .union(documents.history_answers(gold.fct_daily_prices(spark, base_dir).drop("price_key"), "prices", "ticker"))
        .union(documents.history_answers(gold.fct_macro_indicators(spark, base_dir).drop("indicator_key"), "macro", "series_id"))
    )
    return table.publish(answers.repartitionByRange("path"), sort_by=["path"])


def api_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every answer of the data routes as published, for serving while the database sleeps."""
    table = VersionedTable(spark, new_work_dir(spark, "api-documents"))
    return table.read(publish_documents(spark, base_dir, table))
