"""Silver and Gold models as jobs over a folder of tables.

Each function takes ``(spark, base_dir)``, where ``base_dir`` holds
``<table>.parquet`` for the Bronze tables, the catalogs and the exchange
rates, and returns the model as a lazy DataFrame.  The ``*_SQL`` constants
state the same results in plain SQL over tables registered under their
names (DuckDB dialect); the test suite compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.keys import surrogate_key as md5_key
from tickerlake.operators import dimensions, marts, panel, periods, risk, staging
from tickerlake.sources.tables import Tables

# ---------------------------------------------------------------- SQL pieces
# Title case: upper-case the first character of each run of letters/digits.
TITLE_CASE_CASA_SQL = (
    r"array_to_string(list_transform(regexp_extract_all(casa, '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+'), "
    r"lambda x: CASE WHEN regexp_matches(x, '^[\p{L}\p{Nd}]') "
    r"THEN upper(substring(x, 1, 1)) || lower(substring(x, 2)) ELSE x END), '')"
)

FX_LABEL_CASE_SQL = f"""CASE casa WHEN 'oficial' THEN 'Dólar oficial (Bolivia)'
         WHEN 'binance' THEN 'Dólar paralelo / Binance (Bolivia)'
         ELSE {TITLE_CASE_CASA_SQL} || ' (Bolivia)' END"""

DIM_ASSET_SQL = """
SELECT p.ticker, coalesce(c.asset_type, 'unknown') AS asset_type,
       coalesce(c.display_name, p.ticker) AS display_name
FROM (SELECT DISTINCT ticker FROM raw_prices) p
LEFT JOIN asset_catalog c ON c.ticker = p.ticker
"""

DIM_INDICATOR_SQL = """
SELECT m.series_id, coalesce(c.display_name, m.series_id) AS display_name,
       coalesce(c.unit, 'unknown') AS unit
FROM (SELECT DISTINCT series_id FROM raw_macro) m
LEFT JOIN indicator_catalog c ON c.series_id = m.series_id
"""

FCT_DAILY_PRICES_SQL = """
SELECT md5(ticker || '-' || strftime(fecha, '%Y-%m-%d')) AS price_key,
       ticker, fecha, open, high, low, close, volume
FROM raw_prices
"""

FCT_MACRO_INDICATORS_SQL = """
SELECT md5(series_id || '-' || strftime(fecha, '%Y-%m-%d')) AS indicator_key, series_id, fecha, valor
FROM raw_macro
"""

LATEST_PRICE_ROWS_SQL = f"""
WITH newest AS (
  SELECT ticker, fecha, close FROM (
    SELECT ticker, fecha, close,
           row_number() OVER (PARTITION BY ticker ORDER BY fecha DESC) AS rn
    FROM raw_prices) WHERE rn = 1),
label AS (SELECT ticker, min(display_name) AS display_name FROM ({DIM_ASSET_SQL}) GROUP BY ticker)
SELECT 'price' AS metric_type, n.ticker AS metric_key, l.display_name AS metric_label, n.fecha,
       n.close AS value, CAST(NULL AS DOUBLE) AS secondary_value, 'USD' AS unit
FROM newest n JOIN label l ON l.ticker = n.ticker
"""

LATEST_MACRO_ROWS_SQL = f"""
WITH newest AS (
  SELECT series_id, fecha, valor FROM (
    SELECT series_id, fecha, valor,
           row_number() OVER (PARTITION BY series_id ORDER BY fecha DESC) AS rn
    FROM raw_macro WHERE valor IS NOT NULL) WHERE rn = 1),
label AS (
  SELECT series_id, display_name, unit FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY display_name, unit) AS rn
    FROM ({DIM_INDICATOR_SQL})) WHERE rn = 1)
SELECT 'macro' AS metric_type, n.series_id AS metric_key, l.display_name AS metric_label, n.fecha,
       n.valor AS value, CAST(NULL AS DOUBLE) AS secondary_value, l.unit
FROM newest n JOIN label l ON l.series_id = n.series_id
"""

LATEST_FX_ROWS_SQL = f"""
SELECT 'fx' AS metric_type, casa AS metric_key, {FX_LABEL_CASE_SQL} AS metric_label,
       fecha, venta AS value, brecha_pct AS secondary_value, 'BOB' AS unit
FROM (
  SELECT casa, fecha, venta, brecha_pct,
         row_number() OVER (PARTITION BY casa
                            ORDER BY fecha DESC, venta DESC, brecha_pct DESC NULLS LAST) AS rn
  FROM exchange_rates WHERE venta IS NOT NULL)
WHERE rn = 1
"""

MARKET_OVERVIEW_SQL = f"""
SELECT * FROM ({LATEST_PRICE_ROWS_SQL})
UNION ALL
SELECT * FROM ({LATEST_MACRO_ROWS_SQL})
UNION ALL
SELECT * FROM ({LATEST_FX_ROWS_SQL})
"""

FX_LABEL_SQL = f"SELECT casa, {FX_LABEL_CASE_SQL} AS metric_label FROM (SELECT DISTINCT casa FROM exchange_rates)"

STG_PRICES_SQL = "SELECT ticker, fecha, open, high, low, close, volume FROM raw_prices"
STG_MACRO_SQL = "SELECT series_id, fecha, valor FROM raw_macro"
STG_FX_RATES_SQL = "SELECT fecha, casa, compra, venta, brecha_pct, imputado FROM exchange_rates"

SURROGATE_KEY_SQL = """
SELECT 'price' AS source, ticker AS part_key, fecha,
       md5(ticker || '-' || strftime(fecha, '%Y-%m-%d')) AS surrogate FROM raw_prices
UNION ALL
SELECT 'macro', series_id, fecha, md5(series_id || '-' || strftime(fecha, '%Y-%m-%d')) FROM raw_macro
"""

OBSERVED_KEYS_SQL = """
SELECT DISTINCT 'ticker' AS kind, ticker AS obs_key FROM raw_prices
UNION ALL
SELECT DISTINCT 'series', series_id FROM raw_macro
"""

UNCATALOGUED_KEYS_SQL = """
SELECT 'ticker' AS kind, ticker AS obs_key, count(*) AS bronze_rows FROM raw_prices
WHERE ticker NOT IN (SELECT ticker FROM asset_catalog WHERE ticker IS NOT NULL) GROUP BY ticker
UNION ALL
SELECT 'series', series_id, count(*) FROM raw_macro
WHERE series_id NOT IN (SELECT series_id FROM indicator_catalog WHERE series_id IS NOT NULL) GROUP BY series_id
"""

LABELLED_PRICES_SQL = f"""
SELECT f.price_key, f.ticker, f.fecha, f.open, f.high, f.low, f.close, f.volume, d.display_name
FROM ({FCT_DAILY_PRICES_SQL}) f JOIN ({DIM_ASSET_SQL}) d ON d.ticker = f.ticker
"""

LABELLED_MACRO_SQL = f"""
SELECT f.indicator_key, f.series_id, f.fecha, f.valor, d.display_name, d.unit
FROM ({FCT_MACRO_INDICATORS_SQL}) f JOIN ({DIM_INDICATOR_SQL}) d ON d.series_id = f.series_id
"""


# ---------------------------------------------------------------- jobs
def _silver(spark: SparkSession, base_dir: str):
    t = Tables(spark, base_dir)
    return t, staging.stg_prices(t.raw_prices), staging.stg_macro(t.raw_macro), staging.stg_fx_rates(t.exchange_rates)


def stg_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver prices: Bronze prices without the load timestamp."""
    return staging.stg_prices(Tables(spark, base_dir).raw_prices)


def stg_macro(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver macro observations, missing values kept."""
    return staging.stg_macro(Tables(spark, base_dir).raw_macro)


def stg_fx_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver exchange rates: the six columns of the external table."""
    return staging.stg_fx_rates(Tables(spark, base_dir).exchange_rates)


def fct_daily_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gold price fact with its surrogate key."""
    return marts.fct_daily_prices(stg_prices(spark, base_dir))


def fct_macro_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gold macro fact with its surrogate key, null values kept."""
    return marts.fct_macro_indicators(stg_macro(spark, base_dir))


def dim_asset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed tickers with catalog attributes or defaults."""
    t = Tables(spark, base_dir)
    return dimensions.dim_asset(staging.stg_prices(t.raw_prices), t.asset_catalog)


def dim_indicator(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed series with catalog label and unit or defaults."""
    t = Tables(spark, base_dir)
    return dimensions.dim_indicator(staging.stg_macro(t.raw_macro), t.indicator_catalog)


def labelled_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price facts with the asset's display name."""
    return marts.labelled_prices(fct_daily_prices(spark, base_dir), dim_asset(spark, base_dir))


def labelled_macro(spark: SparkSession, base_dir: str) -> DataFrame:
    """Macro facts with the indicator's display name and unit."""
    return marts.labelled_macro(fct_macro_indicators(spark, base_dir), dim_indicator(spark, base_dir))


def latest_price_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest close per observed ticker, as overview rows."""
    t = Tables(spark, base_dir)
    return marts.latest_price_rows_from_catalog(staging.stg_prices(t.raw_prices), t.asset_catalog)


def latest_macro_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest non-null value per observed series, as overview rows."""
    t = Tables(spark, base_dir)
    return marts.latest_macro_rows_from_catalog(staging.stg_macro(t.raw_macro), t.indicator_catalog)


def latest_fx_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest sell rate per exchange house, as overview rows."""
    return marts.latest_fx_rows(stg_fx_rates(spark, base_dir))


def fx_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display label of every exchange house."""
    return marts.fx_labels(stg_fx_rates(spark, base_dir))


def market_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The long market snapshot over the tables of ``base_dir``."""
    t, prices, macro, fx = _silver(spark, base_dir)
    return marts.market_overview_from_silver(prices, macro, fx, t.asset_catalog, t.indicator_catalog)


def surrogate_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """The surrogate key of every Bronze row of both grains."""
    t = Tables(spark, base_dir)
    prices = t.raw_prices.select(
        F.lit("price").alias("source"), F.col("ticker").alias("part_key"), "fecha", md5_key("ticker", "fecha").alias("surrogate")
    )
    macro = t.raw_macro.select(
        F.lit("macro").alias("source"), F.col("series_id").alias("part_key"), "fecha", md5_key("series_id", "fecha").alias("surrogate")
    )
    return prices.unionByName(macro)


def observed_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct tickers and series ids seen in Bronze."""
    t = Tables(spark, base_dir)
    return dimensions.observed_keys(staging.stg_prices(t.raw_prices), staging.stg_macro(t.raw_macro))


def uncatalogued_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed keys that fall back to default labels."""
    t = Tables(spark, base_dir)
    return dimensions.uncatalogued_keys(t.raw_prices, t.raw_macro, t.asset_catalog, t.indicator_catalog)


PERIOD_BARS_SQL = """
SELECT ticker, period, CAST(date_trunc(period, fecha) AS DATE) AS period_start,
       arg_min(open, fecha) AS open, max(high) AS high, min(low) AS low, arg_max(close, fecha) AS close,
       CAST(sum(volume) AS BIGINT) AS volume, count(*) AS days
FROM raw_prices CROSS JOIN (VALUES ('week'), ('month'), ('year')) AS p(period)
GROUP BY ticker, period, date_trunc(period, fecha)
"""


def period_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly, monthly and yearly bars for long-range charts."""
    return periods.period_bars(Tables(spark, base_dir).raw_prices)


MARKET_INDEX = "^ZX500"

ASSET_RISK_REPORT_SQL = """
WITH daily AS (
  SELECT ticker, fecha, close, close / lag(close) OVER (PARTITION BY ticker ORDER BY fecha) - 1 AS change,
         close / max(close) OVER (PARTITION BY ticker ORDER BY fecha) - 1 AS fall
  FROM raw_prices WHERE close > 0),
market AS (SELECT fecha, change AS market FROM daily WHERE ticker = '^ZX500' AND change IS NOT NULL)
SELECT ticker, count(*) AS days, arg_max(close, fecha) / arg_min(close, fecha) - 1 AS total_return,
       stddev_samp(change) AS volatility, min(fall) AS max_drawdown,
       CASE WHEN var_samp(market) FILTER (WHERE change IS NOT NULL) > 0
            THEN covar_samp(change, market) / var_samp(market) FILTER (WHERE change IS NOT NULL) END AS beta
FROM daily LEFT JOIN market USING (fecha) GROUP BY ticker
"""

def asset_risk_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Return, volatility, worst fall and market sensitivity of every asset."""
    return risk.asset_risk_report(Tables(spark, base_dir).raw_prices, MARKET_INDEX)


ASSET_CLASS_INDEX_SQL = """
WITH types AS (SELECT ticker, min(asset_type) AS asset_type FROM asset_catalog GROUP BY ticker),
daily AS (
  SELECT ticker, fecha, close / lag(close) OVER (PARTITION BY ticker ORDER BY fecha) - 1 AS change
  FROM raw_prices WHERE close > 0),
classes AS (
  SELECT coalesce(t.asset_type, 'unknown') AS asset_type, fecha, count(*) AS assets, avg(change) AS class_return
  FROM daily LEFT JOIN types t USING (ticker) WHERE change IS NOT NULL GROUP BY ALL)
SELECT *, 100 * product(1 + class_return) OVER (PARTITION BY asset_type ORDER BY fecha) AS level FROM classes
"""


def asset_class_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """A daily index of every asset class, to measure assets against their own kind."""
    tables = Tables(spark, base_dir)
    return risk.asset_class_index(tables.raw_prices, tables.asset_catalog)


INDICATOR_LINKS_SQL = f"""
WITH levels AS (
  SELECT asset_type, date_trunc('month', fecha) AS month, arg_max(level, fecha) AS last
  FROM ({ASSET_CLASS_INDEX_SQL}) GROUP BY ALL),
readings AS (
  SELECT series_id, date_trunc('month', fecha) AS month, arg_max(valor, fecha) AS last
  FROM raw_macro WHERE valor IS NOT NULL GROUP BY ALL),
gains AS (
  SELECT a.asset_type, a.month, a.last / b.last - 1 AS gain
  FROM levels a JOIN levels b ON b.asset_type = a.asset_type AND b.month = a.month - INTERVAL 1 MONTH),
changes AS (
  SELECT a.series_id, a.month, a.last - b.last AS change
  FROM readings a JOIN readings b ON b.series_id = a.series_id AND b.month = a.month - INTERVAL 1 MONTH)
SELECT asset_type, series_id, count(*) AS months,
       CASE WHEN count(*) >= 12 AND min(gain) < max(gain) AND min(change) < max(change)
            THEN greatest(-1, least(1, corr(gain, change))) END AS correlation
FROM gains JOIN changes USING (month) GROUP BY asset_type, series_id
"""


def indicator_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which macro indicators each asset class moves with, month by month."""
    tables = Tables(spark, base_dir)
    return risk.indicator_links(tables.raw_prices, tables.raw_macro, tables.asset_catalog)


PANEL_HOUSES = {"oficial": "official_rate", "binance": "parallel_rate"}
PANEL_SERIES = {
    "XPOLRATE": "policy_rate", "XJOBLESS": "unemployment", "XPRICEIX": "price_index", "XBOND10": "bond_yield"
}


def _rate_sql(house: str) -> str:
    return (
        "(SELECT fecha, max(venta) AS v FROM exchange_rates "
        f"WHERE casa = '{house}' AND venta IS NOT NULL GROUP BY fecha)"
    )


def _series_sql(series: str) -> str:
    return f"(SELECT fecha, valor AS v FROM raw_macro WHERE series_id = '{series}' AND valor IS NOT NULL)"


MARKET_PANEL_SQL = f"""
WITH p AS (
  SELECT ticker, fecha, close, lag(close) OVER (PARTITION BY ticker ORDER BY fecha) AS before FROM raw_prices)
SELECT p.ticker, p.fecha, p.close, CASE WHEN before <> 0 THEN close / before - 1 END AS daily_return,
       o.v AS official_rate, b.v AS parallel_rate, close * b.v AS close_bob,
       s1.v AS policy_rate, s2.v AS unemployment, s3.v AS price_index, s4.v AS bond_yield
FROM p ASOF LEFT JOIN {_rate_sql("oficial")} o ON p.fecha >= o.fecha
ASOF LEFT JOIN {_rate_sql("binance")} b ON p.fecha >= b.fecha
ASOF LEFT JOIN {_series_sql("XPOLRATE")} s1 ON p.fecha >= s1.fecha
ASOF LEFT JOIN {_series_sql("XJOBLESS")} s2 ON p.fecha >= s2.fecha
ASOF LEFT JOIN {_series_sql("XPRICEIX")} s3 ON p.fecha >= s3.fecha
ASOF LEFT JOIN {_series_sql("XBOND10")} s4 ON p.fecha >= s4.fecha
"""


def market_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every daily price with the exchange rates and indicators in force, for research and modelling."""
    t = Tables(spark, base_dir)
    return panel.market_panel(t.raw_prices, t.raw_macro, t.exchange_rates, PANEL_HOUSES, PANEL_SERIES)
