"""Past states: vintages of macro values, the overview month by month, and what a refresh would change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators import marts, staging, timeline
from tickerlake.operators.latest import latest_per_key, newest_per_key
from tickerlake.plans import bronze, build, gold
from tickerlake.sources.tables import Tables

MACRO_VINTAGES_SQL = f"""
WITH delivered AS (
  SELECT *, row_number() OVER own AS place, lag(valor) OVER own AS before FROM ({bronze.MACRO_BATCH_SQL})
  WINDOW own AS (PARTITION BY series_id, fecha ORDER BY fetched_at, fetch_id, valor NULLS FIRST)
), starts AS (
  SELECT *, row_number() OVER own AS version, lead(fetched_at) OVER own AS valid_to FROM delivered
  WHERE place = 1 OR valor IS DISTINCT FROM before
  WINDOW own AS (PARTITION BY series_id, fecha ORDER BY place)
)
SELECT series_id, fecha, version, valor, fetched_at AS valid_from, valid_to FROM starts
"""

OVERVIEW_HISTORY_SQL = """
WITH v AS (
  SELECT 'price' AS metric_type, ticker AS metric_key, fecha, close AS value, CAST(NULL AS DOUBLE) AS secondary_value FROM raw_prices
  UNION ALL SELECT 'macro', series_id, fecha, valor, NULL FROM raw_macro WHERE valor IS NOT NULL
  UNION ALL SELECT 'fx', casa, fecha, venta, brecha_pct FROM exchange_rates WHERE venta IS NOT NULL
), months AS (
  SELECT last_day(CAST(unnest(generate_series(date_trunc('month', min(fecha)), date_trunc('month', max(fecha)), INTERVAL 1 MONTH)) AS DATE))
         AS month_end FROM v
), standing AS (
  SELECT month_end, v.* FROM months JOIN v ON v.fecha <= month_end
  QUALIFY row_number() OVER (PARTITION BY month_end, metric_type, metric_key
                             ORDER BY fecha DESC, value DESC, secondary_value DESC NULLS LAST) = 1
)
SELECT month_end, metric_type, metric_key, fecha, value, secondary_value,
       CASE WHEN before <> 0 THEN (value / before - 1) * 100 END AS change_pct
FROM (SELECT *, lag(value) OVER (PARTITION BY metric_type, metric_key ORDER BY month_end) AS before FROM standing)
"""

REFRESH_IMPACT_SQL = f"""
SELECT coalesce(o.metric_type, n.metric_type) AS metric_type, coalesce(o.metric_key, n.metric_key) AS metric_key,
       CASE WHEN o.metric_key IS NULL THEN 'added' WHEN n.metric_key IS NULL THEN 'removed'
            WHEN o.fecha <> n.fecha THEN 'moved' WHEN o.value IS DISTINCT FROM n.value THEN 'revised' ELSE 'same' END AS status,
       o.fecha AS old_fecha, n.fecha AS new_fecha, o.value AS old_value, n.value AS new_value,
       CASE WHEN o.value <> 0 THEN (n.value / o.value - 1) * 100 END AS change_pct
FROM ({gold.MARKET_OVERVIEW_SQL}) o
FULL JOIN ({build.FULL_REFRESH_SQL}) n ON n.metric_type = o.metric_type AND n.metric_key = o.metric_key
"""


def macro_vintages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every value that each indicator's observation has had, and when it applied, to repeat past analyses."""
    observed = bronze.macro_batch(Tables(spark, base_dir).macro_payloads)
    return timeline.value_versions(observed, bronze.MACRO_KEYS, "valor", bronze.DELIVERY_ORDER)


def overview_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The market overview as of every month's end, each metric with its own date."""
    t = Tables(spark, base_dir)
    newest = timeline.newest_by_month(t.raw_prices, t.raw_macro, t.exchange_rates)
    dates = (
        t.raw_prices.select("fecha")
        .union(t.raw_macro.where(F.col("valor").isNotNull()).select("fecha"))
        .union(t.exchange_rates.where(F.col("venta").isNotNull()).select("fecha"))
    )
    return timeline.month_by_month(newest, dates.agg(F.trunc(F.max("fecha"), "month")).scalar())


def refreshed_closes(prices: DataFrame, landed: DataFrame) -> DataFrame:
    """(ticker, fecha, close) of each ticker's newest date after loading the landed batch.

    A load never removes a date, so the newest row of either side decides, the
    batch's on the same date; the tables need not be merged.
    """
    newest = [F.desc("fecha"), *(F.desc(name) for name in bronze.DELIVERY_ORDER)]
    batch = latest_per_key(landed.select("ticker", "fecha", "close", *bronze.DELIVERY_ORDER), ["ticker"], newest)
    both = marts.newest_closes(prices).withColumn("place", F.struct("fecha", F.lit(0).alias("loaded"))).unionByName(
        batch.select("ticker", "fecha", "close", F.struct("fecha", F.lit(1).alias("loaded")).alias("place"))
    )
    return newest_per_key(both, ["ticker"], "place", ["fecha", "close"])


def refresh_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """What both loads and a rebuild would change in the market overview; nothing is written."""
    t = Tables(spark, base_dir)
    rates = marts.latest_fx_rows(staging.stg_fx_rates(t.exchange_rates))
    macro = bronze.upsert_macro_batch(t.raw_macro, bronze.macro_batch(t.macro_payloads))

    def snapshot(closes: DataFrame, values: DataFrame) -> DataFrame:
        prices = closes.select(F.lit("price").alias("metric_type"), F.col("ticker").alias("metric_key"), "fecha", F.col("close").alias("value"))
        series = values.select(F.lit("macro"), "series_id", "fecha", "valor")
        return prices.union(series).union(rates.select("metric_type", "metric_key", "fecha", "value"))

    before = snapshot(marts.newest_closes(t.raw_prices), marts.newest_values(t.raw_macro))
    after = snapshot(refreshed_closes(t.raw_prices, bronze.price_batch(t.price_bars)), marts.newest_values(macro))
    return timeline.compare_snapshots(before, after)
