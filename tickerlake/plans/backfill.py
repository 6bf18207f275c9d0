"""Load the price history that users asked for and did not get."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.parsing import bar_date
from tickerlake.operators import scopes, serving
from tickerlake.plans import bronze
from tickerlake.plans.serving import TICKER_LOOKUP_SQL
from tickerlake.session import new_work_dir
from tickerlake.sources.tables import RAW_PRICES, Tables
from tickerlake.sources.versions import VersionedTable

REQUESTED_BACKFILL_SQL = f"""
WITH unserved AS (
  SELECT r.path_key, r.desde, r.hasta FROM ({TICKER_LOOKUP_SQL}) l JOIN api_requests r USING (request_id) WHERE l.status <> 'ok'
), asked_bars AS (
  SELECT * FROM price_bars b WHERE EXISTS (
    SELECT 1 FROM unserved u WHERE u.path_key = b.ticker
    AND (u.desde IS NULL OR {bronze.BAR_DATE_SQL} >= u.desde) AND (u.hasta IS NULL OR {bronze.BAR_DATE_SQL} <= u.hasta)
    AND {bronze.BAR_DATE_SQL} IS NOT NULL)
), w AS ({bronze.PRICE_WINNERS_SQL.replace("price_bars", "asked_bars")})
SELECT ticker, fecha, open, high, low, close, volume, ingested_at FROM raw_prices r
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.ticker = r.ticker AND w.fecha = r.fecha)
UNION ALL
SELECT ticker, fecha, open, high, low, close, volume, (SELECT max(fetched_at) FROM price_bars) FROM w
"""


def unserved_ranges(requests: DataFrame, prices: DataFrame) -> DataFrame:
    """Per ticker, the disjoint date ranges of requests that found no row."""
    asked = requests.withColumns({"asked_from": F.col("desde"), "asked_to": F.col("hasta")})
    looked = serving.ticker_lookup(asked, prices, carry=["asked_from", "asked_to"])
    unserved = looked.where(F.col("status") != "ok").selectExpr("path_key AS ticker", "asked_from AS desde", "asked_to AS hasta")
    return scopes.merged_ranges(unserved)


def load_requested(
    price_bars: DataFrame,
    requests: DataFrame,
    store: VersionedTable,
    *,
    seed: DataFrame | None = None,
    load_time: dt.datetime | None = None,
) -> bronze.LoadResult:
    """Load only the landed bars that unserved requests cover, as one new version of Bronze prices.

    Bars without a valid date lie in no range and are skipped.
    """
    prices = store.read() if store.exists() else seed if seed is not None else store.read_or_empty()
    dated = price_bars.withColumn("__day", bar_date("bar_ts")).where(F.col("__day").isNotNull())
    # The load reads its batch several times; the ranges are looked up once.
    ranges = new_work_dir(store.spark, "asked-ranges")
    unserved_ranges(requests, prices).write.parquet(ranges)
    asked = scopes.rows_in_ranges(dated, store.spark.read.parquet(ranges), "__day").drop("__day")
    return bronze.load_prices(asked, store, seed=seed, load_time=load_time)


def requested_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bronze prices after loading what the request log asked for in vain."""
    t = Tables(spark, base_dir)
    store = VersionedTable(spark, f"{new_work_dir(spark, 'requested-backfill')}/raw_prices", RAW_PRICES, "fecha")
    return load_requested(t.price_bars, t.api_requests, store, seed=t.raw_prices, load_time=bronze.landing_time(t.price_bars)).table
