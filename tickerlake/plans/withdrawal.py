"""Take back faulty vendor deliveries: Bronze prices fall back to what was known before them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.parsing import PRICE_MEASURES
from tickerlake.plans import bronze
from tickerlake.session import new_work_dir
from tickerlake.sources.tables import RAW_PRICES, Tables
from tickerlake.sources.versions import VersionedTable

UTC = dt.timezone.utc
FAULTY_FROM, FAULTY_UNTIL = dt.datetime(2026, 5, 1, tzinfo=UTC), dt.datetime(2026, 6, 1, tzinfo=UTC)
MEASURES = [*PRICE_MEASURES, "volume"]

_IN_SPAN = "fetched_at >= TIMESTAMPTZ '2026-05-01 00:00:00+00' AND fetched_at < TIMESTAMPTZ '2026-06-01 00:00:00+00'"
DELIVERY_WITHDRAWAL_SQL = f"""
WITH sound_bars AS (SELECT * FROM price_bars WHERE NOT ({_IN_SPAN})),
w AS (SELECT * FROM ({bronze.PRICE_WINNERS_SQL}) WHERE {_IN_SPAN}),
f AS (
  SELECT ticker, fecha, open, high, low, close, volume FROM ({bronze.PRICE_WINNERS_SQL.replace("price_bars", "sound_bars")})
  UNION ALL
  SELECT ticker, fecha, open, high, low, close, volume FROM raw_prices r
  WHERE ingested_at < TIMESTAMPTZ '2026-05-01 00:00:00+00' AND NOT EXISTS (
    SELECT 1 FROM ({bronze.PRICE_WINNERS_SQL.replace("price_bars", "sound_bars")}) s WHERE s.ticker = r.ticker AND s.fecha = r.fecha)
)
SELECT w.ticker, w.fecha,
       CASE WHEN f.ticker IS NULL THEN 'removed'
            WHEN (f.open, f.high, f.low, f.close, f.volume) = (w.open, w.high, w.low, w.close, w.volume) THEN 'unchanged'
            ELSE 'replaced' END AS action,
       f.open, f.high, f.low, f.close, f.volume
FROM w LEFT JOIN f ON f.ticker = w.ticker AND f.fecha = w.fecha
"""


def fetched_within(since: dt.datetime, until: dt.datetime) -> Column:
    return (F.col("fetched_at") >= F.lit(since)) & (F.col("fetched_at") < F.lit(until))


def corrections(price_bars: DataFrame, earlier: DataFrame, since: dt.datetime, until: dt.datetime) -> DataFrame:
    """The fallback of every (ticker, fecha) whose winning bar was fetched from ``since`` to before ``until``.

    That is the winner among its other bars, else its row in ``earlier``, the
    Bronze table before these bars were loaded, if loaded before the span.
    ``action`` is removed without a fallback, unchanged if it has the same
    measures, else replaced.  One aggregation finds both winners.
    """
    bar, values = F.struct(*bronze.DELIVERY_ORDER, *MEASURES), lambda row: F.struct(*(F.col(f"{row}.{name}") for name in MEASURES))
    winners = (
        bronze.price_batch(price_bars)
        .groupBy(*bronze.PRICE_KEYS)
        .agg(F.max(bar).alias("winner"), F.max(F.when(~fetched_within(since, until), bar)).alias("sound"))
        .where((F.col("winner.fetched_at") >= F.lit(since)) & (F.col("winner.fetched_at") < F.lit(until)))
    )
    known = earlier.where(F.col("ingested_at") < F.lit(since)).select(*bronze.PRICE_KEYS, F.struct(*MEASURES).alias("known"))
    fallback = F.when(F.col("sound").isNotNull(), values("sound")).when(F.col("known").isNotNull(), values("known"))
    found = winners.join(known, bronze.PRICE_KEYS, "left").withColumn("fallback", fallback)
    same = F.col("fallback").eqNullSafe(values("winner"))
    action = F.when(F.col("fallback").isNull(), "removed").when(same, "unchanged").otherwise("replaced")
    return found.select(*bronze.PRICE_KEYS, action.alias("action"), "fallback.*")


def withdraw(
    price_bars: DataFrame, store: VersionedTable, earlier: DataFrame, since: dt.datetime, until: dt.datetime, load_time: dt.datetime
) -> DataFrame:
    """Correct the store's Bronze prices in one new version and return the corrections.

    Only years with a changed row are written.  Load later landings without
    the withdrawn bars (``~fetched_within(since, until)``).
    """
    log = new_work_dir(store.spark, "withdrawn-bars")
    corrections(price_bars, earlier, since, until).write.parquet(log)
    found = store.spark.read.parquet(log)
    changed = found.where(F.col("action") != "unchanged")
    years = [year for (year,) in changed.select(F.year("fecha")).distinct().collect()]
    if years:
        kept = store.read(years=years).join(changed, bronze.PRICE_KEYS, "left_anti")
        restored = changed.where(F.col("action") == "replaced").withColumn("ingested_at", F.lit(load_time)).select(*kept.columns)
        store.publish(kept.unionByName(restored), sort_by=bronze.PRICE_KEYS, years=years)
    return found


def delivery_withdrawal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load all landed bars, then take back those fetched in the faulty span; what that did to each price."""
    t = Tables(spark, base_dir)
    store = VersionedTable(spark, f"{new_work_dir(spark, 'delivery-withdrawal')}/raw_prices", RAW_PRICES, "fecha")
    at = bronze.landing_time(t.price_bars)
    bronze.load_prices(t.price_bars, store, seed=t.raw_prices, load_time=at)
    return withdraw(t.price_bars, store, t.raw_prices, FAULTY_FROM, FAULTY_UNTIL, at)
