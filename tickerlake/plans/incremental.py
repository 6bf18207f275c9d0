"""Bring Gold up to date after new landings, writing only what they change, with a log of every changed row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.keys import surrogate_key
from tickerlake.functions.parsing import PRICE_MEASURES
from tickerlake.operators import marts, timeline
from tickerlake.plans import bronze, build
from tickerlake.plans.timeline import REFRESH_IMPACT_SQL
from tickerlake.session import new_work_dir
from tickerlake.sources.tables import RAW_MACRO, RAW_PRICES, Tables
from tickerlake.sources.versions import GoldStore, GroupedTable

CHANGES = "_changes"
SOURCE = "_source"
_CHANGED_PRICE_SQL = " OR ".join(f"o.{name} IS DISTINCT FROM n.{name}" for name in (*PRICE_MEASURES, "volume"))

INCREMENTAL_BUILD_SQL = f"""
WITH new_prices AS ({bronze.UPSERTED_PRICES_SQL}), new_macro AS ({bronze.UPSERTED_MACRO_SQL})
SELECT 'fct_daily_prices' AS model, md5(n.ticker || '-' || strftime(n.fecha, '%Y-%m-%d')) AS row_key,
       CASE WHEN o.ticker IS NULL THEN 'insert' ELSE 'update' END AS change
FROM new_prices n LEFT JOIN raw_prices o ON o.ticker = n.ticker AND o.fecha = n.fecha WHERE o.ticker IS NULL OR {_CHANGED_PRICE_SQL}
UNION ALL
SELECT 'fct_macro_indicators', md5(n.series_id || '-' || strftime(n.fecha, '%Y-%m-%d')),
       CASE WHEN o.series_id IS NULL THEN 'insert' ELSE 'update' END
FROM new_macro n LEFT JOIN raw_macro o ON o.series_id = n.series_id AND o.fecha = n.fecha
WHERE o.series_id IS NULL OR o.valor IS DISTINCT FROM n.valor
UNION ALL
SELECT 'dim_asset', ticker, 'insert' FROM (SELECT ticker FROM new_prices EXCEPT SELECT ticker FROM raw_prices)
UNION ALL
SELECT 'dim_indicator', series_id, 'insert' FROM (SELECT series_id FROM new_macro EXCEPT SELECT series_id FROM raw_macro)
UNION ALL
SELECT 'market_overview', metric_type || ':' || metric_key,
       CASE status WHEN 'added' THEN 'insert' WHEN 'removed' THEN 'delete' ELSE 'update' END
FROM ({REFRESH_IMPACT_SQL}) WHERE status <> 'same'
"""


def changed_keys(before: DataFrame, after: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Keys of ``after`` that ``before`` lacks or has with other measures, with ``change``; loads delete none."""
    old = before.select(*keys, F.struct(*measures).alias("old"))
    joined = after.select(*keys, F.struct(*measures).alias("new")).join(old, list(keys), "left")
    change = F.when(F.col("old").isNull(), "insert").when(~F.col("old").eqNullSafe(F.col("new")), "update")
    return joined.select(*keys, change.alias("change")).where(F.col("change").isNotNull())


def _log(model: str, rows: DataFrame, row_key, change) -> DataFrame:
    return rows.select(F.lit(model).alias("model"), row_key.alias("row_key"), change.alias("change"))


def fact_and_dimension_changes(changed: DataFrame, before: DataFrame, key: str, fact: str, dimension: str) -> DataFrame:
    """Log rows of a fact and of the keys it newly brings to its dimension."""
    inserted = changed.where(F.col("change") == "insert").select(key).distinct()
    new = inserted.join(before.select(key).distinct(), key, "left_anti")
    return _log(fact, changed, surrogate_key(key, "fecha"), F.col("change")).union(_log(dimension, new, F.col(key), F.lit("insert")))


def overview_changes(before: Sequence[DataFrame], after: Sequence[DataFrame]) -> DataFrame:
    """Log rows of the overview's price and macro metrics, from (prices, macro) before and after; rates never change."""

    def snapshot(prices: DataFrame, macro: DataFrame) -> DataFrame:
        closes = marts.newest_closes(prices).select(F.lit("price").alias("metric_type"), F.col("ticker").alias("metric_key"), "fecha", F.col("close").alias("value"))
        return closes.union(marts.newest_values(macro).select(F.lit("macro"), "series_id", "fecha", "valor"))

    compared = timeline.compare_snapshots(snapshot(*before), snapshot(*after)).where(F.col("status") != "same")
    change = F.when(F.col("status") == "added", "insert").when(F.col("status") == "removed", "delete").otherwise("update")
    return _log("market_overview", compared, F.concat_ws(":", "metric_type", "metric_key"), change)


def update_gold(spark: SparkSession, t: Tables, work_dir: str) -> tuple[DataFrame, build.BuildResult]:
    """Load both landings into the Bronze group of ``work_dir`` and update its Gold; the log and the build.

    Changes are those since the Bronze version that Gold was last built from,
    so a run that failed between its loads and its build is made up for.  Only
    years whose slices differ are compared, and only those with a changed row
    are written.  The first run starts from the given Bronze tables.  Gold
    becomes visible as one version, which holds the log; without new landings
    the log is empty.
    """
    group, gold = GoldStore(spark, f"{work_dir}/bronze"), GoldStore(spark, f"{work_dir}/gold")
    source = gold.resolve().read(SOURCE).first()[0] if gold.versions() else None
    run = group.begin()
    side = f"{work_dir}/runs/{run:06d}"
    prices = bronze.load_prices(
        t.price_bars, GroupedTable(group, run, "raw_prices", RAW_PRICES, "fecha"),
        seed=t.raw_prices, load_time=bronze.landing_time(t.price_bars),
    )
    macro = bronze.load_macro(
        t.macro_payloads, GroupedTable(group, run, "raw_macro", RAW_MACRO, "fecha"),
        seed=t.raw_macro, load_time=bronze.landing_time(t.macro_payloads), strict=False, staging_path=f"{side}/observations",
    )
    group.commit(run)

    old, new = group.resolve(source) if source else None, group.resolve(run)
    before, logs, fact_years = [], [], {}
    for name, seed, loaded, keys, measures, fact, dimension in (
        ("raw_prices", t.raw_prices, prices.table, bronze.PRICE_KEYS, [*PRICE_MEASURES, "volume"], "fct_daily_prices", "dim_asset"),
        ("raw_macro", t.raw_macro, macro.table, bronze.MACRO_KEYS, ["valor"], "fct_macro_indicators", "dim_indicator"),
    ):
        known = old.slices(name) if old else {}
        whole = old.read(name) if known else seed
        before.append(whole)
        if known:
            years = [int(year) for year, path in new.slices(name).items() if known.get(year) != path]
            changed = changed_keys(old.read(name, years), new.read(name, years), keys, measures)
        else:
            changed = changed_keys(seed, loaded, keys, measures)
        changed.write.parquet(f"{side}/{fact}")
        changed = spark.read.parquet(f"{side}/{fact}")
        fact_years[fact] = [year for (year,) in changed.select(F.year("fecha")).distinct().collect()]
        logs.append(fact_and_dimension_changes(changed, whole, keys[0], fact, dimension))
    log = logs[0].union(logs[1]).union(overview_changes(before, [prices.table, macro.table]))
    attached = {CHANGES: log, SOURCE: spark.createDataFrame([(run,)], "bronze_version long")}
    result = build.medallion_build(
        build.sources_of(t, prices.table, macro.table), gold, changed_years=fact_years, attached=attached
    )
    return gold.resolve(result.version).read(CHANGES), result


def incremental_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row of Gold that loading the landings changes."""
    return update_gold(spark, Tables(spark, base_dir), new_work_dir(spark, "incremental-build"))[0]
