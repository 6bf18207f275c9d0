"""The full build: staging views, Gold tables, quality gates, publication.

``medallion_build`` builds the models in lineage order.  Catalogs and
staging become temporary views; dimensions, facts and the overview are
written into one new Gold version, each read back so downstream models and
checks start from the written table instead of recomputing its lineage.
After every model its declared checks run; a model whose upstream failed a
check (or was skipped) is skipped and keeps its previous Gold version.  The
quality report is written with the build, and the version becomes visible
only after all of it is complete.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.operators import dimensions, marts, quality, serving, staging
from tickerlake.plans import bronze, gold
from tickerlake.plans.quality import MODEL_ORDER
from tickerlake.session import new_work_dir
from tickerlake.sources.tables import RAW_MACRO, RAW_PRICES, Tables
from tickerlake.sources.versions import GoldStore, GroupedTable

log = logging.getLogger(__name__)

VIEW_MODELS = {"asset_catalog", "indicator_catalog", "stg_prices", "stg_macro", "stg_fx_rates"}

# Columns each written table is sorted by inside its files, for row-group
# skipping on the usual lookups (one ticker's or series' history).
WRITE_ORDER = {
    "dim_asset": ["ticker"],
    "dim_indicator": ["series_id"],
    "fct_daily_prices": ["ticker", "fecha"],
    "fct_macro_indicators": ["series_id", "fecha"],
    "market_overview": ["metric_type", "metric_key"],
}

# model -> (inputs, builder over the built inputs)
Builder = Callable[[Mapping[str, DataFrame]], DataFrame]
LINEAGE: dict[str, tuple[tuple[str, ...], Builder]] = {
    "asset_catalog": (("@asset_catalog",), lambda b: b["@asset_catalog"]),
    "indicator_catalog": (("@indicator_catalog",), lambda b: b["@indicator_catalog"]),
    "stg_prices": (("@raw_prices",), lambda b: staging.stg_prices(b["@raw_prices"])),
    "stg_macro": (("@raw_macro",), lambda b: staging.stg_macro(b["@raw_macro"])),
    "stg_fx_rates": (("@exchange_rates",), lambda b: staging.stg_fx_rates(b["@exchange_rates"])),
    "dim_asset": (("stg_prices", "asset_catalog"), lambda b: dimensions.dim_asset(b["stg_prices"], b["asset_catalog"])),
    "dim_indicator": (
        ("stg_macro", "indicator_catalog"),
        lambda b: dimensions.dim_indicator(b["stg_macro"], b["indicator_catalog"]),
    ),
    "fct_daily_prices": (("stg_prices",), lambda b: marts.fct_daily_prices(b["stg_prices"])),
    "fct_macro_indicators": (("stg_macro",), lambda b: marts.fct_macro_indicators(b["stg_macro"])),
    "market_overview": (
        ("fct_daily_prices", "dim_asset", "fct_macro_indicators", "dim_indicator", "stg_fx_rates"),
        lambda b: marts.market_overview(
            b["fct_daily_prices"], b["dim_asset"], b["fct_macro_indicators"], b["dim_indicator"], b["stg_fx_rates"]
        ),
    ),
}

BUILD_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("failed_checks", T.LongType()),
    ]
)


def upstream(model: str) -> set[str]:
    """Every model the given one is built from, transitively."""
    seen: set[str] = set()
    stack = [m for m in LINEAGE[model][0] if not m.startswith("@")]
    while stack:
        m = stack.pop()
        if m not in seen:
            seen.add(m)
            stack.extend(x for x in LINEAGE[m][0] if not x.startswith("@"))
    return seen


@dataclass
class BuildResult:
    report: DataFrame  # (model, status, row_count, failed_checks)
    checks: DataFrame  # the quality report of the build
    version: int
    models: dict[str, DataFrame]


def _write_model(
    store: GoldStore, version: int, model: str, df: DataFrame, years: Collection[int] | None
) -> DataFrame:
    """Write one model of ``version`` and read it back; a fact's unchanged years are taken over."""
    if not model.startswith("fct_"):
        return store.spark.read.parquet(store.write(version, model, df, WRITE_ORDER.get(model)))
    table = GroupedTable(store, version, model, df.schema, "fecha")
    # A version that skipped the model may have missed changes of other years.
    if not table.in_newest_version():
        years = None
    if years is not None:
        df = df.where(F.year("fecha").isin(list(years)))
    table.publish(df, WRITE_ORDER.get(model), years)
    return table.read(version)


def medallion_build(
    sources: Mapping[str, DataFrame],
    store: GoldStore,
    checks: Sequence[quality.Check] | None = None,
    changed_years: Mapping[str, Collection[int]] | None = None,
    attached: Mapping[str, DataFrame] | None = None,
) -> BuildResult:
    """Build every model from ``sources`` (raw_prices, raw_macro,
    exchange_rates, asset_catalog, indicator_catalog) into a new version of
    ``store``, gating each model on the checks of its upstream models.

    Facts are kept in yearly slices.  ``changed_years`` gives, by fact model,
    the years that differ from the version before; only those are written if
    that version has the model.  ``attached`` tables become part of the version.
    """
    spark = store.spark
    checks = quality.declared_checks() if checks is None else list(checks)
    built: dict[str, DataFrame] = {f"@{k}": v for k, v in sources.items()}
    failed: set[str] = set()
    skipped: set[str] = set()
    rows = []
    check_parts = []
    version = store.begin()
    for model in MODEL_ORDER:
        if upstream(model) & (failed | skipped):
            skipped.add(model)
            rows.append((model, "skipped", None, None))
            log.info("skip %s: an upstream model failed its checks", model)
            continue
        inputs, builder = LINEAGE[model]
        df = builder(built)
        if model in VIEW_MODELS:
            df.createOrReplaceTempView(model)
            built[model] = df
        else:
            built[model] = _write_model(store, version, model, df, (changed_years or {}).get(model))
        own = [c for c in checks if c.model == model and all(n in built for n in c.needs)]
        n_failed = 0
        if own:
            part = quality.quality_report(built, own)
            result = part.collect()
            check_parts.extend(result)
            n_failed = sum(1 for r in result if not r["passed"])
        if n_failed:
            failed.add(model)
        rows.append((model, "built", built[model].count(), n_failed))
    checks_df = spark.createDataFrame(check_parts, "model string, check_name string, column_name string, failures bigint, passed boolean")
    store.write(version, "_quality_report", checks_df)
    for name, table in (attached or {}).items():
        store.write(version, name, table)
    store.commit(version)
    report = spark.createDataFrame(rows, BUILD_REPORT_SCHEMA)
    return BuildResult(report, store.resolve(version).read("_quality_report"), version, built)


def sources_of(t: Tables, raw_prices: DataFrame | None = None, raw_macro: DataFrame | None = None) -> dict[str, DataFrame]:
    return {
        "raw_prices": t.raw_prices if raw_prices is None else raw_prices,
        "raw_macro": t.raw_macro if raw_macro is None else raw_macro,
        "exchange_rates": t.exchange_rates,
        "asset_catalog": t.asset_catalog,
        "indicator_catalog": t.indicator_catalog,
    }


def build_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the gated build over ``base_dir`` into a fresh Gold store and
    return the per-model build report."""
    store = GoldStore(spark, f"{new_work_dir(spark, 'medallion-build')}/gold")
    return medallion_build(sources_of(Tables(spark, base_dir)), store).report


@dataclass
class RefreshResult:
    overview: DataFrame
    prices_loaded: int
    macro_loaded: int
    build: BuildResult


def refresh(spark: SparkSession, t: Tables, work_dir: str) -> RefreshResult:
    """Price load, then macro load (quarantine), then the gated build.

    Both Bronze tables become visible together once both loads are written,
    so a failed load leaves every table as it was and a retry in the same
    folder starts from there.  Readers get the overview of the build, which
    publishes it only if no check upstream of it fails; the returned overview
    of the refreshed data is kept with the run and not published.
    """
    store = GoldStore(spark, f"{work_dir}/bronze")
    run = store.begin()
    side = f"{work_dir}/runs/{run:06d}"
    prices = bronze.load_prices(
        t.price_bars,
        GroupedTable(store, run, "raw_prices", RAW_PRICES, "fecha"),
        seed=t.raw_prices,
        load_time=bronze.landing_time(t.price_bars),
        skip_log_path=f"{side}/skipped_bars",
    )
    macro = bronze.load_macro(
        t.macro_payloads,
        GroupedTable(store, run, "raw_macro", RAW_MACRO, "fecha"),
        seed=t.raw_macro,
        load_time=bronze.landing_time(t.macro_payloads),
        strict=False,
        quarantine_path=f"{side}/quarantine",
        staging_path=f"{side}/observations",
    )
    store.commit(run)
    result = medallion_build(sources_of(t, prices.table, macro.table), GoldStore(spark, f"{work_dir}/gold"))
    overview = marts.market_overview_from_silver(
        staging.stg_prices(prices.table),
        staging.stg_macro(macro.table),
        staging.stg_fx_rates(t.exchange_rates),
        t.asset_catalog,
        t.indicator_catalog,
    )
    overview.write.mode("errorifexists").parquet(f"{side}/overview")
    return RefreshResult(spark.read.parquet(f"{side}/overview"), prices.loaded, macro.loaded, result)


def full_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both loads and the build over ``base_dir``; the refreshed overview."""
    return refresh(spark, Tables(spark, base_dir), new_work_dir(spark, "full-refresh")).overview


def publish_overview(store: GoldStore, overview: DataFrame) -> int:
    """Publish an overview as a new Gold version."""
    version = store.begin()
    store.write(version, "market_overview", overview)
    store.commit(version)
    return version


def snapshot_document(store: GoldStore, version: int | None = None) -> DataFrame:
    """The dashboard record from one pinned Gold version: latest prices,
    latest macro and the FX record all come from the same overview table,
    however many versions are published meanwhile."""
    snapshot = store.resolve(version)
    overview = snapshot.read("market_overview")
    return serving.overview_document(overview).withColumn("gold_version", F.lit(snapshot.version).cast("long"))


def snapshot_read(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the overview of ``base_dir`` and serve it from one version."""
    store = GoldStore(spark, f"{new_work_dir(spark, 'snapshot-read')}/gold")
    publish_overview(store, gold.market_overview(spark, base_dir))
    return snapshot_document(store)


FULL_REFRESH_SQL = (
    f"WITH loaded_prices AS ({bronze.UPSERTED_PRICES_SQL}), loaded_macro AS ({bronze.UPSERTED_MACRO_SQL})\n"
    + gold.MARKET_OVERVIEW_SQL.replace("raw_prices", "loaded_prices").replace("raw_macro", "loaded_macro")
)
