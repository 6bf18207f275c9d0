"""Quality jobs: the declared assertions over the models of a folder.

``build_models`` composes every model lazily from Bronze, the catalogs and
the exchange rates; the check jobs run the assertions over them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlake.operators import dimensions, marts, quality, staging
from tickerlake.plans import gold
from tickerlake.session import new_work_dir
from tickerlake.sources.tables import Tables

MODEL_ORDER = [
    "asset_catalog",
    "indicator_catalog",
    "stg_prices",
    "stg_macro",
    "stg_fx_rates",
    "dim_asset",
    "dim_indicator",
    "fct_daily_prices",
    "fct_macro_indicators",
    "market_overview",
]


def models_from_tables(
    raw_prices: DataFrame,
    raw_macro: DataFrame,
    exchange_rates: DataFrame,
    asset_catalog: DataFrame,
    indicator_catalog: DataFrame,
) -> dict[str, DataFrame]:
    """Every model, lazily, keyed by name (the build's lineage in code)."""
    m = {"asset_catalog": asset_catalog, "indicator_catalog": indicator_catalog}
    m["stg_prices"] = staging.stg_prices(raw_prices)
    m["stg_macro"] = staging.stg_macro(raw_macro)
    m["stg_fx_rates"] = staging.stg_fx_rates(exchange_rates)
    m["dim_asset"] = dimensions.dim_asset(m["stg_prices"], asset_catalog)
    m["dim_indicator"] = dimensions.dim_indicator(m["stg_macro"], indicator_catalog)
    m["fct_daily_prices"] = marts.fct_daily_prices(m["stg_prices"])
    m["fct_macro_indicators"] = marts.fct_macro_indicators(m["stg_macro"])
    m["market_overview"] = marts.market_overview(
        m["fct_daily_prices"], m["dim_asset"], m["fct_macro_indicators"], m["dim_indicator"], m["stg_fx_rates"]
    )
    return m


def build_models(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    t = Tables(spark, base_dir)
    return models_from_tables(t.raw_prices, t.raw_macro, t.exchange_rates, t.asset_catalog, t.indicator_catalog)


# ---------------------------------------------------------------- SQL
MODEL_SQL = {
    "asset_catalog": "SELECT * FROM asset_catalog",
    "indicator_catalog": "SELECT * FROM indicator_catalog",
    "stg_prices": gold.STG_PRICES_SQL,
    "stg_macro": gold.STG_MACRO_SQL,
    "stg_fx_rates": gold.STG_FX_RATES_SQL,
    "dim_asset": gold.DIM_ASSET_SQL,
    "dim_indicator": gold.DIM_INDICATOR_SQL,
    "fct_daily_prices": gold.FCT_DAILY_PRICES_SQL,
    "fct_macro_indicators": gold.FCT_MACRO_INDICATORS_SQL,
    "market_overview": gold.MARKET_OVERVIEW_SQL,
}

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS failures, "
    f"count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM ({MODEL_SQL[m]})"
    for m, cols in quality.NOT_NULL_COLUMNS.items()
    for c in cols
)

CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, CAST({c} AS VARCHAR) AS dup_value, count(*) AS occurrences "
    f"FROM ({MODEL_SQL[m]}) WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for m, c in quality.UNIQUE_COLUMNS
)

CHECK_RELATIONSHIPS_SQL = f"""
SELECT 'fct_daily_prices' AS model, 'ticker' AS column_name, f.ticker AS orphan_value, f.price_key AS row_key
FROM ({gold.FCT_DAILY_PRICES_SQL}) f
WHERE f.ticker IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ({gold.DIM_ASSET_SQL}) d WHERE d.ticker = f.ticker)
UNION ALL
SELECT 'fct_macro_indicators', 'series_id', f.series_id, f.indicator_key
FROM ({gold.FCT_MACRO_INDICATORS_SQL}) f
WHERE f.series_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ({gold.DIM_INDICATOR_SQL}) d WHERE d.series_id = f.series_id)
"""

CHECK_ACCEPTED_VALUES_SQL = """
SELECT casa, count(*) AS occurrences FROM exchange_rates
WHERE casa IS NOT NULL AND casa NOT IN ('oficial', 'binance') GROUP BY casa
"""

CHECK_UNIQUE_COMBINATION_SQL = f"""
SELECT metric_type, metric_key, count(*) AS occurrences FROM ({gold.MARKET_OVERVIEW_SQL})
GROUP BY metric_type, metric_key HAVING count(*) > 1
"""


def _count_sql(model: str, check: str, column_name: str, violations_sql: str) -> str:
    return (
        f"SELECT '{model}' AS model, '{check}' AS check_name, '{column_name}' AS column_name, "
        f"count(*) AS failures, count(*) = 0 AS passed FROM ({violations_sql})"
    )


QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT '{m}' AS model, 'not_null' AS check_name, '{c}' AS column_name, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS failures, count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed "
        f"FROM ({MODEL_SQL[m]})"
        for m, cols in quality.NOT_NULL_COLUMNS.items()
        for c in cols
    ]
    + [
        _count_sql(m, "unique", c, f"SELECT {c} FROM ({MODEL_SQL[m]}) WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1")
        for m, c in quality.UNIQUE_COLUMNS
    ]
    + [
        _count_sql(
            "fct_daily_prices", "relationships", "ticker",
            f"SELECT * FROM ({CHECK_RELATIONSHIPS_SQL}) WHERE model = 'fct_daily_prices'",
        ),
        _count_sql(
            "fct_macro_indicators", "relationships", "series_id",
            f"SELECT * FROM ({CHECK_RELATIONSHIPS_SQL}) WHERE model = 'fct_macro_indicators'",
        ),
        _count_sql("stg_fx_rates", "accepted_values", "casa", CHECK_ACCEPTED_VALUES_SQL),
        _count_sql("market_overview", "unique_combination", "metric_type,metric_key", CHECK_UNIQUE_COMBINATION_SQL),
    ]
)


# ---------------------------------------------------------------- jobs
def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null counts of the 21 declared required columns."""
    models = build_models(spark, base_dir)
    parts = [quality.not_null_failures(models[m], m, cols) for m, cols in quality.NOT_NULL_COLUMNS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated non-null values of the six declared unique columns."""
    models = build_models(spark, base_dir)
    parts = [quality.unique_violations(models[m], m, c) for m, c in quality.UNIQUE_COLUMNS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_relationships(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact keys without a dimension row."""
    m = build_models(spark, base_dir)
    return quality.relationship_orphans(
        m["fct_daily_prices"], "fct_daily_prices", "ticker", m["dim_asset"], "ticker", "price_key"
    ).unionByName(
        quality.relationship_orphans(
            m["fct_macro_indicators"], "fct_macro_indicators", "series_id", m["dim_indicator"], "series_id", "indicator_key"
        )
    )


def check_accepted_values(spark: SparkSession, base_dir: str, accepted=quality.ACCEPTED_HOUSES) -> DataFrame:
    """Exchange houses outside the accepted list, with their row counts."""
    return quality.accepted_values_violations(build_models(spark, base_dir)["stg_fx_rates"], "casa", accepted)


def check_unique_combination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated (metric_type, metric_key) pairs of the market overview."""
    return quality.unique_combination_violations(
        build_models(spark, base_dir)["market_overview"], ["metric_type", "metric_key"]
    )


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """All 31 declared assertions with their failure counts.

    Each Bronze table is read twice: once for a profile with one row per key,
    kept as a written table, which settles null counts, relationships, the
    dimensions and the overview; and once for repeated surrogate keys.
    """
    t = Tables(spark, base_dir)
    models, work = build_models(spark, base_dir), new_work_dir(spark, "quality-report")
    profiles, parts, settled = {}, [], set()
    for staged, fact, key, value, keep_missing in (
        ("stg_prices", "fct_daily_prices", "ticker", "close", True),
        ("stg_macro", "fct_macro_indicators", "series_id", "valor", False),
    ):
        not_null = {name: quality.NOT_NULL_COLUMNS[name] for name in (staged, fact)}
        columns = sorted({column for own in not_null.values() for column in own})
        quality.key_profile(models[fact], key, value, keep_missing, columns).write.parquet(f"{work}/{fact}")
        profiles[fact] = spark.read.parquet(f"{work}/{fact}")
        dimension = dimensions.dim_asset if key == "ticker" else dimensions.dim_indicator
        parent, catalog = ("dim_asset", t.asset_catalog) if key == "ticker" else ("dim_indicator", t.indicator_catalog)
        models[parent] = dimension(profiles[fact], catalog)
        parts.append(quality.profile_failures(profiles[fact], key, not_null, fact, models[parent]))
        settled |= {(name, "not_null") for name in not_null} | {(fact, "relationships")}
    models["market_overview"] = marts.market_overview_from_silver(
        profiles["fct_daily_prices"].select("ticker", "fecha", "close"),
        profiles["fct_macro_indicators"].select("series_id", "fecha", "valor"),
        models["stg_fx_rates"], t.asset_catalog, t.indicator_catalog,
    )
    report = quality.quality_report(models, runnable=lambda check: (check.model, check.kind) not in settled)
    for part in parts:
        report = report.unionByName(part)
    return report.select("model", "check_name", "column_name", "failures", "passed")
