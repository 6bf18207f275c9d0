"""Intake jobs: catalog seeds and the external FX table.

Each function takes ``(spark, base_dir)``.  The catalog job writes the
folder's catalogs as headed CSV files and loads them back through the seed
reader, so the whole seed path runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlake.session import new_work_dir
from tickerlake.sources import catalogs, fx
from tickerlake.sources.tables import Tables, table_path

CATALOG_SEED_LOAD_SQL = """
SELECT 'asset' AS catalog, ticker AS key, display_name AS label, asset_type AS attribute FROM asset_catalog
UNION ALL
SELECT 'indicator', series_id, display_name, unit FROM indicator_catalog
"""

EXTERNAL_FX_SCAN_SQL = "SELECT fecha, casa, compra, venta, brecha_pct, imputado FROM exchange_rates"


def catalog_seed_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both catalogs through the CSV seed path, every row and value kept."""
    t = Tables(spark, base_dir)
    work = new_work_dir(spark, "catalog-seeds")
    paths = {}
    for name in catalogs.CATALOG_SCHEMAS:
        paths[name] = f"{work}/{name}"
        catalogs.write_catalog_csv(t.read(name), paths[name])
    seeds = catalogs.load_seeds(spark, paths)
    return catalogs.catalog_rows(seeds["asset_catalog"], seeds["indicator_catalog"])


def external_fx_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exchange-rate table, schema-checked before any row is read."""
    return fx.read_external_fx(spark, table_path(base_dir, "exchange_rates"))
