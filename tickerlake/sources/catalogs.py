"""Hand-kept catalogs as headed UTF-8 CSV files with declared column types.

Values are kept exactly as written: no trimming (Spark's CSV writer trims by
default, so both trim options are switched off), no case change and no
deduplication.  A bare empty field means null and a quoted one an empty text.
A row that does not fit the declared
types fails the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.sources.tables import ASSET_CATALOG, INDICATOR_CATALOG

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "escape": '"',
}

CATALOG_SCHEMAS = {"asset_catalog": ASSET_CATALOG, "indicator_catalog": INDICATOR_CATALOG}


def read_catalog_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed UTF-8 CSV catalog with a declared schema (strict)."""
    # Quoted empty fields are empty texts and bare ones null; no text is read as null.
    exact = {"nullValue": "\x00", "emptyValue": ""}
    return spark.read.options(**CSV_OPTIONS, **exact).option("mode", "FAILFAST").schema(schema).csv(path)


def write_catalog_csv(df: DataFrame, path: str) -> None:
    """Write a catalog as a folder of headed UTF-8 CSV files that reads back
    exactly (one file per partition; the catalog never funnels through one
    task)."""
    df.write.options(**CSV_OPTIONS).mode("errorifexists").csv(path)


def load_seeds(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    """Read each catalog CSV and register it as a temporary view of its name
    (``asset_catalog``, ``indicator_catalog``) for the build."""
    seeds = {}
    for name, path in paths.items():
        df = read_catalog_csv(spark, path, CATALOG_SCHEMAS[name])
        df.createOrReplaceTempView(name)
        seeds[name] = df
    return seeds


def catalog_rows(asset_catalog: DataFrame, indicator_catalog: DataFrame) -> DataFrame:
    """Both catalogs in one table: (catalog, key, label, attribute)."""
    assets = asset_catalog.select(
        F.lit("asset").alias("catalog"),
        F.col("ticker").alias("key"),
        F.col("display_name").alias("label"),
        F.col("asset_type").alias("attribute"),
    )
    indicators = indicator_catalog.select(
        F.lit("indicator").alias("catalog"),
        F.col("series_id").alias("key"),
        F.col("display_name").alias("label"),
        F.col("unit").alias("attribute"),
    )
    return assets.unionByName(indicators)
