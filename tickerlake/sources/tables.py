"""Declared schemas of every table and readers that apply them.

Landing, Bronze, catalog, exchange-rate and request-log tables are always read
with a declared ``StructType`` (never inferred), so a drifting file fails at
the scan instead of silently changing a column type downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Vendor price bars as they land: one row per bar per delivery.
PRICE_BARS = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("bar_ts", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# Bronze prices: one row per (ticker, fecha), all columns required.
RAW_PRICES = T.StructType(
    [
        T.StructField("ticker", T.StringType(), False),
        T.StructField("fecha", T.DateType(), False),
        T.StructField("open", T.DoubleType(), False),
        T.StructField("high", T.DoubleType(), False),
        T.StructField("low", T.DoubleType(), False),
        T.StructField("close", T.DoubleType(), False),
        T.StructField("volume", T.LongType(), False),
        T.StructField("ingested_at", T.TimestampType(), False),
    ]
)

# Macro-series responses: one JSON payload per series per fetch.
MACRO_PAYLOADS = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("series_id", T.StringType()),
        T.StructField("observation_start", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

# Bronze macro observations: one row per (series_id, fecha); valor may be null.
RAW_MACRO = T.StructType(
    [
        T.StructField("series_id", T.StringType(), False),
        T.StructField("fecha", T.DateType(), False),
        T.StructField("valor", T.DoubleType(), True),
        T.StructField("ingested_at", T.TimestampType(), False),
    ]
)

# Buy/sell rates per exchange house, owned by another system.
EXCHANGE_RATES = T.StructType(
    [
        T.StructField("fecha", T.DateType()),
        T.StructField("casa", T.StringType()),
        T.StructField("compra", T.DoubleType()),
        T.StructField("venta", T.DoubleType()),
        T.StructField("brecha_pct", T.DoubleType()),
        T.StructField("imputado", T.BooleanType()),
    ]
)

ASSET_CATALOG = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("asset_type", T.StringType()),
        T.StructField("display_name", T.StringType()),
    ]
)

INDICATOR_CATALOG = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("unit", T.StringType()),
    ]
)

# Serving request log: one row per request.
API_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("route", T.StringType()),
        T.StructField("path_key", T.StringType()),
        T.StructField("desde", T.DateType()),
        T.StructField("hasta", T.DateType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "price_bars": PRICE_BARS,
    "raw_prices": RAW_PRICES,
    "macro_payloads": MACRO_PAYLOADS,
    "raw_macro": RAW_MACRO,
    "exchange_rates": EXCHANGE_RATES,
    "asset_catalog": ASSET_CATALOG,
    "indicator_catalog": INDICATOR_CATALOG,
    "api_requests": API_REQUESTS,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def stream_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` for a file stream, be it one file or a folder of part files.

    A stream takes a single file only through a pattern, here in the last letter.
    """
    path = table_path(base_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one table of ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Named, schema-checked access to the tables of one folder.

    Each attribute is a fresh lazy scan; nothing is read until an action runs,
    so unused tables cost nothing and Catalyst prunes unused columns.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @property
    def price_bars(self) -> DataFrame:
        return self.read("price_bars")

    @property
    def raw_prices(self) -> DataFrame:
        return self.read("raw_prices")

    @property
    def macro_payloads(self) -> DataFrame:
        return self.read("macro_payloads")

    @property
    def raw_macro(self) -> DataFrame:
        return self.read("raw_macro")

    @property
    def exchange_rates(self) -> DataFrame:
        return self.read("exchange_rates")

    @property
    def asset_catalog(self) -> DataFrame:
        return self.read("asset_catalog")

    @property
    def indicator_catalog(self) -> DataFrame:
        return self.read("indicator_catalog")

    @property
    def api_requests(self) -> DataFrame:
        return self.read("api_requests")
