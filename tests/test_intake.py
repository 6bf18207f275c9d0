"""Catalog seeds, the checked FX scan and the parallel fetcher."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import types as T

from compare import assert_matches_sql, spark_rows
from tickerlake.plans import intake
from tickerlake.sources import catalogs, fetch, fx
from tickerlake.sources.tables import ASSET_CATALOG


@pytest.mark.parametrize(
    "job,sql",
    [
        (intake.catalog_seed_load, intake.CATALOG_SEED_LOAD_SQL),
        (intake.external_fx_scan, intake.EXTERNAL_FX_SCAN_SQL),
    ],
    ids=["catalog_seed_load", "external_fx_scan"],
)
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_dir, odd_dir, job, sql, which):
    base = small_dir if which == "small" else odd_dir
    assert_matches_sql(job(spark, base), base, sql)


def test_catalog_csv_keeps_values_exactly(spark, tmp_path):
    # Made-up catalog rows with the awkward parts of hand-kept files.
    rows = [
        ("^ABC", "equity_index", "Índice & Co  "),
        ("^ABC", "equity_index", "Índice dup"),
        ("x=f", None, ""),
        ("Q-USD", "crypto", None),
        ("COMMA", "etf", 'a, "quoted" name'),
        (" PAD ", "equity", "line\nbreak"),
    ]
    df = spark.createDataFrame(rows, ASSET_CATALOG)
    path = str(tmp_path / "assets")
    catalogs.write_catalog_csv(df, path)
    back = catalogs.read_catalog_csv(spark, path, ASSET_CATALOG)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_fx_scan_requires_columns(spark):
    good = spark.createDataFrame(
        [(dt.date(2025, 7, 1), "oficial", 6.9, 6.96, None, False)],
        "fecha date, casa string, compra double, venta double, brecha_pct double, imputado boolean",
    )
    assert fx.scan_external_fx(good).count() == 1
    with pytest.raises(fx.SourceSchemaError, match="missing column imputado"):
        fx.scan_external_fx(good.drop("imputado"))
    with pytest.raises(fx.SourceSchemaError, match="venta"):
        fx.scan_external_fx(good.withColumn("venta", good["fecha"]))
    widened = good.withColumn("compra", good["compra"].cast("decimal(10,4)"))
    assert fx.scan_external_fx(widened).schema["compra"].dataType == T.DoubleType()


def test_retry_recovers_on_second_attempt():
    calls, waits = [], []

    def flaky():
        calls.append(1)
        if len(calls) == 1:
            raise ConnectionError("first call fails")
        return "ok"

    assert fetch.retry_with_backoff(flaky, sleep=waits.append) == "ok"
    assert len(calls) == 2 and waits == [1.0]


def test_retry_gives_up_after_three_attempts():
    waits = []

    def broken():
        raise TimeoutError("always down")

    with pytest.raises(TimeoutError):
        fetch.retry_with_backoff(broken, sleep=waits.append)
    assert waits == [1.0, 2.0]


def test_parallel_fetch_with_flaky_vendor(spark):
    class FlakyVendor:
        """Fails the first call for every key, then answers (made up for the test).
        Defined here so that it is shipped to the workers by value."""

        def __init__(self):
            self.seen = set()

        def __call__(self, request):
            key = request["series_id"]
            if key not in self.seen:
                self.seen.add(key)
                raise ConnectionError("transient")
            if key == "EMPTY":
                return pd.DataFrame(columns=["series_id", "value"])
            return pd.DataFrame({"series_id": [key, key], "value": [1.0, 2.0]})

    requests = spark.createDataFrame([("A",), ("B",), ("EMPTY",)], "series_id string")
    schema = T.StructType([T.StructField("series_id", T.StringType()), T.StructField("value", T.DoubleType())])
    out = fetch.fetch_requests(requests, FlakyVendor(), schema, parallelism=2, base_delay=0.01)
    assert spark_rows(out) == [("A", 1.0), ("A", 2.0), ("B", 1.0), ("B", 2.0)]
