"""Bronze in yearly slices: a load writes the years it touches, and readers see one version."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from tickerlake.plans import bronze, history
from tickerlake.session import new_work_dir
from tickerlake.sources.slices import slice_list
from tickerlake.sources.tables import RAW_MACRO, RAW_PRICES, SCHEMAS
from tickerlake.sources.versions import GoldStore, GroupedTable, VersionedTable

AT = dt.datetime(2026, 1, 5, 8)


def bars(spark, *rows):
    """Made-up landed bars from (ticker, date, close)."""
    landed = [(1, t, f"{day} 00:00:00+00:00", 1.0, 2.0, 0.5, close, 10.0, AT) for t, day, close in rows]
    return spark.createDataFrame(landed, SCHEMAS["price_bars"])


def closes(table):
    return sorted((row.ticker, str(row.fecha), row.close) for row in table.collect())


def test_a_load_of_one_day_leaves_other_years_in_place(spark):
    store = VersionedTable(spark, f"{new_work_dir(spark, 'slices')}/raw_prices", RAW_PRICES, "fecha")
    first = bronze.load_prices(
        bars(spark, ("A", "2023-05-01", 1.0), ("A", "2024-05-01", 2.0), ("B", "2024-06-01", 3.0)), store, load_time=AT
    )
    pinned = first.table
    second = bronze.load_prices(bars(spark, ("A", "2024-05-01", 9.0), ("C", "2025-01-01", 4.0)), store, load_time=AT)
    before, after = (slice_list(spark, store.version_path(v))["slices"] for v in (first.version, second.version))
    assert sorted(after) == ["2023", "2024", "2025"]
    assert after["2023"] == before["2023"] and after["2024"] != before["2024"]
    assert closes(pinned) == [("A", "2023-05-01", 1.0), ("A", "2024-05-01", 2.0), ("B", "2024-06-01", 3.0)]
    expected = [("A", "2023-05-01", 1.0), ("A", "2024-05-01", 9.0), ("B", "2024-06-01", 3.0), ("C", "2025-01-01", 4.0)]
    assert closes(store.read()) == closes(second.table) == expected
    assert closes(store.read(years=[2023, 2025])) == [expected[0], expected[3]]
    assert store.read().dtypes == spark.createDataFrame([], RAW_PRICES).dtypes


def test_a_failed_write_is_never_read(spark):
    store = VersionedTable(spark, f"{new_work_dir(spark, 'slices')}/raw_prices", RAW_PRICES, "fecha")
    bronze.load_prices(bars(spark, ("A", "2023-05-01", 1.0)), store, load_time=AT)
    with pytest.raises(Exception, match="broken row"):
        store.publish(store.read().withColumn("broken", F.expr("raise_error('broken row')")), years=[2023])
    assert store.versions() == [1] and closes(store.read()) == [("A", "2023-05-01", 1.0)]
    bronze.load_prices(bars(spark, ("B", "2022-05-01", 2.0)), store, load_time=AT)
    assert closes(store.read()) == [("A", "2023-05-01", 1.0), ("B", "2022-05-01", 2.0)]


def test_grouped_tables_take_over_slices_too(spark):
    group = GoldStore(spark, f"{new_work_dir(spark, 'slices')}/bronze")
    for rows in ([("A", "2023-05-01", 1.0), ("A", "2024-05-01", 2.0)], [("A", "2024-05-01", 3.0)]):
        run = group.begin()
        loaded = bronze.load_prices(bars(spark, *rows), GroupedTable(group, run, "raw_prices", RAW_PRICES, "fecha"), load_time=AT)
        group.commit(run)
    assert closes(loaded.table) == closes(group.resolve().read("raw_prices")) == [("A", "2023-05-01", 1.0), ("A", "2024-05-01", 3.0)]
    assert closes(group.resolve(1).read("raw_prices")) == [("A", "2023-05-01", 1.0), ("A", "2024-05-01", 2.0)]


def test_an_empty_table_keeps_its_schema(spark):
    store = VersionedTable(spark, f"{new_work_dir(spark, 'slices')}/raw_prices", RAW_PRICES, "fecha")
    store.publish(spark.createDataFrame([], RAW_PRICES))
    assert store.read().dtypes == spark.createDataFrame([], RAW_PRICES).dtypes and store.read().count() == 0


def test_named_loads_are_limited_and_continue(spark):
    work = new_work_dir(spark, "slices")
    prices = VersionedTable(spark, f"{work}/raw_prices", RAW_PRICES, "fecha")
    landed = bars(spark, ("A", "2024-01-01", 1.0), ("A", "2024-02-01", 2.0), ("B", "2024-01-01", 3.0))
    scope = {"tickers": ["A"], "since": dt.date(2024, 1, 15), "until": dt.date(2024, 2, 1)}
    assert closes(bronze.load_prices(landed, prices, load_time=AT, **scope).table) == [("A", "2024-02-01", 2.0)]
    assert len(closes(bronze.load_prices(landed, prices, load_time=AT, tickers=["B"]).table)) == 2

    observed = ", ".join(f'{{"date": "{day}", "value": "1"}}' for day in ("2023-12-01", "2024-01-01"))
    payloads = [(1, series, None, AT, f'{{"observations": [{observed}]}}') for series in ("S", "T")]
    payloads = spark.createDataFrame(payloads, SCHEMAS["macro_payloads"])
    for strict in (True, False):
        store = VersionedTable(spark, f"{work}/raw_macro-{strict}", RAW_MACRO, "fecha")
        loaded = bronze.load_macro(payloads, store, load_time=AT, strict=strict, series=["T"], since=dt.date(2024, 1, 1))
        assert [(row.series_id, str(row.fecha)) for row in loaded.table.collect()] == [("T", "2024-01-01")]


def test_yearly_loads_hold_the_rows_of_one_load(spark, small_dir, monkeypatch):
    stores = []
    monkeypatch.setattr(history, "VersionedTable", lambda *args: stores.append(VersionedTable(*args)) or stores[-1])
    history.load_history(spark, small_dir)
    for store, load in zip(stores, (bronze.daily_price_load, bronze.weekly_macro_load)):
        values = lambda table: spark_rows(table.drop("ingested_at"))
        assert values(store.read()) == values(load(spark, small_dir))
