"""Gold updated in steps equals a full build, and its log names every changed row."""

import datetime as dt

import pytest

from compare import assert_matches_sql, spark_rows
from tickerlake.plans import build, incremental
from tickerlake.session import new_work_dir
from tickerlake.sources.tables import SCHEMAS
from tickerlake.sources.versions import GoldStore

AT = dt.datetime(2026, 1, 5, 8)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_log_matches_sql(spark, request, folder):
    base_dir = request.getfixturevalue(folder)
    assert_matches_sql(incremental.incremental_build(spark, base_dir), base_dir, incremental.INCREMENTAL_BUILD_SQL)


def made_up_tables(spark, bars, values):
    """Landings of the given (ticker, date, close) and (series, date, value), with clean catalogs and no Bronze rows."""

    class Given:
        price_bars = spark.createDataFrame(
            [(1, ticker, f"{day} 00:00:00+00:00", 1.0, 1.0, 1.0, close, 1.0, AT) for ticker, day, close in bars], SCHEMAS["price_bars"]
        )
        macro_payloads = spark.createDataFrame(
            [(1, name, None, AT, f'{{"observations": [{{"date": "{day}", "value": "{value}"}}]}}') for name, day, value in values],
            SCHEMAS["macro_payloads"],
        )
        exchange_rates = spark.createDataFrame([(dt.date(2025, 1, 1), "oficial", 1.0, 7.0, None, False)], SCHEMAS["exchange_rates"])
        raw_prices, raw_macro, asset_catalog, indicator_catalog = (
            spark.createDataFrame([], SCHEMAS[name]) for name in ("raw_prices", "raw_macro", "asset_catalog", "indicator_catalog")
        )

    return Given


def changes(log):
    return sorted((r.model, r.change) if r.model.startswith("fct") else (r.model, r.change, r.row_key) for r in log.collect())


def test_updates_in_steps(spark, monkeypatch):
    """A second load changes one year, a third brings nothing, and a failed build is made up for by the next run."""
    work = new_work_dir(spark, "incremental-test")
    gold = GoldStore(spark, f"{work}/gold")
    first = made_up_tables(spark, [("A", "2023-01-02", 1.0), ("A", "2024-01-02", 2.0)], [("S", "2024-01-01", "5")])
    log, _ = incremental.update_gold(spark, first, work)
    assert changes(log) == [
        ("dim_asset", "insert", "A"), ("dim_indicator", "insert", "S"), ("fct_daily_prices", "insert"), ("fct_daily_prices", "insert"),
        ("fct_macro_indicators", "insert"), ("market_overview", "insert", "macro:S"), ("market_overview", "insert", "price:A"),
    ]
    second = made_up_tables(spark, [("A", "2023-01-02", 1.0), ("A", "2024-01-02", 3.0)], [("S", "2024-01-01", ".")])
    log, _ = incremental.update_gold(spark, second, work)
    assert changes(log) == [
        ("fct_daily_prices", "update"), ("fct_macro_indicators", "update"),
        ("market_overview", "delete", "macro:S"), ("market_overview", "update", "price:A"),
    ]
    one, two = (gold.resolve(version).slices("fct_daily_prices") for version in (1, 2))
    assert one["2023"] == two["2023"] and one["2024"] != two["2024"]
    assert incremental.update_gold(spark, second, work)[0].count() == 0

    third = made_up_tables(spark, [("B", "2022-01-02", 8.0)], [("S", "2024-01-01", ".")])
    with monkeypatch.context() as patched:
        patched.setattr(build, "medallion_build", lambda *args, **kwargs: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            incremental.update_gold(spark, third, work)
    log, result = incremental.update_gold(spark, third, work)
    assert changes(log) == [("dim_asset", "insert", "B"), ("fct_daily_prices", "insert"), ("market_overview", "insert", "price:B")]

    snapshot = gold.resolve()
    bronze = GoldStore(spark, f"{work}/bronze").resolve()
    full = GoldStore(spark, f"{work}/full")
    build.medallion_build(build.sources_of(third, bronze.read("raw_prices"), bronze.read("raw_macro")), full)
    for name in ("dim_asset", "dim_indicator", "fct_daily_prices", "fct_macro_indicators", "market_overview"):
        assert spark_rows(snapshot.read(name)) == spark_rows(full.resolve().read(name))
