"""Loads are atomic, repeatable and counted, and streams read tables stored as folders."""

import datetime as dt

import pytest

from compare import spark_rows
from tickerlake.operators import macro
from tickerlake.plans import bronze, build, history
from tickerlake.session import new_work_dir
from tickerlake.sources.catalogs import read_catalog_csv, write_catalog_csv
from tickerlake.sources.tables import ASSET_CATALOG, RAW_MACRO, RAW_PRICES, SCHEMAS, Tables, read_table
from tickerlake.sources.versions import GoldStore, VersionedTable
from tickerlake.streaming import latest_close, loads, overview

AT = dt.datetime(2026, 1, 5, 8)


@pytest.fixture(scope="module")
def folder_dir(spark, small_dir):
    """The small tables, each written as a folder of part files."""
    target = new_work_dir(spark, "folder-tables")
    for name in SCHEMAS:
        read_table(spark, small_dir, name).repartition(3).write.parquet(f"{target}/{name}.parquet")
    return target


@pytest.mark.parametrize(
    "job",
    [loads.price_stream_load, loads.macro_stream_load, latest_close.latest_close_stream, overview.overview_stream],
)
def test_streams_read_folder_tables(spark, small_dir, folder_dir, job):
    assert spark_rows(job(spark, folder_dir)) == spark_rows(job(spark, small_dir))


def test_stream_without_landings_fails(spark):
    with pytest.raises(FileNotFoundError):
        loads.landing_stream(spark, new_work_dir(spark, "no-tables"), SCHEMAS["price_bars"])


def test_failed_refresh_changes_nothing_and_can_be_repeated(spark, small_dir, monkeypatch):
    tables, work = Tables(spark, small_dir), new_work_dir(spark, "refresh-test")
    first = build.refresh(spark, tables, work)
    bronze_store, gold_store = GoldStore(spark, f"{work}/bronze"), GoldStore(spark, f"{work}/gold")
    before = bronze_store.versions(), gold_store.versions()

    def failing(*args, **kwargs):
        raise RuntimeError("macro load failed")

    with monkeypatch.context() as patched:
        patched.setattr(bronze, "load_macro", failing)
        with pytest.raises(RuntimeError, match="macro load failed"):
            build.refresh(spark, tables, work)
    assert (bronze_store.versions(), gold_store.versions()) == before
    again = build.refresh(spark, tables, work)
    assert spark_rows(again.overview) == spark_rows(first.overview)
    assert len(bronze_store.versions()) == 2


def test_overview_is_published_only_when_its_checks_pass(spark, small_dir):
    work = new_work_dir(spark, "refresh-test")
    result = build.refresh(spark, Tables(spark, small_dir), work)
    state = {row.model: row.status for row in result.build.report.collect()}["market_overview"]
    published = "market_overview" in GoldStore(spark, f"{work}/gold").resolve().tables()
    assert published == (state == "built") and result.overview.count() > 0


def bar(ticker, day, close, fetch_id=1):
    return (fetch_id, ticker, f"{day} 00:00:00+00:00", 1.0, 2.0, 0.5, close, 10.0, AT)


def test_each_load_returns_its_own_count(spark):
    store = VersionedTable(spark, f"{new_work_dir(spark, 'count-test')}/raw_prices", RAW_PRICES)
    bars = lambda *rows: spark.createDataFrame(list(rows), SCHEMAS["price_bars"])
    one = bronze.load_prices(bars(bar("A", "2025-01-02", 1.5)), store, load_time=AT)
    repeated = bars(bar("B", "2025-01-02", 1.0), bar("B", "2025-01-02", 1.2, 2), bar("B", "2025-01-03", 1.1))
    two = bronze.load_prices(repeated, store, load_time=AT)
    assert (one.loaded, two.loaded, two.batch_rows, two.table.count()) == (1, 2, 3, 3)


def payload(*observations):
    items = ", ".join(f'{{"date": "{date}", "value": "{value}"}}' for date, value in observations)
    return (1, "S", None, AT, f'{{"observations": [{items}]}}')


def test_invalid_dates_are_set_aside(spark):
    payloads = spark.createDataFrame([payload(("2024-12-01", "1"), ("2024-13-01", "2"))], SCHEMAS["macro_payloads"])
    work = new_work_dir(spark, "date-test")
    store = VersionedTable(spark, f"{work}/raw_macro", RAW_MACRO)
    with pytest.raises(Exception, match="bad_date"):
        bronze.load_macro(payloads, store, load_time=AT)
    for run in range(3):
        aside = f"{work}/quarantine-{run}"
        loaded = bronze.load_macro(payloads, store, load_time=AT, strict=False, quarantine_path=aside)
        assert (loaded.loaded, loaded.table.count()) == (1, 1)
        assert [row.reason for row in spark.read.parquet(aside).collect()] == ["bad_date"]
    assert macro.macro_parse_errors(payloads).count() == 0


def test_strict_parsing_fails_on_what_it_cannot_read(spark):
    good, bad = payload(("2024-12-01", "1"), ("2024-12-02", ".")), payload(("2024-12-01", "abc"))
    table = lambda *rows: spark.createDataFrame(list(rows), SCHEMAS["macro_payloads"])
    error = (*good[:4], '{"error_code": 400}')
    observations = macro.payload_observations(table(good), strict=True)
    assert observations.count() == macro.parse_missing_values(observations, strict=True).count() == 2
    with pytest.raises(Exception, match="without observations"):
        macro.payload_observations(table(good, error), strict=True).collect()
    with pytest.raises(Exception, match="neither a number nor missing"):
        macro.parse_missing_values(macro.payload_observations(table(bad)), strict=True).collect()


def test_rows_without_a_key_are_refused(spark):
    batch = spark.createDataFrame([("S", None, 1.0, AT, 1)], "series_id string, fecha date, valor double, fetched_at timestamp, fetch_id long")
    with pytest.raises(Exception, match="without series_id or fecha"):
        bronze.upsert_macro_batch(spark.createDataFrame([], RAW_MACRO), batch, AT).collect()


def test_catalogs_keep_empty_texts(spark):
    rows = [("A", "", "x "), ("B", None, ""), ("C", "etf", None)]
    path = f"{new_work_dir(spark, 'catalog-test')}/assets"
    write_catalog_csv(spark.createDataFrame(rows, ASSET_CATALOG), path)
    assert sorted(map(tuple, read_catalog_csv(spark, path, ASSET_CATALOG).collect())) == rows


def test_yearly_loads_end_where_one_load_does(spark, small_dir):
    log = {(row.table_name, row.load_year): row for row in history.load_history(spark, small_dir).collect()}
    tables = Tables(spark, small_dir)
    for name, landings in (("prices", tables.price_bars), ("macro", tables.macro_payloads)):
        years = sorted(year for table, year in log if table == name)
        assert years == sorted(row[0] for row in landings.selectExpr("year(fetched_at)").distinct().collect())
        assert [log[name, year].version for year in years if log[name, year].loadable] == list(range(1, len(years) + 1))
    assert sum(row.landed for (name, _), row in log.items() if name == "prices") == tables.price_bars.count()
    assert all(row.landed == row.loadable + row.skipped for row in log.values())
    once = bronze.daily_price_load(spark, small_dir)
    inserted = sum(row.inserted for (name, _), row in log.items() if name == "prices")
    assert inserted == once.count() - tables.raw_prices.count()


def test_yearly_loads_read_only_their_own_landings(spark, small_dir, monkeypatch):
    files = {}
    for name in ("load_landed_prices", "load_landed_macro"):
        load = getattr(history, name)

        def noted(landed, store, log, year, *, name=name, load=load, **scope):
            files[name, year] = set(landed.inputFiles())
            return load(landed, store, log, year, **scope)

        monkeypatch.setattr(history, name, noted)
    history.load_history(spark, small_dir)
    assert len(files) > 2 and all(files.values())
    assert len(set().union(*files.values())) == sum(map(len, files.values()))


def test_load_can_be_limited_and_continues(spark):
    work = new_work_dir(spark, "history-test")
    store = VersionedTable(spark, f"{work}/raw_prices", RAW_PRICES)
    landed = spark.createDataFrame(
        [bar("A", "2025-01-02", 1.0), bar("A", "2025-02-02", 2.0), bar("B", "2025-01-02", 3.0), bar("A", "2025-01-03", None)],
        SCHEMAS["price_bars"],
    )
    scope = {"tickers": ["A"], "until": dt.date(2025, 1, 31)}
    assert history.load_landed_prices(landed, store, f"{work}/log", 2025, **scope).table.count() == 1
    assert history.load_landed_prices(landed, store, f"{work}/log", 2026).table.count() == 3
    log = sorted(tuple(row)[1:2] + tuple(row)[3:] for row in spark.read.parquet(f"{work}/log").collect())
    assert log == [(2025, 1, 2, 1, 1, 1, 0, 0), (2026, 2, 4, 3, 1, 2, 0, 1)]
