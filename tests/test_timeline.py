"""Laws of the jobs that look back: vintages, the monthly overview, the refresh preview and the backfill."""

import datetime as dt
import random

from pyspark.sql import functions as F

from compare import spark_rows
from tickerlake.operators import panel, scopes, timeline
from tickerlake.plans import backfill, bronze, build, gold
from tickerlake.plans.timeline import macro_vintages, overview_history, refresh_impact
from tickerlake.session import new_work_dir
from tickerlake.sources.tables import API_REQUESTS, EXCHANGE_RATES, RAW_MACRO, RAW_PRICES, SCHEMAS, Tables
from tickerlake.sources.versions import VersionedTable

D = dt.date
AT = dt.datetime(2026, 1, 5, 8)


def test_a_value_that_returns_is_a_new_version(spark):
    """The order of the input does not matter, and a delivery that landed twice changes nothing."""
    day = lambda number: dt.datetime(2025, 1, number)
    seen = [(1.0, 1), (1.0, 2), (None, 3), (None, 4), (2.0, 5), (1.0, 6), (1.0, 6), (1.0, 7)]
    rows = [("S", D(2024, 1, 1), value, day(number), number) for value, number in seen]
    rows += [("T", D(2024, 1, 1), None, day(9), 9)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "series_id string, fecha date, valor double, fetched_at timestamp, fetch_id long")
    found = timeline.value_versions(table.repartition(4), ["series_id", "fecha"], "valor", ["fetched_at", "fetch_id"])
    spans = sorted((r.series_id, r.version, r.valor, r.valid_from, r.valid_to) for r in found.collect())
    assert spans == [
        ("S", 1, 1.0, day(1), day(3)),
        ("S", 2, None, day(3), day(5)),
        ("S", 3, 2.0, day(5), day(6)),
        ("S", 4, 1.0, day(6), None),
        ("T", 1, None, day(9), None),
    ]


def test_current_vintages_are_the_loaded_values(spark, small_dir):
    current = macro_vintages(spark, small_dir).where(F.col("valid_to").isNull())
    observed = bronze.macro_batch(Tables(spark, small_dir).macro_payloads).select("series_id", "fecha").distinct()
    loaded = bronze.weekly_macro_load(spark, small_dir).join(observed, ["series_id", "fecha"], "left_semi")
    assert spark_rows(current.select("series_id", "fecha", "valor")) == spark_rows(loaded.select("series_id", "fecha", "valor"))


def test_metrics_stay_through_months_without_news(spark):
    prices = [("A", D(2024, 1, 30), 1.0, 1.0, 1.0, 10.0, 1, AT), ("A", D(2024, 4, 2), 1.0, 1.0, 1.0, 15.0, 1, AT)]
    macro = [("S", D(2024, 2, 1), 0.0, AT), ("S", D(2024, 3, 1), None, AT), ("S", D(2024, 4, 1), 5.0, AT)]
    rates = [(D(2024, 3, 5), "h", 1.0, venta, gap, False) for venta, gap in ((7.0, None), (7.0, 2.0), (None, 9.0))]
    newest = timeline.newest_by_month(
        spark.createDataFrame(prices, RAW_PRICES), spark.createDataFrame(macro, RAW_MACRO), spark.createDataFrame(rates, EXCHANGE_RATES)
    )
    found = timeline.month_by_month(newest, F.lit(D(2024, 5, 1)))
    assert sorted((r.metric_key, r.month_end.month, r.fecha.month, r.value, r.secondary_value, r.change_pct) for r in found.collect()) == [
        ("A", 1, 1, 10.0, None, None), ("A", 2, 1, 10.0, None, 0.0), ("A", 3, 1, 10.0, None, 0.0),
        ("A", 4, 4, 15.0, None, 50.0), ("A", 5, 4, 15.0, None, 0.0),
        ("S", 2, 2, 0.0, None, None), ("S", 3, 2, 0.0, None, None), ("S", 4, 4, 5.0, None, None), ("S", 5, 4, 5.0, None, 0.0),
        ("h", 3, 3, 7.0, 2.0, None), ("h", 4, 3, 7.0, 2.0, 0.0), ("h", 5, 3, 7.0, 2.0, 0.0),
    ]


def test_the_last_month_is_the_market_overview(spark, small_dir):
    history = overview_history(spark, small_dir)
    last = history.where(F.col("month_end") == history.agg(F.max("month_end")).first()[0])
    columns = ["metric_type", "metric_key", "fecha", "value", "secondary_value"]
    assert spark_rows(last.select(*columns)) == spark_rows(gold.market_overview(spark, small_dir).select(*columns))


def test_every_status_of_a_compared_snapshot(spark):
    columns = "metric_type string, metric_key string, fecha date, value double"
    one, two = D(2024, 1, 1), D(2024, 1, 2)
    before = [("p", "gone", one, 1.0), ("p", "later", one, 2.0), ("p", "earlier", two, 0.0), ("p", "other", one, 4.0), ("p", "same", one, 5.0)]
    after = [("p", "new", one, 1.0), ("p", "later", two, 3.0), ("p", "earlier", one, 1.0), ("p", "other", one, 5.0), ("p", "same", one, 5.0)]
    found = timeline.compare_snapshots(spark.createDataFrame(before, columns), spark.createDataFrame(after, columns))
    assert {r.metric_key: (r.status, r.change_pct) for r in found.collect()} == {
        "gone": ("removed", None), "new": ("added", None), "later": ("moved", 50.0),
        "earlier": ("moved", None), "other": ("revised", 25.0), "same": ("same", 0.0),
    }


def test_the_preview_is_what_a_refresh_gives(spark, small_dir):
    after = refresh_impact(spark, small_dir).where(F.col("status") != "removed")
    refreshed = build.full_refresh(spark, small_dir)
    assert spark_rows(after.select("metric_type", "metric_key", "new_fecha", "new_value")) == spark_rows(
        refreshed.select("metric_type", "metric_key", "fecha", "value")
    )
    assert {r.status for r in after.where("metric_type = 'fx'").collect()} == {"same"}


def test_overlapping_ranges_are_merged(spark):
    """Open ends, touching and reversed ranges, and a ticker that most requests ask for."""
    asked = [("A", D(2024, 1, day), D(2024, 1, day + 5)) for day in range(1, 9)] * 50
    asked += [("A", D(2024, 3, 1), D(2024, 3, 2)), ("A", D(2024, 2, 9), D(2024, 2, 1)), ("B", None, D(2020, 1, 1)), ("B", D(2021, 1, 1), None)]
    found = scopes.merged_ranges(spark.createDataFrame(asked, "ticker string, desde date, hasta date"))
    spans = {row.ticker: sorted((str(span.first), str(span.last)) for span in row.ranges) for row in found.collect()}
    assert spans == {
        "A": [("2024-01-01", "2024-01-13"), ("2024-03-01", "2024-03-02")],
        "B": [("0001-01-01", "2020-01-01"), ("2021-01-01", "9999-12-31")],
    }


def test_backfill_serves_what_can_be_served(spark, small_dir):
    """Afterwards a request is unserved only if no complete bar matches it; a second run finds nothing to load."""
    t = Tables(spark, small_dir)
    store = VersionedTable(spark, f"{new_work_dir(spark, 'backfill-test')}/raw_prices", RAW_PRICES, "fecha")
    first = backfill.load_requested(t.price_bars, t.api_requests, store, seed=t.raw_prices, load_time=AT)
    assert first.loaded == first.table.where(F.col("ingested_at") == F.lit(AT)).count() > 0
    assert backfill.load_requested(t.price_bars, t.api_requests, store, load_time=AT).loaded == 0


def test_backfill_takes_only_bars_in_range(spark):
    bars = [(1, "A", f"2025-01-{day:02d} 00:00:00+00:00", 1.0, 1.0, 1.0, float(day), 2.9, AT) for day in range(1, 8)]
    bars += [(1, "a", "2025-01-02 00:00:00+00:00", 1.0, 1.0, 1.0, 1.0, 1.0, AT), (1, "A", "no date", 1.0, 1.0, 1.0, 1.0, 1.0, AT)]
    asked = [(1, AT, "prices", "A", D(2025, 1, 3), D(2025, 1, 4)), (2, AT, "prices", "A", D(2025, 1, 4), D(2025, 1, 5)), (3, AT, "prices", "A", D(2025, 1, 7), D(2025, 1, 6))]
    store = VersionedTable(spark, f"{new_work_dir(spark, 'backfill-test')}/raw_prices", RAW_PRICES, "fecha")
    landed, requests = spark.createDataFrame(bars, SCHEMAS["price_bars"]), spark.createDataFrame(asked, API_REQUESTS)
    found = backfill.load_requested(landed, requests, store, load_time=AT).table
    assert sorted((r.ticker, r.fecha.day, r.volume) for r in found.collect()) == [("A", 3, 2), ("A", 4, 2), ("A", 5, 2)]


def test_houses_and_series_of_the_same_name_stay_apart(spark):
    day = D(2025, 1, 2)
    prices = spark.createDataFrame([("A", day, 1.0, 1.0, 1.0, 2.0, 1, AT)], RAW_PRICES)
    macro = spark.createDataFrame([("x", day, 5.0, AT), ("house", day, 6.0, AT)], RAW_MACRO)
    rates = spark.createDataFrame([(day, "house", 1.0, 3.0, None, False), (day, "x", 1.0, 4.0, None, False)], EXCHANGE_RATES)
    row = panel.market_panel(prices, macro, rates, {"house": "parallel_rate"}, {"x": "index"}).first()
    assert (row.parallel_rate, row["index"], row.close_bob) == (3.0, 5.0, 6.0)


def test_absent_bronze_tables_are_created_once(spark):
    folder = new_work_dir(spark, "bootstrap-test")
    report = lambda: {r.table_name: (r.row_count, r.created) for r in bronze.bootstrap_bronze(spark, folder).collect()}
    assert report() == {"raw_prices": (0, True), "raw_macro": (0, True)}
    spark.createDataFrame([("S", D(2025, 1, 1), 1.0, AT)], RAW_MACRO).write.mode("append").parquet(f"{folder}/raw_macro.parquet")
    assert report() == {"raw_prices": (0, False), "raw_macro": (1, False)}
