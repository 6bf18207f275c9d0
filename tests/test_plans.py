"""Physical plans have the shape the jobs are written for."""

import datetime as dt
import re

import pytest

from tickerlake.operators import serving as serving_operators
from tickerlake.plans import bronze, gold, landing, quality, serving


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._sc._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def test_overview_ranks_before_the_shuffle_and_scans_each_table_once(spark, small_dir):
    text = formatted(gold.market_overview(spark, small_dir))
    assert text.count("partial_max_by") >= 2  # newest price and macro rows aggregate before the shuffle
    assert "Sort [ticker" not in text and "Sort [series_id" not in text
    assert text.count("WindowGroupLimit") >= 2  # exchange houses: partial and final top-1
    scans = re.findall(r"\(\d+\) Scan parquet.*?Location: InMemoryFileIndex \[(.*?)\]", text, re.S)
    tables = sorted(s.rsplit("/", 1)[-1] for s in scans)
    assert tables == sorted(
        ["raw_prices.parquet", "raw_macro.parquet", "exchange_rates.parquet", "asset_catalog.parquet", "indicator_catalog.parquet"]
    )


def test_price_columns_are_pruned(spark, small_dir):
    text = formatted(serving.latest_prices(spark, small_dir))
    read = re.findall(r"ReadSchema: (struct<.*?>)", text)
    assert "struct<ticker:string,fecha:date,close:double>" in read


def test_filters_reach_the_scan(spark, small_dir):
    text = formatted(serving.price_series(spark, small_dir))
    assert "EqualTo(ticker,^ZX500)" in text and "GreaterThanOrEqual(fecha,2025-01-01)" in text
    text = formatted(landing.price_history_scan(spark, small_dir))
    assert re.search(r"PushedFilters: \[.*In\(ticker,", text)


@pytest.mark.parametrize(
    "job",
    [
        gold.market_overview, gold.labelled_prices, landing.bar_batch_dedupe, landing.validate_prices,
        landing.macro_parse_errors, bronze.upsert_prices, bronze.upsert_macro, serving.ticker_lookup,
        serving.price_series_batch, serving.request_status_report, quality.quality_report,
    ],
    ids=lambda j: j.__name__,
)
def test_no_python_in_the_plan(spark, small_dir, job):
    text = plan_of(job(spark, small_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_exploded_rows_are_never_broadcast(spark, small_dir):
    from tickerlake.operators import marts, staging
    from tickerlake.operators import serving as ops
    from tickerlake.sources.tables import Tables

    t = Tables(spark, small_dir)
    df = ops.price_series_batch(t.api_requests, marts.fct_daily_prices(staging.stg_prices(t.raw_prices)))
    lines = formatted(df).split("\n\n")[0].splitlines()
    assert any("Generate" in line for line in lines)
    for i, line in enumerate(lines):
        if "BroadcastExchange" in line:
            depth = len(line) - len(line.lstrip(" :|+-"))
            below = []
            for nxt in lines[i + 1:]:
                if len(nxt) - len(nxt.lstrip(" :|+-")) <= depth:
                    break
                below.append(nxt)
            assert not any("Generate" in b for b in below), "exploded rows under a broadcast"
    assert any("SortMergeJoin" in line for line in lines)


def test_dedupe_shuffles_on_the_full_key(spark, small_dir):
    text = plan_of(landing.bar_batch_dedupe(spark, small_dir))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", text)
    assert exchanges and all("ticker" in e and "," in e for e in exchanges)


def test_fact_is_not_shuffled_for_its_labels(spark, small_dir):
    text = plan_of(gold.labelled_prices(spark, small_dir))
    assert "BroadcastHashJoin" in text
    join_line = next(line for line in text.splitlines() if "BroadcastHashJoin" in line)
    assert "ticker" in join_line


def test_open_requests_do_not_meet_on_one_day(spark, small_dir):
    """The calendar join has probes only for bounds inside a ticker's span."""
    requests = spark.createDataFrame(
        [(n, None, "prices", "T", None, None) for n in range(50)] + [(99, None, "prices", "T", dt.date(2025, 1, 2), None)],
        "request_id long, requested_at timestamp, route string, path_key string, desde date, hasta date",
    )
    prices = spark.createDataFrame([("T", dt.date(2025, 1, day)) for day in (1, 2, 3)], "ticker string, fecha date")
    rows = {row.request_id: row.rows for row in serving_operators.ticker_lookup(requests, prices).collect()}
    assert rows == {n: 3 for n in range(50)} | {99: 2}


def test_history_scan_pushes_the_period(spark, small_dir):
    text = formatted(landing.price_history_scan(spark, small_dir))
    assert "GreaterThanOrEqual(bar_ts" in text and "LessThanOrEqual(bar_ts" in text


def test_the_quality_report_reads_each_fact_table_twice(spark, small_dir):
    """Once for the written profile, before the report's own plan, and once here for repeated keys."""
    text = formatted(quality.quality_report(spark, small_dir))
    scans = re.findall(r"\(\d+\) Scan parquet.*?Location: InMemoryFileIndex \[(.*?)\]", text, re.S)
    tables = [scan.rsplit("/", 1)[-1] for scan in scans]
    assert tables.count("raw_prices.parquet") == tables.count("raw_macro.parquet") == 1


def test_requests_are_joined_with_blocks_of_history(spark, small_dir):
    for job in (serving.price_series_batch, serving.macro_series_batch):
        joins = re.findall(r"SortMergeJoin \[([^\]]*)\]", plan_of(job(spark, small_dir)))
        assert any("block" in keys for keys in joins) and not any("fecha" in keys for keys in joins)


def test_answers_of_requests_are_never_shuffled(spark, small_dir):
    """Only requests and histories are: the join that multiplies them has no exchange or sort above it."""
    for job in (serving.price_series_batch, serving.macro_series_batch):
        above = plan_of(job(spark, small_dir)).split("SortMergeJoin")[0]
        assert "Generate" in above and "Exchange" not in above and "Sort " not in above
