"""Serving jobs agree with their SQL statements; sorted outputs keep order."""

import json

import pytest

from compare import assert_matches_sql
from tickerlake.plans import gold, serving

CASES = [
    (serving.latest_prices, serving.LATEST_PRICES_SQL),
    (serving.latest_macro, serving.LATEST_MACRO_SQL),
    (serving.latest_fx, serving.LATEST_FX_SQL),
    (serving.overview_document, serving.OVERVIEW_DOCUMENT_SQL),
    (serving.price_series, serving.PRICE_SERIES_SQL),
    (serving.macro_series, serving.MACRO_SERIES_SQL),
    (serving.chart_series, serving.CHART_SERIES_SQL),
    (serving.ticker_lookup, serving.TICKER_LOOKUP_SQL),
    (serving.series_lookup, serving.SERIES_LOOKUP_SQL),
    (serving.request_status_report, serving.REQUEST_STATUS_REPORT_SQL),
    (serving.price_series_batch, serving.PRICE_SERIES_BATCH_SQL),
    (serving.macro_series_batch, serving.MACRO_SERIES_BATCH_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_small_tables(spark, small_dir, job, sql):
    assert_matches_sql(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize(
    "job,keys",
    [
        (serving.latest_prices, ["ticker"]),
        (serving.latest_macro, ["series_id"]),
        (serving.price_series, ["fecha"]),
        (serving.macro_series, ["fecha"]),
        (serving.chart_series, ["ticker", "fecha"]),
    ],
    ids=lambda v: getattr(v, "__name__", None),
)
def test_sort_order(spark, small_dir, job, keys):
    rows = job(spark, small_dir).collect()
    seen = [tuple(r[k] for k in keys) for r in rows]
    assert seen == sorted(seen)


@pytest.mark.parametrize("kind", ["prices", "macro"])
def test_batch_answers_are_grouped_oldest_first(spark, small_dir, kind):
    from tickerlake.operators import marts, staging
    from tickerlake.operators import serving as ops
    from tickerlake.sources.tables import Tables

    t = Tables(spark, small_dir)
    if kind == "prices":
        df = ops.price_series_batch(t.api_requests, marts.fct_daily_prices(staging.stg_prices(t.raw_prices)))
        sql = serving.PRICE_SERIES_BATCH_SQL
    else:
        df = ops.macro_series_batch(t.api_requests, marts.fct_macro_indicators(staging.stg_macro(t.raw_macro)))
        sql = serving.MACRO_SERIES_BATCH_SQL
    assert_matches_sql(df, small_dir, sql)
    rows = df.collect()
    seen_done, current, last_day = set(), None, None
    for r in rows:
        if r.request_id != current:
            assert r.request_id not in seen_done, "a request's rows are not contiguous"
            if current is not None:
                seen_done.add(current)
            current, last_day = r.request_id, None
        assert last_day is None or r.fecha >= last_day
        last_day = r.fecha


def test_binary_order_puts_caret_after_capitals(spark, small_dir):
    tickers = [r.ticker for r in serving.latest_prices(spark, small_dir).collect()]
    assert tickers == sorted(tickers, key=lambda t: t.encode("utf-8"))


def test_json_export_round_trips(spark, small_dir):
    docs = serving.json_export(spark, small_dir)
    overview = {(r.metric_type, r.metric_key): r for r in gold.market_overview(spark, small_dir).collect()}
    got = docs.collect()
    assert len(got) == len(overview)
    for row in got:
        doc = json.loads(row.json)
        assert set(doc) == {"metric_type", "metric_key", "metric_label", "fecha", "value", "secondary_value", "unit"}
        src = overview[(row.metric_type, row.metric_key)]
        assert doc["fecha"] == src.fecha.isoformat()
        assert doc["value"] == src.value
        assert doc["secondary_value"] == src.secondary_value
        assert doc["metric_label"] == src.metric_label
