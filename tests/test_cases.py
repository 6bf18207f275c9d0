"""Behaviour pinned on small, hand-built inputs.

Records have the shapes of the landing and Bronze tables.
"""

import datetime as dt
import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tickerlake.functions.keys import surrogate_key
from tickerlake.functions.text import fx_label, title_case
from tickerlake.operators import bars, dimensions, macro, marts, quality, serving, staging
from tickerlake.operators.upsert import DuplicateKeyError, upsert
from tickerlake.plans import bronze
from tickerlake.sources.tables import (
    API_REQUESTS,
    ASSET_CATALOG,
    EXCHANGE_RATES,
    INDICATOR_CATALOG,
    MACRO_PAYLOADS,
    PRICE_BARS,
    RAW_MACRO,
    RAW_PRICES,
)
from tickerlake.sources.versions import VersionedTable

NAN = float("nan")
T0 = dt.datetime(2024, 1, 5, 22, 0)
D = dt.date


def bar_rows(spark, rows):
    """rows: (fetch_id, ticker, bar_ts, o, h, l, c, v, fetched_at)"""
    return spark.createDataFrame(rows, PRICE_BARS)


def payload(observations):
    return json.dumps({"count": len(observations), "observations": [
        {"realtime_start": "2024-01-05", "realtime_end": "2024-01-05", "date": d, "value": v} for d, v in observations
    ]})


# ---------------------------------------------------------------- bars
def test_bars_become_observations(spark):
    """Each bar keeps its exchange's own date; volume loses its fraction, also below one."""
    df = bar_rows(spark, [
        (7, "QRX-USD", "2025-03-30 00:00:00+00:00", 0.41, 0.47, 0.39, 0.44, 812.75, T0),
        (7, "QRX-USD", "2025-03-31 00:00:00+00:00", 0.44, 0.44, 0.30, 0.31, 0.6, T0),
        (8, "TKY.T", "2025-03-31 00:00:00+09:00", 2210.0, 2260.5, 2195.0, 2251.0, 48_300.0, T0),
    ])
    rows = {(r.ticker, r.fecha.day): r for r in bars.normalize_bars(df).collect()}
    assert {key: (row.close, row.volume) for key, row in rows.items()} == {
        ("QRX-USD", 30): (0.44, 812), ("QRX-USD", 31): (0.31, 0), ("TKY.T", 31): (2251.0, 48_300)
    }


def test_ticker_without_history_gives_nothing(spark):
    df = bar_rows(spark, [(1, "^GSPC", "2024-01-02 00:00:00-05:00", 1.0, 1.0, 1.0, 1.0, 1.0, T0)])
    assert bars.price_history_scan(df, ["FAKE"], D(2024, 1, 3), "5d").count() == 0
    assert bars.price_history_scan(df, ["^GSPC", "FAKE"], D(2024, 1, 3), "5d").count() == 1


def test_trailing_period_edges(spark):
    df = bar_rows(spark, [
        (1, "A", f"2026-06-{d:02d} 00:00:00+00:00", 1.0, 1.0, 1.0, 1.0, 1.0, T0) for d in range(24, 31)
    ])
    days = sorted(r.bar_ts[:10] for r in bars.price_history_scan(df, ["A"], D(2026, 6, 30), "5d").collect())
    assert days == [f"2026-06-{d}" for d in range(26, 31)]
    assert bars.period_start(D(2024, 3, 31), "1mo") == D(2024, 3, 1)


def test_nan_bar_is_skipped(spark):
    df = bar_rows(spark, [
        (1, "CL=F", "2024-01-02 00:00:00-05:00", 100.0, 102.0, 99.0, 101.0, 1000.0, T0),
        (1, "CL=F", "2024-01-03 00:00:00-05:00", NAN, 103.0, 100.0, 102.0, NAN, T0),
        (1, "CL=F", "2024-01-04 00:00:00-05:00", 1.0, 1.0, 1.0, None, 5.0, T0),
    ])
    kept = bars.drop_incomplete_bars(df).collect()
    assert [r.bar_ts[:10] for r in kept] == ["2024-01-02"]
    skipped = {(r.ticker, r.fecha): r.skipped for r in bars.skipped_bar_counts(df).collect()}
    assert skipped == {("CL=F", D(2024, 1, 3)): 1, ("CL=F", D(2024, 1, 4)): 1}


def test_nan_price_is_a_validation_error(spark):
    df = bar_rows(spark, [(1, "CL=F", "2024-01-02 00:00:00-05:00", NAN, 1.0, 1.0, 1.0, 100.0, T0)])
    assert [r.reason for r in bars.validate_prices(df).collect()] == ["nan_price"]
    with pytest.raises(PySparkException):
        bars.strict_bars(df).collect()


def test_split_mode_writes_valid_and_rejected(spark, tmp_path):
    df = bar_rows(spark, [
        (1, "A", "2024-01-02 00:00:00+00:00", 1.0, 1.0, 1.0, 1.0, 1.0, T0),
        (2, "A", "2024-01-03 00:00:00+00:00", NAN, 1.0, 1.0, 1.0, 1.0, T0),
    ])
    bars.write_split(df, str(tmp_path / "valid"), str(tmp_path / "rejected"))
    assert [r.fetch_id for r in spark.read.parquet(str(tmp_path / "valid")).collect()] == [1]
    assert [(r.fetch_id, r.reason) for r in spark.read.parquet(str(tmp_path / "rejected")).collect()] == [(2, "nan_price")]


def test_validation_reasons_first_match_wins(spark):
    inf = float("inf")
    df = bar_rows(spark, [
        (1, "A", "2024-01-02 00:00:00+00:00", 1.0, 0.5, 2.0, 1.0, 0.0, T0),  # high below low, zero volume: fine
        (2, None, "2024-01-02 00:00:00+00:00", NAN, 1.0, 1.0, 1.0, 1.0, T0),  # missing beats nan_price
        (3, "A", "2024-13-02 00:00:00+00:00", 1.0, 1.0, 1.0, 1.0, 1.0, T0),  # no valid date
        (4, "A", "2024-01-02 00:00:00+00:00", 1.0, 1.0, 1.0, 1.0, inf, T0),
        (5, "A", "2024-01-02 00:00:00+00:00", 1.0, 1.0, 1.0, 1.0, NAN, T0),
    ])
    reasons = {r.fetch_id: r.reason for r in bars.validate_prices(df).collect()}
    assert reasons == {2: "missing", 3: "missing", 4: "bad_volume", 5: "bad_volume"}


def test_bar_date_is_cut_from_the_text(spark):
    df = bar_rows(spark, [(1, "^N", "2024-01-02 00:00:00+09:00", 1.0, 1.0, 1.0, 1.0, 1.9, T0)])
    row = bars.normalize_bars(df).collect()[0]
    assert row.fecha == D(2024, 1, 2) and row.volume == 1


def test_dedupe_latest_delivery_wins(spark):
    later = T0 + dt.timedelta(days=1)
    df = bar_rows(spark, [
        (1, "A", "2024-01-02 00:00:00+00:00", 1.0, 1.0, 1.0, 10.0, 5.0, T0),
        (1, "A", "2024-01-02 00:00:00+00:00", 1.0, 1.0, 1.0, 10.0, 5.0, T0),
        (2, "A", "2024-01-02 00:00:00+00:00", 1.0, 1.0, 1.0, 11.0, 5.0, later),
        (3, "A", "2024-01-02 00:00:00+00:00", NAN, 1.0, 1.0, 99.0, 5.0, later + dt.timedelta(days=1)),
        (2, "B", "2024-01-02 00:00:00+00:00", 2.0, 2.0, 2.0, 2.0, 2.0, later),
    ])
    out = {r.ticker: r for r in bars.bar_batch_dedupe(df).collect()}
    assert out["A"].close == 11.0 and out["A"].fetch_id == 2 and out["A"].deliveries == 3 and out["A"].revised
    assert out["B"].deliveries == 1 and not out["B"].revised


# ---------------------------------------------------------------- macro
def test_dot_is_missing_and_numbers_parse(spark):
    df = spark.createDataFrame(
        [(1, "DGS10", None, T0, payload([("2024-01-02", "3.95"), ("2024-01-01", ".")]))], MACRO_PAYLOADS
    )
    rows = {r.fecha: r.valor for r in macro.observation_batch(df).collect()}
    assert rows == {D(2024, 1, 2): 3.95, D(2024, 1, 1): None}


def test_value_texts(spark):
    texts = [".", "3.95", "-1", "+2.5e3", "1E-2", "", "abc", "n/a", "1,25", ".5", "5.", " 1", "1\n", "nan"]
    df = spark.createDataFrame([(1, "S", None, T0, payload([("2024-01-01", t) for t in texts]))], MACRO_PAYLOADS)
    verdict = {r.value_text: (r.valid, r.valor) for r in macro.parse_missing_values(macro.payload_observations(df)).collect()}
    assert verdict["."] == (True, None)
    assert verdict["3.95"] == (True, 3.95) and verdict["-1"] == (True, -1.0)
    assert verdict["+2.5e3"] == (True, 2500.0) and verdict["1E-2"] == (True, 0.01)
    for bad in ["", "abc", "n/a", "1,25", ".5", "5.", " 1", "1\n", "nan"]:
        assert verdict[bad] == (False, None), bad


def test_junk_fails_strict_and_is_quarantined(spark):
    df = spark.createDataFrame([
        (1, "S", None, T0, payload([("2024-01-01", "abc"), ("2024-01-02", "1")])),
        (2, "E", None, T0, json.dumps({"error_code": 400, "error_message": "made-up error for the test"})),
        (3, "M", None, T0, "{not json"),
    ], MACRO_PAYLOADS)
    with pytest.raises(PySparkException):
        macro.observation_batch(df, strict=True).collect()
    assert [(r.series_id, r.valor) for r in macro.observation_batch(df).collect()] == [("S", 1.0)]
    errors = sorted((r.series_id, r.reason, r.value_text) for r in macro.macro_parse_errors(df).collect())
    assert errors == [("E", "no_observations", None), ("M", "no_observations", None), ("S", "bad_value", "abc")]


def test_observation_start_drops_older_elements(spark):
    df = spark.createDataFrame(
        [(1, "S", None, T0, payload([("2023-12-31", "1"), ("2024-01-01", "2")]))], MACRO_PAYLOADS
    )
    assert [r.fecha for r in macro.payload_observations(df, "2024-01-01").collect()] == [D(2024, 1, 1)]


# ---------------------------------------------------------------- upserts and loads
def prices_target(spark, rows):
    return spark.createDataFrame(rows, RAW_PRICES)


def test_upsert_replaces_inserts_and_keeps(spark):
    old = dt.datetime(2023, 1, 1)
    target = prices_target(spark, [
        ("^GSPC", D(2024, 1, 2), 1.0, 2.0, 0.5, 1.5, 100, old),
        ("^GSPC", D(2024, 1, 3), 1.0, 2.0, 0.5, 1.6, 100, old),
    ])
    batch = spark.createDataFrame(
        [("^GSPC", D(2024, 1, 2), 1.0, 2.0, 0.5, 1.7, 120), ("BTC-USD", D(2024, 1, 2), 9.0, 9.0, 9.0, 9.0, 1)],
        "ticker string, fecha date, open double, high double, low double, close double, volume bigint",
    )
    stamp = dt.datetime(2024, 1, 5)
    once = upsert(target, batch, ["ticker", "fecha"], load_time=stamp)
    twice = upsert(once, batch, ["ticker", "fecha"], load_time=stamp)
    got = {(r.ticker, r.fecha): r for r in twice.collect()}
    assert len(got) == 3
    assert got[("^GSPC", D(2024, 1, 2))].close == 1.7 and got[("^GSPC", D(2024, 1, 2))].ingested_at == stamp
    assert got[("^GSPC", D(2024, 1, 3))].ingested_at == old
    assert got[("BTC-USD", D(2024, 1, 2))].volume == 1


def test_repeated_key_needs_an_ordering(spark):
    target = prices_target(spark, [])
    batch = spark.createDataFrame(
        [("A", D(2024, 1, 2), 1.0, 1.0, 1.0, 1.0, 1, T0, 1), ("A", D(2024, 1, 2), 2.0, 2.0, 2.0, 2.0, 2, T0, 2)],
        "ticker string, fecha date, open double, high double, low double, close double, volume bigint, "
        "fetched_at timestamp, fetch_id bigint",
    )
    with pytest.raises(DuplicateKeyError):
        upsert(target, batch, ["ticker", "fecha"])
    ordered = upsert(target, batch, ["ticker", "fecha"], order_by=["fetched_at", "fetch_id"]).collect()
    assert [r.close for r in ordered] == [2.0]


def test_new_missing_value_overwrites_a_number(spark):
    target = spark.createDataFrame([("DGS10", D(2024, 1, 2), 3.95, T0)], RAW_MACRO)
    batch = spark.createDataFrame([("DGS10", D(2024, 1, 2), None)], "series_id string, fecha date, valor double")
    out = upsert(target, batch, ["series_id", "fecha"]).collect()
    assert [r.valor for r in out] == [None]


def test_price_load_counts_and_empty_batch(spark, tmp_path):
    store = VersionedTable(spark, str(tmp_path / "raw_prices"), RAW_PRICES)
    one = bar_rows(spark, [(1, "^GSPC", "2024-01-02 00:00:00-05:00", 1.0, 2.0, 0.5, 1.5, 100.0, T0)])
    result = bronze.load_prices(one, store, load_time=dt.datetime(2024, 1, 6))
    assert result.loaded == 1 and result.batch_rows == 1 and store.versions() == [1]
    empty = bronze.load_prices(one.limit(0), store)
    assert empty.loaded == 0 and empty.batch_rows == 0 and store.versions() == [1]
    repeated = one.unionByName(one.withColumn("fetch_id", F.lit(2).cast("long")))
    again = bronze.load_prices(repeated, store, load_time=dt.datetime(2024, 1, 7))
    assert again.batch_rows == 2 and again.loaded == 1 and store.versions() == [1, 2]


def test_macro_load_keeps_nulls(spark, tmp_path):
    store = VersionedTable(spark, str(tmp_path / "raw_macro"), RAW_MACRO)
    df = spark.createDataFrame(
        [(1, "DGS10", None, T0, payload([("2024-01-02", "3.95"), ("2024-01-01", ".")]))], MACRO_PAYLOADS
    )
    result = bronze.load_macro(df, store, load_time=dt.datetime(2024, 1, 6))
    assert result.loaded == 2
    assert sorted((r.fecha, r.valor) for r in result.table.collect()) == [(D(2024, 1, 1), None), (D(2024, 1, 2), 3.95)]


def test_failed_load_keeps_the_old_version(spark, tmp_path):
    store = VersionedTable(spark, str(tmp_path / "raw_prices"), RAW_PRICES)
    good = bar_rows(spark, [(1, "A", "2024-01-02 00:00:00+00:00", 1.0, 1.0, 1.0, 1.0, 1.0, T0)])
    bronze.load_prices(good, store, load_time=dt.datetime(2024, 1, 6))
    bad = bar_rows(spark, [(2, "A", "not-a-date 00:00:00+00:00", 2.0, 2.0, 2.0, 2.0, 2.0, T0)])
    with pytest.raises(PySparkException):
        bronze.load_prices(bad, store)
    assert store.versions() == [1]
    assert [r.close for r in store.read().collect()] == [1.0]


# ---------------------------------------------------------------- models
def test_surrogate_key_law(spark):
    row = spark.createDataFrame([("^GSPC", D(2024, 1, 2))], "ticker string, fecha date").select(
        surrogate_key("ticker", "fecha").alias("k")
    ).collect()[0]
    assert row.k == "7acbe462930fb9d7bbb74572080e1339"


def test_labels_and_title_case(spark):
    houses = ["oficial", "binance", "casa-norte", " binance", "Binance", "cambios_el-sol", "éLAN dé-ÖL 2x", ""]
    df = spark.createDataFrame([(h,) for h in houses], "casa string")
    got = {r.casa: r.label for r in df.select("casa", fx_label(F.col("casa")).alias("label")).collect()}
    assert got["oficial"] == "Dólar oficial (Bolivia)"
    assert got["binance"] == "Dólar paralelo / Binance (Bolivia)"
    assert got["casa-norte"] == "Casa-Norte (Bolivia)"
    assert got[" binance"] == " Binance (Bolivia)" and got["Binance"] == "Binance (Bolivia)"
    assert got["cambios_el-sol"] == "Cambios_El-Sol (Bolivia)"
    assert got["éLAN dé-ÖL 2x"] == "Élan Dé-Öl 2x (Bolivia)"
    assert got[""] == " (Bolivia)"
    assert df.select(title_case(F.lit(None).cast("string")).alias("t")).first().t is None


def test_dimension_defaults_and_unobserved_entries(spark):
    prices = spark.createDataFrame([("A", D(2024, 1, 2)), ("U", D(2024, 1, 2))], "ticker string, fecha date")
    catalog = spark.createDataFrame([("A", "equity", None), ("NEVER", "etf", "Never")], ASSET_CATALOG)
    got = {r.ticker: (r.asset_type, r.display_name) for r in dimensions.dim_asset(prices, catalog).collect()}
    assert got == {"A": ("equity", "A"), "U": ("unknown", "U")}


def test_macro_fallback_and_all_null_series(spark):
    raw = spark.createDataFrame([
        ("S", D(2024, 1, 1), 1.0, T0), ("S", D(2024, 2, 1), None, T0), ("N", D(2024, 1, 1), None, T0),
    ], RAW_MACRO)
    stg = staging.stg_macro(raw)
    catalog = spark.createDataFrame([("S", "Series S", "%")], INDICATOR_CATALOG)
    dim = dimensions.dim_indicator(stg, catalog)
    assert {r.series_id for r in dim.collect()} == {"S", "N"}
    rows = marts.latest_macro_rows(marts.fct_macro_indicators(stg), dim).collect()
    assert [(r.metric_key, r.fecha, r.value, r.metric_label, r.unit) for r in rows] == [
        ("S", D(2024, 1, 1), 1.0, "Series S", "%")
    ]


def fx_rows(spark, rows):
    return spark.createDataFrame(rows, EXCHANGE_RATES)


def test_fx_houses_keep_their_own_dates_and_gaps(spark):
    """The official house stopped quoting weeks before the others; two more lack a rate or a gap on their last day."""
    fx = fx_rows(spark, [
        (D(2025, 11, 3), "oficial", 6.86, 6.95, None, False),
        (D(2025, 11, 28), "oficial", 6.86, 6.97, None, True),
        (D(2025, 12, 30), "binance", 9.02, 9.31, 33.6, False),
        (D(2025, 12, 29), "binance", 9.4, 9.55, 37.0, False),
        (D(2025, 12, 30), "casa-norte", 8.8, None, None, True),
        (D(2025, 12, 22), "casa-norte", 8.7, 9.05, 29.8, False),
        (D(2025, 12, 27), "casa-sur", 8.9, 9.15, 31.3, False),
        (D(2025, 12, 31), "casa-sur", 8.9, 9.2, None, False),
    ])
    latest = marts.latest_fx_rows(staging.stg_fx_rates(fx))
    assert {r.metric_key: (r.fecha, r.value, r.secondary_value) for r in latest.collect()} == {
        "oficial": (D(2025, 11, 28), 6.97, None),
        "binance": (D(2025, 12, 30), 9.31, 33.6),
        "casa-norte": (D(2025, 12, 22), 9.05, 29.8),
        "casa-sur": (D(2025, 12, 31), 9.2, None),
    }
    record = serving.latest_fx(latest).collect()[0]
    assert (record.oficial.fecha, record.binance.fecha, record.brecha_pct) == (D(2025, 11, 28), D(2025, 12, 30), 33.6)
    violations = {r.casa: r.occurrences for r in quality.accepted_values_violations(fx, "casa", ["oficial", "binance"]).collect()}
    assert violations == {"casa-norte": 2, "casa-sur": 2}


def test_same_day_ties_prefer_greater_rate_then_gap(spark):
    fx = fx_rows(spark, [
        (D(2026, 7, 9), "binance", 1.0, 10.5, None, False),
        (D(2026, 7, 9), "binance", 1.0, 10.5, 2.0, False),
        (D(2026, 7, 9), "binance", 1.0, 10.4, 9.0, False),
    ])
    row = marts.latest_fx_rows(fx).collect()[0]
    assert (row.value, row.secondary_value) == (10.5, 2.0)


def test_overview_document_shapes(spark):
    """Lists are sorted by key, a series without values is left out, and an empty overview has empty lists."""
    prices = spark.createDataFrame(
        [("ZINC=F", D(2025, 12, 30), 1.0, 1.0, 1.0, 2790.5, 1, T0), ("ACME", D(2025, 12, 12), 1.0, 1.0, 1.0, 18.25, 1, T0)], RAW_PRICES
    )
    raw_macro = spark.createDataFrame(
        [("XRAIN", D(2025, 10, 1), 61.0, T0), ("XHOURS", D(2025, 9, 1), 38.4, T0), ("XNONE", D(2025, 9, 1), None, T0)], RAW_MACRO
    )
    fx = fx_rows(spark, [(D(2025, 12, 30), "binance", 9.02, 9.31, 33.6, False)])
    assets = spark.createDataFrame([("ZINC=F", "commodity", "Zinc")], ASSET_CATALOG)
    indicators = spark.createDataFrame([("XHOURS", "Weekly hours", "thousands")], INDICATOR_CATALOG)
    overview = marts.market_overview_from_silver(
        staging.stg_prices(prices), staging.stg_macro(raw_macro), staging.stg_fx_rates(fx), assets, indicators
    )
    doc = serving.overview_document(overview).collect()[0]
    assert [(p.ticker, p.display_name, p.close) for p in doc.prices] == [("ACME", "ACME", 18.25), ("ZINC=F", "Zinc", 2790.5)]
    assert [(m.series_id, m.valor, m.unit) for m in doc.macro] == [("XHOURS", 38.4, "thousands"), ("XRAIN", 61.0, "unknown")]
    assert doc.fx.oficial is None and doc.fx.binance.value == 9.31 and doc.fx.brecha_pct == 33.6
    empty = serving.overview_document(overview.limit(0)).collect()
    assert len(empty) == 1 and empty[0].prices == [] and empty[0].macro == []
    assert empty[0].fx.oficial is None and empty[0].fx.binance is None and empty[0].fx.brecha_pct is None


# ---------------------------------------------------------------- serving
def requests_df(spark, rows):
    return spark.createDataFrame(
        [(i + 1, T0, route, key, desde, hasta) for i, (route, key, desde, hasta) in enumerate(rows)], API_REQUESTS
    )


def test_unknown_ticker_versus_empty_range(spark):
    """ACME traded on a Friday and the Monday after; every kind of range around those days, and keys close to it."""
    friday, saturday, sunday, monday = (D(2025, 8, 15) + dt.timedelta(days=n) for n in range(4))
    prices = staging.stg_prices(spark.createDataFrame(
        [("ACME", day, 1.0, 1.0, 1.0, 1.0, 1, T0) for day in (friday, monday)], RAW_PRICES
    ))
    asked = [
        ("ACME", None, None, "ok", [friday, monday]),
        ("ACME", None, sunday, "ok", [friday]),
        ("ACME", monday, None, "ok", [monday]),
        ("ACME", saturday, sunday, "empty", []),
        ("ACME", monday, friday, "empty", []),
        ("ACME", None, D(1999, 12, 31), "empty", []),
        ("acme", None, None, "not_found", []),
        ("ACME ", friday, monday, "not_found", []),
        (None, friday, monday, "not_found", []),
    ]
    reqs = requests_df(spark, [("prices", key, desde, hasta) for key, desde, hasta, _, _ in asked])
    got = [(r.status, r.rows) for r in serving.ticker_lookup(reqs, prices).orderBy("request_id").collect()]
    assert got == [(status, len(days)) for *_, status, days in asked]
    served = serving.price_series_batch(reqs, marts.fct_daily_prices(prices)).collect()
    assert sorted((r.request_id, r.fecha) for r in served) == [
        (number, day) for number, (*_, days) in enumerate(asked, 1) for day in days
    ]


def test_all_null_series_is_found(spark):
    months = [D(2025, month, 1) for month in (2, 3, 4)]
    raw = staging.stg_macro(spark.createDataFrame([("XNONE", month, None, T0) for month in months], RAW_MACRO))
    reqs = requests_df(spark, [("macro", "XNONE", None, None), ("macro", "xnone", None, None)])
    got = [(r.status, r.rows) for r in serving.series_lookup(reqs, raw).orderBy("request_id").collect()]
    assert got == [("ok", 3), ("not_found", 0)]
    history = serving.macro_series(marts.fct_macro_indicators(raw), "XNONE").collect()
    assert [(r.fecha, r.valor) for r in history] == [(month, None) for month in months]


def test_price_series_bounds(spark):
    fct = marts.fct_daily_prices(staging.stg_prices(spark.createDataFrame([
        ("A", D(2024, 1, d), 1.0, 1.0, 1.0, float(d), 1, T0) for d in (2, 3, 4)
    ], RAW_PRICES)))
    assert [r.close for r in serving.price_series(fct, "A", "2024-01-03", "2024-01-03").collect()] == [3.0]
    assert serving.price_series(fct, "A", "2024-01-04", "2024-01-02").count() == 0
    assert [r.close for r in serving.price_series(fct, "A").collect()] == [2.0, 3.0, 4.0]


def test_utc_day_ignores_the_session_zone(spark):
    from tickerlake.functions.parsing import utc_date

    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/La_Paz")
        df = spark.createDataFrame([(dt.datetime(2024, 7, 31, 2, 30),)], "ts timestamp")
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        expected = df.select(F.to_date("ts").alias("d")).first().d
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_date("ts").alias("d")).first().d == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
