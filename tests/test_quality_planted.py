"""Each assertion finds violations planted in small, made-up models."""

import datetime as dt

from tickerlake.operators import quality

D = dt.date(2024, 1, 2)


def test_not_null_counts_nulls_not_nan(spark):
    df = spark.createDataFrame(
        [("A", D, 1.0), (None, D, float("nan")), ("B", None, None)], "ticker string, fecha date, close double"
    )
    got = {r.column_name: r.failures for r in quality.not_null_failures(df, "stg_prices", ["ticker", "fecha", "close"]).collect()}
    assert got == {"ticker": 1, "fecha": 1, "close": 1}


def test_unique_reports_repeats_but_not_nulls(spark):
    df = spark.createDataFrame([("A",), ("A",), ("a",), (None,), (None,)], "ticker string")
    got = [(r.dup_value, r.occurrences) for r in quality.unique_violations(df, "dim_asset", "ticker").collect()]
    assert got == [("A", 2)]


def test_relationships_find_orphans(spark):
    child = spark.createDataFrame([("k1", "A"), ("k2", "Z"), ("k3", None)], "price_key string, ticker string")
    parent = spark.createDataFrame([("A",)], "ticker string")
    for limit in (0, 100):  # shuffle join, then broadcast of the orphan keys
        got = [(r.orphan_value, r.row_key) for r in quality.relationship_orphans(
            child, "fct_daily_prices", "ticker", parent, "ticker", "price_key", broadcast_limit=limit).collect()]
        assert got == [("Z", "k2")]


def test_accepted_values_and_unique_combination(spark):
    fx = spark.createDataFrame([("oficial",), ("Binance",), ("Binance",), (None,)], "casa string")
    assert [(r.casa, r.occurrences) for r in quality.accepted_values_violations(fx, "casa", ["oficial", "binance"]).collect()] == [("Binance", 2)]
    ov = spark.createDataFrame([("price", "A"), ("price", "A"), ("fx", None), ("fx", None), ("macro", "A")], "metric_type string, metric_key string")
    got = sorted((r.metric_type, r.metric_key, r.occurrences) for r in quality.unique_combination_violations(ov, ["metric_type", "metric_key"]).collect())
    assert got == [("fx", None, 2), ("price", "A", 2)]


def test_report_counts_failures_per_check(spark):
    models = {
        "stg_fx_rates": spark.createDataFrame([(D, "oficial"), (D, "casa-norte"), (None, "casa-norte")], "fecha date, casa string"),
    }
    checks = [c for c in quality.declared_checks() if c.model == "stg_fx_rates"]
    got = {(r.check_name, r.column_name): (r.failures, r.passed) for r in quality.quality_report(models, checks).collect()}
    assert got == {("not_null", "fecha"): (1, False), ("not_null", "casa"): (0, True), ("accepted_values", "casa"): (1, False)}
