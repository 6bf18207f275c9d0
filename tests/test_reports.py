"""Small made-up histories with figures worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_matches_sql
from tickerlake.operators import coverage, periods, risk, settling
from tickerlake.plans import gold
from tickerlake.sources.tables import SCHEMAS

DAY = dt.date(2025, 1, 1)
AT = dt.datetime(2025, 3, 1)


def prices(spark, closes_by_ticker):
    rows = [
        (ticker, DAY + dt.timedelta(days=n), close, close + 1, close - 1, close, 10, AT)
        for ticker, closes in closes_by_ticker.items()
        for n, close in enumerate(closes)
        if close is not None
    ]
    return spark.createDataFrame(rows, SCHEMAS["raw_prices"])


def test_periods_span_their_days(spark):
    found = {(r.period, str(r.period_start)): r for r in periods.period_bars(prices(spark, {"T": [5.0, 7.0, 6.0] + [None] * 40 + [9.0]})).collect()}
    assert set(found) == {
        ("week", "2024-12-30"), ("week", "2025-02-10"), ("month", "2025-01-01"), ("month", "2025-02-01"), ("year", "2025-01-01")
    }
    year = found["year", "2025-01-01"]
    assert (year.open, year.high, year.low, year.close, year.volume, year.days) == (5.0, 10.0, 4.0, 9.0, 40, 4)


def test_risk_of_an_asset_that_doubles_the_index(spark):
    table = prices(spark, {"M": [100.0, 110.0, 99.0], "A": [10.0, 12.0, 9.6], "ONE": [3.0], "OFF": [0.0]})
    found = {row.ticker: row for row in risk.asset_risk_report(table, "M").collect()}
    assert set(found) == {"M", "A", "ONE"}
    assert found["M"].beta == pytest.approx(1) and found["A"].beta == pytest.approx(2)
    assert found["A"].total_return == pytest.approx(-0.04) and found["A"].max_drawdown == pytest.approx(-0.2)
    assert found["A"].volatility == pytest.approx(0.4 / 2**0.5)
    assert (found["ONE"].days, found["ONE"].volatility, found["ONE"].beta, found["ONE"].max_drawdown) == (1, None, None, 0)


def test_refetch_ranges_end_at_covered_dates(spark):
    bar = lambda day, close: (1, "T", f"2025-01-{day:02} 00:00:00+00:00", 1.0, 1.0, 1.0, close, 1.0, AT)
    bars = spark.createDataFrame(
        [bar(3, None), bar(3, float("nan")), bar(6, None), bar(8, 1.0), bar(8, None), bar(9, None), bar(12, None)], SCHEMAS["price_bars"]
    )
    loaded = prices(spark, {"T": [None] * 9 + [4.0]})
    found = sorted(tuple(row) for row in coverage.refetch_plan(bars, loaded).collect())
    day = lambda n: dt.date(2025, 1, n)
    assert found == [("T", day(3), day(6), 2, 3), ("T", day(9), day(9), 1, 1), ("T", day(12), day(12), 1, 1)]


def test_prices_settle_when_a_value_returns_for_good(spark):
    bar = lambda day, fetched, close: (
        fetched, "T", f"2025-01-{day:02} 00:00:00+00:00", 1.0, 1.0, 1.0, close, 1.5, dt.datetime(2025, 1, fetched, 12)
    )
    bars = spark.createDataFrame(
        [bar(1, 2, 7.0), bar(2, 2, 5.0), bar(2, 3, 6.0), bar(2, 4, 5.0), bar(2, 5, 5.0), bar(3, 3, 8.0), bar(3, 4, None), bar(3, 5, 8.0), bar(4, 5, 9.0)],
        SCHEMAS["price_bars"],
    )
    expected = [(0, 1, 0, 1 / 3), (1, 1, 0, 2 / 3), (2, 0, 1, 1.0)]
    for table in (bars, bars.union(bars)):
        assert sorted(tuple(row) for row in settling.price_settling(table).collect()) == expected
    assert settling.price_settling(bars.limit(0)).count() == 0


def test_an_asset_alone_in_its_class_sets_the_level(spark):
    catalog = spark.createDataFrame(
        [("A", "etf", "a"), ("A", "crypto", "b"), ("A", None, "c"), ("B", None, None)], SCHEMAS["asset_catalog"]
    )
    table = prices(spark, {"A": [10.0, None, 12.0, 9.0], "B": [1.0, 2.0], "C": [50.0, 50.0, 0.0, 25.0]})
    found = {(r.asset_type, r.fecha.day): r for r in risk.asset_class_index(table, catalog).collect()}
    assert set(found) == {("crypto", 3), ("crypto", 4), ("unknown", 2), ("unknown", 4)}
    assert [found["crypto", day].level for day in (3, 4)] == pytest.approx([120, 90])
    assert (found["unknown", 2].assets, found["unknown", 2].class_return) == (2, pytest.approx(0.5))
    assert found["unknown", 4].level == pytest.approx(75)


def test_class_index_matches_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        found = gold.asset_class_index(spark, folder).withColumn("level", F.round("level", 5))
        assert_matches_sql(found, folder, f"SELECT * REPLACE (round(level, 5) AS level) FROM ({gold.ASSET_CLASS_INDEX_SQL})")


def test_indicator_links_need_adjacent_months_and_change(spark):
    month = lambda n: dt.date(2023 + n // 12, n % 12 + 1, 10)
    closes = [100.0 * 1.1 ** (n * n % 7) for n in range(16)]
    loaded = [("A", month(n), c, c, c, c, 1, AT) for n, c in enumerate(closes)]
    # The class has no return, and so no level, in its first month.
    gains = {n: closes[n] / closes[n - 1] - 1 for n in range(2, 16)}
    follows, total = [], 0.0
    for n in range(1, 16):
        total += gains.get(n, 0.0)
        follows.append(("FOLLOWS", month(n), total, AT))
    opposed = [("OPPOSED", day, 5 - 2 * value, at) for _, day, value, at in follows]
    gap = [("GAP", day, None if day == month(8) else value, at) for _, day, value, at in follows]
    gap.append(("ONCE", month(4), 1.0, AT))
    steady = [("STEADY", month(n), 3.0, AT) for n in range(1, 16)]
    macro = spark.createDataFrame(follows + opposed + gap + steady, SCHEMAS["raw_macro"])
    catalog = spark.createDataFrame([], SCHEMAS["asset_catalog"])
    table = spark.createDataFrame(loaded, SCHEMAS["raw_prices"])
    found = {r.series_id: (r.months, r.correlation) for r in risk.indicator_links(table, macro, catalog, 13).collect()}
    assert found == {
        "FOLLOWS": (14, pytest.approx(1)), "OPPOSED": (14, pytest.approx(-1)), "GAP": (12, None), "STEADY": (14, None)
    }


def test_settling_gathers_no_whole_bars_in_memory(spark):
    """Bars go to their key's order by a sort, which spills; an aggregate of whole bars would hold them all."""
    plan = settling.price_settling(spark.createDataFrame([], SCHEMAS["price_bars"]))._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate [" in line and "figures" in line]
