"""Withdrawn deliveries leave Bronze as if they had never been loaded; changes of a stream fold into one table."""

import datetime as dt

import pytest

from compare import assert_matches_sql, spark_rows
from tickerlake.plans import bronze, withdrawal
from tickerlake.session import new_work_dir
from tickerlake.sources.tables import RAW_PRICES, SCHEMAS
from tickerlake.sources.versions import VersionedTable
from tickerlake.streaming.latest_close import LatestCloses, newest_bars


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_withdrawal_matches_sql(spark, request, folder):
    base_dir = request.getfixturevalue(folder)
    assert_matches_sql(withdrawal.delivery_withdrawal(spark, base_dir), base_dir, withdrawal.DELIVERY_WITHDRAWAL_SQL)


def test_bronze_falls_back_to_earlier_bars_and_rows(spark):
    """Made-up deliveries on three days; those of the second day were faulty."""
    day = lambda number: dt.datetime(2026, 5, number, 12, tzinfo=dt.timezone.utc)
    bar = lambda fetch, ticker, date, close: (fetch, ticker, f"{date} 00:00:00+00:00", 1.0, 1.0, 1.0, close, 5.5, day(fetch))
    landed = spark.createDataFrame(
        [
            bar(1, "A", "2024-01-02", 1.0), bar(2, "A", "2024-01-02", 9.0),  # replaced by the first day's
            bar(1, "B", "2024-01-02", 2.0), bar(2, "B", "2024-01-02", 2.0),  # unchanged
            bar(2, "C", "2023-01-02", 9.0),  # removed, and its year with it
            bar(2, "D", "2024-01-02", 9.0),  # replaced by the row in Bronze
            bar(2, "E", "2024-01-02", 9.0), bar(3, "E", "2024-01-02", 4.0),  # already replaced: no row
            bar(2, "F", "2024-01-02", 9.0),  # its row in Bronze is too new to trust
        ],
        SCHEMAS["price_bars"],
    )
    row = lambda ticker, loaded: (ticker, dt.date(2024, 1, 2), 3.0, 3.0, 3.0, 3.0, 3, loaded)
    seed = spark.createDataFrame([row("D", day(1)), row("F", day(3)), row("Z", day(1))], RAW_PRICES)
    store = VersionedTable(spark, f"{new_work_dir(spark, 'withdrawal-test')}/raw_prices", RAW_PRICES, "fecha")
    bronze.load_prices(landed, store, seed=seed, load_time=day(3))
    found = withdrawal.withdraw(landed, store, seed, day(2), day(3), day(4))
    assert {r.ticker: (r.action, r.close, r.volume) for r in found.collect()} == {
        "A": ("replaced", 1.0, 5), "B": ("unchanged", 2.0, 5), "C": ("removed", None, None),
        "D": ("replaced", 3.0, 3), "F": ("removed", None, None),
    }
    assert {r.ticker: r.close for r in store.read().collect()} == {"A": 1.0, "B": 2.0, "D": 3.0, "E": 4.0, "Z": 3.0}
    assert {r.ticker: r.close for r in store.read(1).collect()} == {"A": 9.0, "B": 2.0, "C": 9.0, "D": 9.0, "E": 4.0, "F": 9.0, "Z": 3.0}
    later = landed.where(~withdrawal.fetched_within(day(2), day(3)))
    bronze.load_prices(later, store, load_time=day(5))
    assert {r.ticker: r.close for r in store.read().collect()} == {"A": 1.0, "B": 2.0, "D": 3.0, "E": 4.0, "Z": 3.0}


def test_changes_fold_into_one_table(spark):
    """Late, repeated and newer changes; the table is the same at every folding."""
    row = lambda ticker, date, fetch, close: (ticker, dt.date(2025, 1, date), dt.datetime(2025, 2, fetch), fetch, close, 1)
    batches = [
        [row("A", 2, 1, 1.0), row("B", 2, 1, 5.0)], [row("A", 3, 2, 2.0)], [row("A", 3, 2, 2.0)],
        [row("A", 1, 9, 7.0)], [row("B", 2, 3, 6.0)],
    ]
    schema = "ticker string, fecha date, fetched_at timestamp, fetch_id long, close double, volume long"
    for fold_after in (1, 2, 99):
        store = LatestCloses(spark, new_work_dir(spark, "closes-test"), fold_after)
        for batch in batches:
            store.add(newest_bars(spark.createDataFrame(batch, schema)))
        assert spark_rows(store.read()) == [("A", dt.date(2025, 1, 3), 2.0, 1), ("B", dt.date(2025, 1, 2), 6.0, 1)]
        assert (store.full.latest_version() or 0) == {1: 5, 2: 4, 99: 0}[fold_after]
        assert store.changes.read(2).count() == 1
