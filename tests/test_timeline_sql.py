"""Vintages, the monthly overview, the refresh preview and the backfill agree with their SQL statements."""

import pytest

from compare import assert_matches_sql
from tickerlake.plans import backfill, timeline

CASES = [
    (timeline.macro_vintages, timeline.MACRO_VINTAGES_SQL),
    (timeline.overview_history, timeline.OVERVIEW_HISTORY_SQL),
    (timeline.refresh_impact, timeline.REFRESH_IMPACT_SQL),
    (backfill.requested_backfill, backfill.REQUESTED_BACKFILL_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_small_tables(spark, small_dir, job, sql):
    assert_matches_sql(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)
