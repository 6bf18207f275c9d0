"""Quality assertions agree with their SQL statements."""

import pytest

from compare import assert_matches_sql
from tickerlake.plans import quality

CASES = [
    (quality.check_not_null, quality.CHECK_NOT_NULL_SQL),
    (quality.check_unique, quality.CHECK_UNIQUE_SQL),
    (quality.check_relationships, quality.CHECK_RELATIONSHIPS_SQL),
    (quality.check_accepted_values, quality.CHECK_ACCEPTED_VALUES_SQL),
    (quality.check_unique_combination, quality.CHECK_UNIQUE_COMBINATION_SQL),
    (quality.quality_report, quality.QUALITY_REPORT_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_small_tables(spark, small_dir, job, sql):
    assert_matches_sql(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


def test_report_has_31_assertions(spark, small_dir):
    assert quality.quality_report(spark, small_dir).count() == 31
