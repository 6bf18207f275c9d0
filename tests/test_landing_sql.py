"""Landing jobs (bars and macro payloads) agree with their SQL statements."""

import pytest

from compare import assert_matches_sql
from tickerlake.plans import landing

CASES = [
    (landing.price_history_scan, landing.PRICE_HISTORY_SCAN_SQL),
    (landing.drop_incomplete_bars, landing.DROP_INCOMPLETE_BARS_SQL),
    (landing.normalize_bars, landing.NORMALIZE_BARS_SQL),
    (landing.validate_prices, landing.VALIDATE_PRICES_SQL),
    (landing.skipped_bars, landing.SKIPPED_BARS_SQL),
    (landing.bar_batch_dedupe, landing.BAR_BATCH_DEDUPE_SQL),
    (landing.macro_payload_parse, landing.MACRO_PAYLOAD_PARSE_SQL),
    (landing.parse_missing_values, landing.PARSE_MISSING_VALUES_SQL),
    (landing.macro_parse_errors, landing.MACRO_PARSE_ERRORS_SQL),
    (landing.quarantine_report, landing.QUARANTINE_REPORT_SQL),
    (landing.refetch_plan, landing.REFETCH_PLAN_SQL),
    (landing.price_settling, landing.PRICE_SETTLING_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_small_tables(spark, small_dir, job, sql):
    assert_matches_sql(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)
