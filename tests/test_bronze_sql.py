"""Bronze loads, upserts and revision audits agree with their SQL statements."""

import pytest

from compare import assert_matches_sql
from tickerlake.plans import bronze

CASES = [
    (bronze.upsert_prices, bronze.UPSERTED_PRICES_SQL),
    (bronze.upsert_macro, bronze.UPSERTED_MACRO_SQL),
    (bronze.daily_price_load, bronze.UPSERTED_PRICES_SQL),
    (bronze.weekly_macro_load, bronze.UPSERTED_MACRO_SQL),
    (bronze.price_revisions, bronze.PRICE_REVISIONS_SQL),
    (bronze.macro_revisions, bronze.MACRO_REVISIONS_SQL),
    (bronze.raw_table_bootstrap, bronze.RAW_TABLE_BOOTSTRAP_SQL),
    (bronze.load_summary, bronze.LOAD_SUMMARY_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_small_tables(spark, small_dir, job, sql):
    assert_matches_sql(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)
