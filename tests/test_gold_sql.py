"""Silver and Gold models agree with their SQL statements on real tables."""

import pytest

from compare import assert_matches_sql
from tickerlake.plans import gold

CASES = [
    (gold.stg_prices, gold.STG_PRICES_SQL),
    (gold.stg_macro, gold.STG_MACRO_SQL),
    (gold.stg_fx_rates, gold.STG_FX_RATES_SQL),
    (gold.fct_daily_prices, gold.FCT_DAILY_PRICES_SQL),
    (gold.fct_macro_indicators, gold.FCT_MACRO_INDICATORS_SQL),
    (gold.dim_asset, gold.DIM_ASSET_SQL),
    (gold.dim_indicator, gold.DIM_INDICATOR_SQL),
    (gold.labelled_prices, gold.LABELLED_PRICES_SQL),
    (gold.labelled_macro, gold.LABELLED_MACRO_SQL),
    (gold.latest_price_rows, gold.LATEST_PRICE_ROWS_SQL),
    (gold.latest_macro_rows, gold.LATEST_MACRO_ROWS_SQL),
    (gold.latest_fx_rows, gold.LATEST_FX_ROWS_SQL),
    (gold.fx_label, gold.FX_LABEL_SQL),
    (gold.market_overview, gold.MARKET_OVERVIEW_SQL),
    (gold.surrogate_key, gold.SURROGATE_KEY_SQL),
    (gold.observed_keys, gold.OBSERVED_KEYS_SQL),
    (gold.uncatalogued_keys, gold.UNCATALOGUED_KEYS_SQL),
    (gold.market_panel, gold.MARKET_PANEL_SQL),
    (gold.period_bars, gold.PERIOD_BARS_SQL),
    (gold.asset_risk_report, gold.ASSET_RISK_REPORT_SQL),
    (gold.indicator_links, gold.INDICATOR_LINKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_small_tables(spark, small_dir, job, sql):
    assert_matches_sql(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)
