"""The gated build, the full refresh and pinned snapshot reads."""

from compare import assert_matches_sql, duck_connection
from tickerlake.operators.quality import declared_checks
from tickerlake.plans import build, quality
from tickerlake.plans.gold import market_overview
from tickerlake.session import new_work_dir
from tickerlake.sources.tables import Tables
from tickerlake.sources.versions import GoldStore


def test_full_refresh_matches_sql(spark, small_dir):
    assert_matches_sql(build.full_refresh(spark, small_dir), small_dir, build.FULL_REFRESH_SQL)


def test_full_refresh_odd_rows(spark, odd_dir):
    assert_matches_sql(build.full_refresh(spark, odd_dir), odd_dir, build.FULL_REFRESH_SQL)


def test_build_report_follows_the_checks(spark, small_dir):
    """Expected statuses from the rules: a model is skipped when a model
    upstream failed a check or was skipped; a check reading a skipped model
    does not run; failed_checks counts the model's own failed checks."""
    report = {r.model: r for r in build.build_from_tables(spark, small_dir).collect()}
    assert list(report) == quality.MODEL_ORDER
    results = {(r.model, r.check_name, r.column_name): r.passed for r in quality.quality_report(spark, small_dir).collect()}
    declared = declared_checks()
    con = duck_connection(small_dir)
    failed, skipped = set(), set()
    for model in quality.MODEL_ORDER:
        row = report[model]
        if build.upstream(model) & (failed | skipped):
            skipped.add(model)
            assert (row.status, row.row_count, row.failed_checks) == ("skipped", None, None)
            continue
        own = [c for c in declared if c.model == model and not set(c.needs) & skipped]
        n_failed = sum(1 for c in own if not results[(c.model, c.kind, c.column_name)])
        if n_failed:
            failed.add(model)
        expected = con.execute(f"SELECT count(*) FROM ({quality.MODEL_SQL[model]})").fetchone()[0]
        assert (row.status, row.row_count, row.failed_checks) == ("built", expected, n_failed)
    assert "market_overview" in skipped  # duplicated catalog keys and extra houses fail upstream


def test_build_publishes_all_when_checks_pass(spark, small_dir):
    t = Tables(spark, small_dir)
    accepted = [c for c in declared_checks() if c.kind not in ("unique", "accepted_values")]
    store = GoldStore(spark, f"{new_work_dir(spark, 'test-build')}/gold")
    sources = {
        "raw_prices": t.raw_prices, "raw_macro": t.raw_macro, "exchange_rates": t.exchange_rates,
        "asset_catalog": t.asset_catalog, "indicator_catalog": t.indicator_catalog,
    }
    result = build.medallion_build(sources, store, accepted)
    statuses = {r.model: r.status for r in result.report.collect()}
    assert set(statuses.values()) == {"built"}
    snap = store.resolve()
    assert set(snap.tables()) >= {"dim_asset", "dim_indicator", "fct_daily_prices", "fct_macro_indicators", "market_overview"}
    assert snap.read("market_overview").count() == market_overview(spark, small_dir).count()


def test_snapshot_reader_keeps_its_version(spark, small_dir):
    store = GoldStore(spark, f"{new_work_dir(spark, 'test-snapshot')}/gold")
    overview = market_overview(spark, small_dir)
    first = build.publish_overview(store, overview)
    pinned = store.resolve()
    before = pinned.read("market_overview").count()
    build.publish_overview(store, overview.limit(1))
    assert pinned.version == first
    assert pinned.read("market_overview").count() == before
    assert store.resolve().read("market_overview").count() == 1
    doc = build.snapshot_document(store, first).collect()[0]
    assert doc.gold_version == first
    assert len(doc.prices) + len(doc.macro) + 3 >= before - 6


def test_incomplete_version_is_invisible(spark, small_dir):
    store = GoldStore(spark, f"{new_work_dir(spark, 'test-invisible')}/gold")
    overview = market_overview(spark, small_dir)
    build.publish_overview(store, overview)
    version = store.begin()
    store.write(version, "market_overview", overview.limit(1))
    assert store.resolve().version == version - 1
