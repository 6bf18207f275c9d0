"""Streams converge on the batch results whatever the file split and order."""

import shutil
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from compare import assert_matches_sql, spark_rows
from tickerlake.plans import bronze, build
from tickerlake.sources.tables import Tables
from tickerlake.sources.versions import VersionedTable
from tickerlake.streaming import latest_close, loads, overview



def split_landing(spark, df, root: Path, parts: int) -> list[Path]:
    """Write ``df`` as ``parts`` files by landing time; newest file first."""
    out = root / "split"
    df.repartitionByRange(parts, "fetched_at").write.parquet(str(out))
    files = sorted(out.glob("part-*.parquet"))
    newest = {f: spark.read.parquet(str(f)).agg(F.max("fetched_at")).first()[0] for f in files}
    return sorted(files, key=lambda f: newest[f], reverse=True)


def deliver(files, landing: Path):
    landing.mkdir(exist_ok=True)
    for f in files:
        shutil.copy(f, landing / f.name)
        time.sleep(0.05)


def without_time(df):
    return spark_rows(df.drop("ingested_at"))


REGISTERED = [
    (loads.price_stream_load, bronze.UPSERTED_PRICES_SQL),
    (loads.macro_stream_load, bronze.UPSERTED_MACRO_SQL),
    (latest_close.latest_close_stream, latest_close.LATEST_CLOSE_SQL),
    (overview.overview_stream, build.FULL_REFRESH_SQL),
]


@pytest.mark.parametrize("job,sql", REGISTERED, ids=[j.__name__ for j, _ in REGISTERED])
def test_registered_stream_matches_batch_sql(spark, small_dir, job, sql):
    assert_matches_sql(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("job,sql", REGISTERED, ids=[j.__name__ for j, _ in REGISTERED])
def test_registered_stream_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("kind", ["prices", "macro"])
def test_stream_restart_and_arrival_order(spark, small_dir, tmp_path, kind):
    t = Tables(spark, small_dir)
    landed = t.price_bars if kind == "prices" else t.macro_payloads
    files = split_landing(spark, landed, tmp_path, 5)
    landing = tmp_path / "landing"
    store = VersionedTable(spark, str(tmp_path / "bronze"))
    checkpoint = str(tmp_path / "checkpoint")

    def run():
        if kind == "prices":
            q = loads.start_price_stream(
                spark, str(landing), store, checkpoint, seed=t.raw_prices, max_files_per_trigger=1
            )
        else:
            q = loads.start_macro_stream(
                spark, str(landing), store, checkpoint, seed=t.raw_macro, max_files_per_trigger=1,
                quarantine_root=str(tmp_path / "quarantine"),
            )
        q.awaitTermination()

    deliver(files[:2], landing)  # the newest deliveries arrive first
    run()
    after_first = store.latest_version()
    deliver(files[2:], landing)
    run()  # resumes from the checkpoint: only the new files are read
    assert store.latest_version() > after_first
    run()  # nothing new: no new version
    final = loads.bronze_view(store)
    if kind == "prices":
        expected = bronze.upsert_prices(spark, small_dir)
    else:
        expected = bronze.upsert_macro(spark, small_dir)
    assert without_time(final) == without_time(expected)
    if kind == "macro":
        quarantined = loads.read_quarantine(spark, str(tmp_path / "quarantine")).count()
        from tickerlake.operators.macro import macro_parse_errors
        assert quarantined == macro_parse_errors(t.macro_payloads).count()


def test_replaying_a_batch_changes_nothing(spark, small_dir):
    from tickerlake.operators.upsert import merge_newer, without_delivery_columns

    t = Tables(spark, small_dir)
    batch = bronze.price_batch(t.price_bars)
    once = merge_newer(t.raw_prices, batch, bronze.PRICE_KEYS, load_time=F.lit("2030-01-01").cast("timestamp"))
    once = spark.createDataFrame(once.collect(), once.schema)
    twice = merge_newer(once, batch, bronze.PRICE_KEYS, load_time=F.lit("2031-01-01").cast("timestamp"))
    assert spark_rows(without_delivery_columns(twice)) == spark_rows(without_delivery_columns(once))
    sliced = merge_newer(t.raw_prices, batch, bronze.PRICE_KEYS, load_time=F.lit("2030-01-01").cast("timestamp"),
                         slice_by=("ticker", "fecha"))
    assert spark_rows(sliced) == spark_rows(once)


def test_overview_stream_in_many_batches_matches_full_refresh(spark, small_dir, tmp_path):
    t = Tables(spark, small_dir)
    prices_landing, macro_landing = tmp_path / "prices", tmp_path / "macro"
    deliver(split_landing(spark, t.price_bars, tmp_path / "p", 4), prices_landing)
    deliver(split_landing(spark, t.macro_payloads, tmp_path / "m", 3), macro_landing)
    live = overview.LiveOverview(spark, str(tmp_path / "live"), t)
    result = live.run(str(prices_landing), str(macro_landing), max_files_per_trigger=1)
    assert live.overview.latest_version() >= 7  # first full build, then one update per micro-batch
    assert_matches_sql(result, small_dir, build.FULL_REFRESH_SQL)
