"""Bronze kept converged with landing files read as a stream.

Landed bar and payload files are read with ``readStream`` and a declared
schema; every micro-batch is merged into the current Bronze version with
``merge_newer`` and published as a new version (``foreachBatch``), which
writes only the years that the micro-batch touches.  The
merge keeps, per key, the newest delivery seen so far, so the final table
does not depend on how files fall into micro-batches or in which order they
arrive, old dates are always accepted (no watermark: revisions may be years
late), and a micro-batch replayed after a failure changes nothing.  The
stream's checkpoint records which files were consumed.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.storagelevel import StorageLevel

from tickerlake.operators import macro
from tickerlake.operators.upsert import merge_newer, with_delivery_columns, without_delivery_columns
from tickerlake.plans.bronze import MACRO_KEYS, PRICE_KEYS, price_batch
from tickerlake.session import new_work_dir
from tickerlake.sources.tables import MACRO_PAYLOADS, PRICE_BARS, Tables, stream_path
from tickerlake.sources.versions import VersionedTable, _fs, path_exists

log = logging.getLogger(__name__)

# How a micro-batch stamps the rows it changes: the wall clock when it runs,
# or the newest landing time among its rows (repeatable across reruns).
PROCESSING_TIME = "processing"
LANDING_TIME = "landing"


def landing_stream(
    spark: SparkSession,
    source_dir: str,
    schema,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files arriving in ``source_dir`` (optionally only names
    matching ``glob``) as a streaming DataFrame with a declared schema.

    ``source_dir`` may be a path pattern; one that matches nothing is an
    error, not an empty stream."""
    fs, jpath, _ = _fs(spark, source_dir)
    if not fs.globStatus(jpath):
        raise FileNotFoundError(f"no landing files at {source_dir}")
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def bronze_view(store: VersionedTable) -> DataFrame:
    """The newest Bronze version without the delivery bookkeeping."""
    return without_delivery_columns(store.read())


def _current(store: VersionedTable, seed: DataFrame | None, years: list[int] | None) -> DataFrame:
    if store.exists():
        return store.read(years=years)
    if seed is None:
        return with_delivery_columns(store.read_or_empty())
    return with_delivery_columns(seed)


def _batch_stamp(batch: DataFrame, clock: str):
    if clock == LANDING_TIME:
        return batch.agg(F.max("fetched_at")).first()[0]
    return dt.datetime.now()


def _merging_writer(
    store: VersionedTable,
    keys: list[str],
    to_batch: Callable[[DataFrame], DataFrame],
    seed: DataFrame | None,
    clock: str,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    side_output: Callable[[DataFrame, int], None] | None = None,
    on_publish: Callable[[int, DataFrame], None] | None = None,
):
    """foreachBatch function: ``prepare`` the micro-batch once (persisted,
    recomputed from its files if an executor is lost), write the side output
    from it, merge its deliveries into Bronze and publish a new version.
    ``on_publish(batch_id, deliveries)`` runs after each publication."""

    def apply(batch_df: DataFrame, batch_id: int) -> None:
        prepared = prepare(batch_df) if prepare is not None else batch_df
        prepared.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if side_output is not None:
                side_output(prepared, batch_id)
            deliveries = to_batch(prepared)
            if deliveries.isEmpty():
                log.info("micro-batch %d of %s carries nothing to load", batch_id, store.root)
                return
            years = None
            if store.date_col and store.exists():
                years = [year for (year,) in deliveries.select(F.year("fecha")).distinct().collect()]
            merged = merge_newer(
                _current(store, seed, years), deliveries, keys,
                load_time=_batch_stamp(prepared, clock), slice_by=(keys[0], "fecha"),
            )
            version = store.publish(merged, sort_by=keys, years=years)
            log.info("micro-batch %d published %s version %d", batch_id, store.root, version)
            if on_publish is not None:
                on_publish(batch_id, deliveries)
        finally:
            prepared.unpersist()

    return apply


def _start(stream: DataFrame, writer, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    w = stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint).queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def start_price_stream(
    spark: SparkSession,
    source_dir: str,
    store: VersionedTable,
    checkpoint: str,
    *,
    seed: DataFrame | None = None,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    clock: str = PROCESSING_TIME,
    available_now: bool = True,
    on_publish: Callable[[int, DataFrame], None] | None = None,
) -> StreamingQuery:
    """Stream landed bars into Bronze prices.  ``available_now`` consumes
    every file present and stops; otherwise the stream keeps polling."""
    stream = landing_stream(spark, source_dir, PRICE_BARS, glob, max_files_per_trigger)
    writer = _merging_writer(store, PRICE_KEYS, lambda b: price_batch(b, strict=True), seed, clock, on_publish=on_publish)
    return _start(stream, writer, checkpoint, available_now, f"price-stream-{uuid.uuid4().hex[:8]}")


def quarantine_writer(root: str) -> Callable[[DataFrame, int], None]:
    """Write each micro-batch's unloadable payloads and values (with their
    reason; input is ``classified_observations``) under ``root``, once per
    micro-batch: a replayed batch whose quarantine is already complete writes
    nothing."""

    def write(classified: DataFrame, batch_id: int) -> None:
        spark = classified.sparkSession
        first = f"{root}/batch-{batch_id:012d}"
        if path_exists(spark, f"{first}/_SUCCESS"):
            return
        # A folder left by a failed attempt is never reused or removed; a
        # retry writes beside it and readers take complete folders only.
        target = first if not path_exists(spark, first) else f"{first}-retry-{uuid.uuid4().hex}"
        macro.errors_from_classified(classified).write.mode("errorifexists").parquet(target)

    return write


def start_macro_stream(
    spark: SparkSession,
    source_dir: str,
    store: VersionedTable,
    checkpoint: str,
    *,
    seed: DataFrame | None = None,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    clock: str = PROCESSING_TIME,
    quarantine_root: str | None = None,
    available_now: bool = True,
    on_publish: Callable[[int, DataFrame], None] | None = None,
) -> StreamingQuery:
    """Stream landed payloads into Bronze macro (quarantine mode: junk is
    left out and, with ``quarantine_root``, written aside with a reason)."""
    stream = landing_stream(spark, source_dir, MACRO_PAYLOADS, glob, max_files_per_trigger)
    side = quarantine_writer(quarantine_root) if quarantine_root else None
    writer = _merging_writer(
        store, MACRO_KEYS, macro.batch_from_classified, seed, clock,
        prepare=macro.classified_observations, side_output=side, on_publish=on_publish,
    )
    return _start(stream, writer, checkpoint, available_now, f"macro-stream-{uuid.uuid4().hex[:8]}")


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined rows of every micro-batch (complete folders only, one per
    micro-batch)."""
    fs, jpath, jvm = _fs(spark, root)
    chosen: dict[str, str] = {}
    if fs.exists(jpath):
        for status in sorted(fs.listStatus(jpath), key=lambda s: s.getPath().getName()):
            name = status.getPath().getName()
            if name.startswith("batch-") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                chosen.setdefault(name[:18], status.getPath().toString())
    if not chosen:
        return spark.createDataFrame([], "fetch_id bigint, series_id string, fecha date, value_text string, reason string")
    return spark.read.parquet(*chosen.values())


def price_stream_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream ``price_bars`` of ``base_dir`` into a Bronze copy seeded with
    its ``raw_prices`` and return the converged table."""
    t = Tables(spark, base_dir)
    work = new_work_dir(spark, "price-stream-load")
    store = VersionedTable(spark, f"{work}/raw_prices", date_col="fecha")
    query = start_price_stream(
        spark, stream_path(base_dir, "price_bars"), store, f"{work}/checkpoint", seed=t.raw_prices, clock=LANDING_TIME
    )
    query.awaitTermination()
    return bronze_view(store)


def macro_stream_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream ``macro_payloads`` of ``base_dir`` into a Bronze copy seeded
    with its ``raw_macro`` and return the converged table."""
    t = Tables(spark, base_dir)
    work = new_work_dir(spark, "macro-stream-load")
    store = VersionedTable(spark, f"{work}/raw_macro", date_col="fecha")
    query = start_macro_stream(
        spark, stream_path(base_dir, "macro_payloads"), store, f"{work}/checkpoint", seed=t.raw_macro,
        clock=LANDING_TIME, quarantine_root=f"{work}/quarantine",
    )
    query.awaitTermination()
    return bronze_view(store)


__all__ = [
    "LANDING_TIME",
    "PROCESSING_TIME",
    "bronze_view",
    "landing_stream",
    "macro_stream_load",
    "price_stream_load",
    "quarantine_writer",
    "read_quarantine",
    "start_macro_stream",
    "start_price_stream",
]
