"""The newest complete bar of every ticker, maintained from a bar stream.

A streaming aggregation keyed by ticker keeps, in Spark's state store, the
greatest (fecha, fetched_at, fetch_id) of the ticker's complete bars with
that bar's close and volume.  ``max`` is commutative, so micro-batch
boundaries and file arrival order do not matter: a late back-filled bar for
an older date changes nothing and a newer delivery of the newest date wins.
Partial aggregation runs before the shuffle, so a hot ticker sends one row
per map task.  State holds one row per ticker.

A micro-batch passes on only the tickers it has bars of.  These changes are
written as they come and folded into a full table now and then.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerlake.operators import bars
from tickerlake.plans.bronze import PRICE_BATCH_SQL
from tickerlake.session import new_work_dir
from tickerlake.sources.tables import PRICE_BARS, stream_path
from tickerlake.sources.versions import VersionedTable
from tickerlake.streaming.loads import landing_stream


# The same result over the whole bar table, in DuckDB SQL.
LATEST_CLOSE_SQL = f"""
SELECT ticker, fecha, close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY fecha DESC, fetched_at DESC, fetch_id DESC) AS rn
  FROM ({PRICE_BATCH_SQL})) WHERE rn = 1
"""


NEWEST = ["fecha", "fetched_at", "fetch_id", "close", "volume"]
COLUMNS = ["ticker", "fecha", "close", "volume"]


def newest_bars(rows: DataFrame) -> DataFrame:
    """The row of each ticker with the newest date, then delivery."""
    return rows.groupBy("ticker").agg(F.max(F.struct(*NEWEST)).alias("newest")).select("ticker", "newest.*")


def latest_close(bar_stream: DataFrame) -> DataFrame:
    """(ticker, fecha, close, volume) of each ticker's newest complete bar;
    works on a batch or a streaming DataFrame of landed bars."""
    return newest_bars(bars.normalize_bars(bar_stream)).select(*COLUMNS)


class LatestCloses:
    """The current table as its last full copy and the changes since.

    A change written twice, as after a failure, makes no difference: the newest
    row of a ticker counts.  Every ``fold_after`` changes a new full copy is written.
    """

    def __init__(self, spark: SparkSession, root: str, fold_after: int = 100):
        self.changes = VersionedTable(spark, f"{root}/changes")
        self.full = VersionedTable(spark, f"{root}/full")
        self.fold_after = fold_after

    def _rows(self) -> tuple[DataFrame, list[int]]:
        """All rows that can be current, and the changes that no full copy has."""
        folded = self.full.latest_version() or 0
        since = [version for version in self.changes.versions() if version > folded]
        parts = [self.changes.read(version) for version in since] + ([self.full.read(folded)] if folded else [])
        if not parts:
            raise FileNotFoundError(f"no change written to {self.changes.root}")
        return reduce(DataFrame.unionByName, parts), since

    def add(self, changed: DataFrame) -> None:
        self.changes.publish(changed)
        rows, since = self._rows()
        if len(since) >= self.fold_after:
            # A full copy has the number of the last change in it.
            self.full.publish(newest_bars(rows), version=since[-1])

    def read(self) -> DataFrame:
        return newest_bars(self._rows()[0]).select(*COLUMNS)


def start_latest_close_stream(
    spark: SparkSession,
    source_dir: str,
    store: LatestCloses,
    checkpoint: str,
    *,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Add the tickers that each micro-batch has bars of to ``store``."""
    stream = landing_stream(spark, source_dir, PRICE_BARS, glob, max_files_per_trigger)

    def publish(batch_df: DataFrame, batch_id: int) -> None:
        store.add(batch_df)

    w = (
        newest_bars(bars.normalize_bars(stream))
        .writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .queryName(f"latest-close-{uuid.uuid4().hex[:8]}")
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def latest_close_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the stream over ``price_bars`` of ``base_dir`` to completion and
    return the current table."""
    work = new_work_dir(spark, "latest-close-stream")
    store = LatestCloses(spark, f"{work}/latest_close")
    start_latest_close_stream(
        spark, stream_path(base_dir, "price_bars"), store, f"{work}/checkpoint"
    ).awaitTermination()
    return store.read()
