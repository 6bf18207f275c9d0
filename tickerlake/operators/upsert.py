"""Keyed upsert: replace or insert rows of a table by key, keep the rest.

The upsert is a plan, not a mutation: ``target`` minus the batch's keys
(``left_anti``), plus the batch's winning rows.  Writing the result as a new
table version (see ``sources.versions``) makes the load atomic.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tickerlake.operators.latest import latest_per_key


class DuplicateKeyError(ValueError):
    """A batch without an ordering holds one key more than once."""


def duplicate_keys(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that occur more than once in ``batch``, with their counts."""
    return batch.groupBy(*keys).count().where(F.col("count") > 1)


def assert_unique_keys(batch: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``DuplicateKeyError`` if a key occurs twice (one small action)."""
    dup = duplicate_keys(batch, keys).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"key {tuple(dup[0][k] for k in keys)} occurs {dup[0]['count']} times in one batch")


def last_per_key(batch: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """The last row of every key when the batch is ordered by ``order_by``
    ascending (later rows win); nulls in the ordering sort first."""
    return latest_per_key(batch, keys, [F.col(c).desc_nulls_last() for c in order_by])


def with_keys(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``batch``, failing the running job on a row without all its keys."""
    missing = F.greatest(*(F.col(key).isNull() for key in keys)) if len(keys) > 1 else F.col(keys[0]).isNull()
    message = F.lit(f"batch row without {' or '.join(keys)}")
    return batch.where(F.when(missing, F.raise_error(message)).otherwise(F.lit(True)))


def load_time_column(load_time: dt.datetime | Column | None) -> Column:
    """One load time for every upserted row of a run."""
    if load_time is None:
        return F.current_timestamp()
    if isinstance(load_time, Column):
        return load_time
    return F.lit(load_time).cast("timestamp")


# Most loads touch few (key, year) slices of a large table.  Slices are
# broadcast to tag untouched rows only while their number stays under this
# bound (checked with a count); beyond it the plain shuffle join runs.
TOUCHED_SLICE_LIMIT = 200_000


def _year_slices(df: DataFrame, slice_key: str, date_col: str) -> DataFrame:
    return df.select(F.col(slice_key), F.year(date_col).alias("__year"))


@dataclass
class TouchedSlices:
    """The (key, year) slices a batch touches, counted once: ``table`` is
    small and persisted (it becomes the broadcast side), ``slices`` is its
    size, ``rows`` the number of batch rows and ``years`` their years."""

    slice_key: str
    date_col: str
    table: DataFrame
    slices: int
    rows: int
    years: list[int]


def touched_slices(batch: DataFrame, slice_key: str, date_col: str) -> TouchedSlices:
    """Count a batch's rows and slices in one aggregate over the batch."""
    table = _year_slices(batch, slice_key, date_col).groupBy(slice_key, "__year").agg(F.count(F.lit(1)).alias("__rows"))
    table = table.persist(StorageLevel.MEMORY_AND_DISK)
    slices, rows, years = table.agg(F.count(F.lit(1)), F.sum("__rows"), F.collect_set("__year")).first()
    return TouchedSlices(slice_key, date_col, table.select(slice_key, "__year"), slices, rows or 0, sorted(years))


def _remove_keys(target: DataFrame, winner_keys: DataFrame, keys: Sequence[str], slices) -> DataFrame:
    """``target`` without the rows whose key is in ``winner_keys``."""
    if slices is None:
        return target.join(winner_keys, list(keys), "left_anti")
    slice_key, date_col, touched, limit = slices
    n = touched.slices if isinstance(touched, TouchedSlices) else touched.count()
    if isinstance(touched, TouchedSlices):
        touched = touched.table
    if n > limit:
        return target.join(winner_keys, list(keys), "left_anti")
    marks = F.broadcast(touched.withColumn("__touched", F.lit(True)))
    tagged = target.withColumn("__year", F.year(date_col)).join(marks, [slice_key, "__year"], "left")
    untouched = tagged.where(F.col("__touched").isNull()).drop("__year", "__touched")
    candidates = tagged.where(F.col("__touched").isNotNull()).drop("__year", "__touched")
    return untouched.unionByName(candidates.join(winner_keys, list(keys), "left_anti"))


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    *,
    order_by: Sequence[str] | None = None,
    load_time: dt.datetime | Column | None = None,
    time_col: str = "ingested_at",
    slice_by: tuple[str, str] | TouchedSlices | None = None,
    slice_limit: int = TOUCHED_SLICE_LIMIT,
    counted: Observation | None = None,
) -> DataFrame:
    """``target`` after upserting ``batch`` on ``keys``.

    Every non-key column of a batch row replaces the target's value, nulls
    included (a new missing value overwrites an old number; never
    ``coalesce(new, old)``).  Upserted rows get ``load_time`` in ``time_col``;
    untouched target rows keep theirs.  With ``order_by`` the last batch row of
    each key wins; without it a repeated key raises ``DuplicateKeyError``.

    Cost: one shuffle of target and batch keys on ``keys`` for the anti join
    (or a broadcast of the batch keys when AQE sees they are small), plus one
    for the per-key winner when ``order_by`` is given.

    ``slice_by=(key, date)`` narrows the shuffle to the part of the target a
    batch can touch: the batch's distinct (key, year of date) slices are
    counted and, if at most ``slice_limit``, broadcast to tag the target; rows
    of untouched slices pass through without any shuffle and only the rest
    meet the anti join.  A daily load touching this year's slices then
    shuffles a small share of a long history.

    ``counted`` receives the number of upserted rows as ``loaded`` when the
    result is written.  A batch row with a null key fails the job: it would
    match nothing and be added again by every load.
    """
    columns = [c for c in target.columns if c != time_col]
    batch = with_keys(batch, keys)
    if order_by:
        winners = last_per_key(batch, keys, order_by)
    else:
        assert_unique_keys(batch, keys)
        winners = batch
    winners = winners.select(*columns).withColumn(time_col, load_time_column(load_time))
    slices = None
    if isinstance(slice_by, TouchedSlices):
        slices = (slice_by.slice_key, slice_by.date_col, slice_by, slice_limit)
    elif slice_by is not None:
        slice_key, date_col = slice_by
        slices = (slice_key, date_col, _year_slices(batch, slice_key, date_col).distinct(), slice_limit)
    kept = _remove_keys(target, winners.select(*keys), keys, slices)
    incoming = winners.select(*target.columns)
    if counted is not None:
        incoming = incoming.observe(counted, F.count(F.lit(1)).alias("loaded"))
    return kept.select(*target.columns).unionByName(incoming)


# Columns that remember which delivery set a row, so a merge can tell a newer
# delivery from a late-arriving older one.  Null for rows not set by a
# delivery (any delivery replaces those).
DELIVERED_AT = "_delivered_at"
DELIVERY_ID = "_delivery_id"
DELIVERY_COLUMNS = (DELIVERED_AT, DELIVERY_ID)


def with_delivery_columns(table: DataFrame) -> DataFrame:
    """Add empty delivery columns to a table that has none."""
    for name, kind in ((DELIVERED_AT, "timestamp"), (DELIVERY_ID, "long")):
        if name not in table.columns:
            table = table.withColumn(name, F.lit(None).cast(kind))
    return table


def without_delivery_columns(table: DataFrame) -> DataFrame:
    return table.drop(*DELIVERY_COLUMNS)


def merge_newer(
    current: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    *,
    load_time: dt.datetime | Column | None = None,
    time_col: str = "ingested_at",
    slice_by: tuple[str, str] | None = None,
    slice_limit: int = TOUCHED_SLICE_LIMIT,
) -> DataFrame:
    """Merge a batch of deliveries into ``current``, keeping per key the
    newest delivery (greatest fetched_at, then fetch_id) seen so far.

    ``current`` carries the delivery columns; ``batch`` carries ``fetched_at``
    and ``fetch_id`` and may repeat keys.  Because a row only changes for a
    strictly newer delivery, the result does not depend on how deliveries are
    split into batches or in which order batches arrive, and re-applying a
    batch changes nothing (not even ``time_col``).  One full outer join on
    ``keys`` per merge; with ``slice_by`` (as in ``upsert``) only the target
    rows of the (key, year) slices the batch touches take part in it.
    """
    current = with_delivery_columns(current)
    if slice_by is not None:
        slice_key, date_col = slice_by
        touched = _year_slices(batch, slice_key, date_col).distinct()
        if touched.count() <= slice_limit:
            marks = F.broadcast(touched.withColumn("__touched", F.lit(True)))
            tagged = current.withColumn("__year", F.year(date_col)).join(marks, [slice_key, "__year"], "left")
            untouched = tagged.where(F.col("__touched").isNull()).drop("__year", "__touched")
            candidates = tagged.where(F.col("__touched").isNotNull()).drop("__year", "__touched")
            merged = merge_newer(candidates, batch, keys, load_time=load_time, time_col=time_col)
            return untouched.select(*merged.columns).unionByName(merged)
    values = [c for c in current.columns if c not in keys and c != time_col and c not in DELIVERY_COLUMNS]
    winners = last_per_key(with_keys(batch, keys), keys, ["fetched_at", "fetch_id"]).select(
        *keys, *values, "fetched_at", "fetch_id", F.lit(True).alias("__incoming")
    )
    joined = current.alias("c").join(winners.alias("w"), list(keys), "full_outer")
    c_at, c_id = F.col(f"c.{DELIVERED_AT}"), F.col(f"c.{DELIVERY_ID}")
    w_at, w_id = F.col("w.fetched_at"), F.col("w.fetch_id")
    newer = F.col("w.__incoming").isNotNull() & (
        F.col(f"c.{time_col}").isNull()
        | c_at.isNull()
        | F.coalesce(w_at > c_at, F.lit(False))
        | F.coalesce((w_at == c_at) & (w_id > c_id), F.lit(False))
    )
    stamp = load_time_column(load_time)
    return joined.select(
        *keys,
        *[F.when(newer, F.col(f"w.{v}")).otherwise(F.col(f"c.{v}")).alias(v) for v in values],
        F.when(newer, stamp).otherwise(F.col(f"c.{time_col}")).alias(time_col),
        F.when(newer, w_at).otherwise(c_at).alias(DELIVERED_AT),
        F.when(newer, w_id).otherwise(c_id).alias(DELIVERY_ID),
    )
