"""Top-1 per key: the newest row of every group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, for every combination of ``keys``, the first row under ``order``.

    ``order`` lists sort expressions, newest first (e.g. ``F.desc("fecha")``);
    ties beyond them are broken arbitrarily, so callers add tie-breakers where
    the choice matters.  Planned as ``row_number() = 1``, which Spark turns
    into a partial ``WindowGroupLimit`` before the shuffle: every map task
    forwards at most one row per key, so a hot key (one ticker holding a large
    share of rows) does not pile its rows onto one reducer.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(window)).where(F.col(_RANK) == 1).drop(_RANK)


def newest_per_key(df: DataFrame, keys: Sequence[str], order: str, values: Sequence[str]) -> DataFrame:
    """For every key, ``values`` of its row with the greatest ``order``.

    Requires ``order`` to be unique within a key (as ``fecha`` is within a
    ticker or series of a Bronze table); then it equals ``latest_per_key``
    ordered by ``order`` descending, but plans as a hash aggregate with
    partial aggregation (``max_by``) instead of two sorts around the shuffle.
    """
    return df.groupBy(*keys).agg(
        F.max(order).alias(order), *[F.max_by(v, order).alias(v) for v in values]
    ).select(*keys, order, *values)
