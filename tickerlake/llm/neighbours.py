"""Approximate nearest neighbours by inner product with an adaptive dimension scan.

Every vector is assigned to the list of its nearest centroid, and a query is
compared with the most promising lists.  Vectors are rotated at random, so the
distance over the first dimensions predicts the whole one: after each block of
columns a hypothesis test abandons the candidates that are too far to enter
the query's current best.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.llm.texts import row_share
from tickerlake.session import new_work_dir

COLUMN_BLOCK = 16
PAIR_CELLS = 400_000
FOUND_SCHEMA = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, all components finite, not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column as a matrix of doubles."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


@dataclass
class Lists:
    """Centroids of the lists, with the mean distance of their vectors."""

    centroids: np.ndarray
    spread: np.ndarray

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        return ((self.centroids**2).sum(axis=1) / 2 - vectors @ self.centroids.T).argmin(axis=1)

    def probed(self, queries: np.ndarray, share: float) -> np.ndarray:
        """For each query, whether each list is in the ``share`` likeliest to hold large inner products."""
        # Along one direction vectors lie about spread / sqrt(dimensions) from their centroid.
        reach = 3 * self.spread / np.sqrt(queries.shape[1])
        promise = queries @ self.centroids.T + np.linalg.norm(queries, axis=1)[:, None] * reach
        count = max(1, int(np.ceil(share * len(self.centroids))))
        rank = np.argsort(np.argsort(-promise, axis=1, kind="stable"), axis=1)
        return rank < count


def fit_lists(sample: np.ndarray, size: int, rounds: int = 8) -> Lists:
    """At most ``size`` lists from sample vectors, by k-means."""
    start = np.random.default_rng(5).permutation(len(sample))[:size]
    lists = Lists(np.unique(sample[np.sort(start)], axis=0), np.zeros(1))
    for _ in range(rounds):
        own = lists.nearest(sample)
        used, at, counts = np.unique(own, return_inverse=True, return_counts=True)
        sums = np.zeros((len(used), sample.shape[1]))
        np.add.at(sums, at, sample)
        lists.centroids = sums / counts[:, None]
    own = lists.nearest(sample)
    far = np.linalg.norm(sample - lists.centroids[own], axis=1)
    counts = np.bincount(own, minlength=len(lists.centroids))
    lists.spread = np.bincount(own, far, len(lists.centroids)) / np.maximum(counts, 1)
    return lists


class Best:
    """The best candidates of each query so far, best first, ties by smaller id."""

    def __init__(self, query_ids: np.ndarray, size: int):
        self.query_ids = query_ids
        self.size = size
        self.query = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int64)
        self.scores = np.zeros(0)
        self.least = np.full(len(query_ids), -np.inf)

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        kept = (scores >= self.least[query]) & (ids != self.query_ids[query])
        query = np.concatenate([self.query, query[kept]])
        ids = np.concatenate([self.ids, ids[kept]])
        scores = np.concatenate([self.scores, scores[kept]])
        order = np.lexsort((ids, -scores, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        top = order[rank < self.size]
        self.least[query[rank == self.size - 1]] = scores[order[rank == self.size - 1]]
        self.query, self.ids, self.scores = query[rank < self.size], ids[top], scores[top]


def scan(
    queries: np.ndarray, asked: np.ndarray, vectors: np.ndarray, ids: np.ndarray, rotation: np.ndarray, z: float, best: Best
) -> None:
    """Compare the ``asked`` queries with the vectors of one list and update ``best``.

    Of a squared distance, the share in d of D rotated dimensions has mean
    d/D and variance 2 d/D (1 - d/D) / (D + 2).  A candidate goes when its
    partial distance exceeds, by ``z`` deviations, that of the farthest vector
    with its length that could still enter the query's best.
    """
    turned, size = vectors @ rotation, vectors.shape[1]
    lengths = (vectors**2).sum(axis=1)
    step = max(1, PAIR_CELLS // max(len(vectors), 1))
    for start in range(0, len(asked), step):
        chosen = asked[start : start + step]
        own = queries[chosen] @ rotation
        reach = (own**2).sum(axis=1)[:, None] + lengths - 2 * best.least[chosen][:, None]
        query, vector = np.divmod(np.arange(len(chosen) * len(vectors)), len(vectors))
        partial = np.zeros(len(query))
        radius = reach.ravel()
        for done in range(0, size, COLUMN_BLOCK):
            left, right = own[:, done : done + COLUMN_BLOCK], turned[:, done : done + COLUMN_BLOCK]
            squares = (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1)
            partial += (squares - 2 * left @ right.T)[query, vector]
            share = min(1.0, (done + COLUMN_BLOCK) / size)
            limit = share + z * np.sqrt(2 * share * (1 - share) / (size + 2)) + 1e-9
            kept = partial <= radius * limit + 1e-9
            query, vector, partial, radius = query[kept], vector[kept], partial[kept], radius[kept]
        scores = np.einsum("ij,ij->i", queries[chosen][query], vectors[vector])
        best.add(chosen[query], ids[vector], scores)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    neighbours: int = 20,
    probe_share: float = 0.85,
    sample_rows: int = 20_000,
    list_rows: int = 1_000,
    block_rows: int = 8_192,
    query_block: int = 10_000,
    z: float = 2.5,
) -> DataFrame:
    """The ``neighbours`` vectors with the largest inner product for each query.

    Both tables have vec_id and embedding; a query is not its own candidate.
    Returns query_id, rank (from 1), vec_id and score, the inner product of
    the original vectors in double precision; ties go to the smaller vec_id.

    Centroids are fitted to at most ``sample_rows`` vectors; every vector is
    indexed, in a table below the shared folder.  Queries are compared block
    by block, each small enough to ship to every task.  Rows without an id and
    vectors that are null, zero, not finite or of another than the commonest
    size take no part; repeated ids are separate candidates; empty tables give
    an empty result.  Other columns are not read.
    """
    spark = vectors.sparkSession
    valid = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    valid = valid.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    sizes = valid.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n"))
    common = sizes.orderBy(F.desc("n"), "size").first()
    nothing = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if common is None:
        return nothing
    fits = F.size("embedding") == common.size
    valid = valid.where(fits)
    chosen = valid.where(row_share("vec_id", "embedding") < sample_rows / common.n).limit(sample_rows)
    sample = np.array([row.embedding for row in chosen.orderBy("vec_id").collect()]).reshape(-1, common.size)
    if len(sample) == 0:
        sample = np.zeros((1, common.size))
    lists = fit_lists(sample, min(max(1, round((common.n / list_rows) ** 0.5 * 8)), len(sample)))
    rotation = np.linalg.qr(np.random.default_rng(3).normal(size=(common.size, common.size)))[0]

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = pa.array(lists.nearest(matrix(batch.column("embedding"))), pa.int32())
                yield pa.RecordBatch.from_arrays([own, *batch.columns], names=["list", "vec_id", "embedding"])

    path = new_work_dir(spark, "vector-lists")
    assigned = valid.mapInArrow(assign, "list int, vec_id long, embedding array<double>")
    blocks = -(-common.n // block_rows)
    assigned.repartitionByRange(blocks, "list", "vec_id").sortWithinPartitions("list", "vec_id").write.parquet(path)
    index = spark.read.parquet(path)

    asked = queries.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    asked = asked.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")) & fits).dropDuplicates(["vec_id"])
    passes = -(-asked.count() // query_block)

    def search(number: int) -> DataFrame:
        rows = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == number).orderBy("vec_id").collect()
        query_ids = np.array([row.vec_id for row in rows], dtype=np.int64)
        points = np.array([row.embedding for row in rows]).reshape(-1, common.size)
        probed = lists.probed(points, probe_share)

        def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = Best(query_ids, neighbours)
            for batch in batches:
                if not batch.num_rows:
                    continue
                own, ids = batch.column("list").to_numpy(), batch.column("vec_id").to_numpy()
                held = matrix(batch.column("embedding"))
                for name in np.unique(own):
                    part = own == name
                    scan(points, np.flatnonzero(probed[:, name]), held[part], ids[part], rotation, z, best)
            columns = [query_ids[best.query], best.ids, best.scores]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], schema=FOUND_SCHEMA)

        return index.mapInArrow(find, "query_id long, vec_id long, score double")

    if not passes:
        return nothing
    found = reduce(DataFrame.union, map(search, range(passes)))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))
