"""Group documents whose word shingles are similar, by a T-occurrence join.

Two documents link when the Jaccard similarity of their sets of five-word
shingles reaches a threshold.  Equal sets are joined first, so copies cost one
row.  Distinct sets meet in groups by their first shingle hashes, one group
for each hash that several sets have, however common it is.  Common hashes come
last in that order, so that a line in many texts brings only those together
that hold little else.  A similar pair shares none of its first hashes with a
probability below 10^-11, and small sets use as many as a shared one takes.
Hashes that the same sets have lead to one group.  In a group each set looks
for those that share enough
shingles: the shortest inverted lists are merged, and the candidates found
there are looked up in the long ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.components import components
from tickerlake.llm.texts import emit, rows, shingle_set
from tickerlake.session import new_work_dir

SHINGLE_WORDS = 5
SKETCH = 16
MISSED = 1e-11
NO_HASHES = np.array([], np.uint64)
SKETCH_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.int64()), ("keys", pa.list_(pa.int64()))]
)
MEMBER_SCHEMA = pa.schema(
    [("key", pa.int64()), ("left", pa.int32()), ("right", pa.int32()), ("doc_id", pa.int64()), ("part", pa.int32()), ("shingles", pa.binary())]
)
LINK_SCHEMA = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def least_overlap(size: int | np.ndarray, percent: int) -> int | np.ndarray:
    """The fewest shingles that a set of this size shares with a similar one."""
    return -(-size * percent // 100)


def sketch(key: int | None, text: str | None, percent: int, common: np.ndarray = NO_HASHES) -> tuple:
    """A document's set size, set identity and first shingle hashes, those in ``common`` last.

    A set needs no more hashes than leave fewer than the least overlap.  The
    larger its common part, the less a similar set has to share of the rest,
    and the more hashes it takes to find that set.
    """
    shingles = shingle_set(text, SHINGLE_WORDS)
    size = len(shingles)
    needed = size - least_overlap(size, percent) + 1
    ordered, n_common = shingles, 0
    if size and len(common):
        is_common = common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] == shingles
        n_common = int(is_common.sum())
        ordered = np.concatenate([shingles[~is_common], shingles[is_common]])
    differing = (100 - percent) * size / (100 * max(size - n_common, 1))
    if 0 < differing < 1:
        needed = min(needed, max(SKETCH, math.ceil(math.log(MISSED) / math.log(differing))))
    keys = ordered[:needed].view(np.int64).tolist()
    set_id = np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).view(np.int64)
    return key, size, int(set_id), keys


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def group_links(ids: list[int], parts: list[int], sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect the similar sets of a group.

    Sets in different ``parts``, when there are two, are compared with the
    other part only.  Sets already connected are not compared again.
    """
    order = sorted(range(len(ids)), key=lambda i: (len(sets[i]), ids[i]))
    sizes = np.array([len(sets[i]) for i in order])
    part = np.array([parts[i] for i in order])
    crossing = len(set(parts)) > 1
    values = np.concatenate([sets[i] for i in order])
    owners = np.repeat(np.arange(len(order)), sizes)
    by_value = np.argsort(values, kind="stable")
    values, owners = values[by_value], owners[by_value]
    root = np.arange(len(order))
    for x, i in enumerate(order):
        if x == 0:
            continue
        own = sets[i]
        starts = np.searchsorted(values, own)
        lengths = np.searchsorted(values, own, "right") - starts
        least = least_overlap(sizes[x], percent)
        by_length = np.argsort(lengths, kind="stable")
        short, long = np.split(by_length, [len(own) - least + 1])
        # A similar set is missing from fewer lists than these.
        merged = np.bincount(owners[_ranges(starts[short], lengths[short])], minlength=len(order))
        found = np.flatnonzero(merged[:x])
        found = found[(sizes[found] >= least) & (root[found] != root[x])]
        if crossing:
            found = found[part[found] != part[x]]
        if len(found) == 0:
            continue
        if lengths[long].sum() <= 16 * len(found) * len(long):
            shared = merged + np.bincount(owners[_ranges(starts[long], lengths[long])], minlength=len(order))
            shared = shared[found]
        else:
            probe = own[long]
            shared = merged[found].copy()
            for at, y in enumerate(found):
                other = sets[order[y]]
                near = np.minimum(np.searchsorted(other, probe), len(other) - 1)
                shared[at] += int((other[near] == probe).sum())
        for y in found[100 * shared >= percent * (sizes[x] + sizes[found] - shared)]:
            if root[y] != root[x]:
                root[root == root[y]] = root[x]
                yield ids[i], ids[order[y]]


def similar_documents(
    docs: DataFrame, percent: int = 80, block_rows: int = 4_000, common_sets: int = 250
) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id.

    ``component_id`` is the smallest doc_id reachable over links, itself
    included.  Shingles fold A-Z; a text of fewer than five words is one
    shingle, and texts without words link with nothing.  Rows without an id
    link with nothing and have no component; repeated ids share one.  Other
    columns are not read.

    Hashes among the first of more than ``common_sets`` sets are common.
    Groups of more than ``block_rows`` sets are cut into blocks, and every two
    blocks are compared in a task of their own.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")

    def sketched_with(common: np.ndarray) -> DataFrame:
        def sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from emit(SKETCH_SCHEMA, (sketch(key, text, percent, common) for key, text in rows(batches)))

        path = new_work_dir(spark, "sketches")
        texts.mapInArrow(sketches, "doc_id long, n_shingles long, set_id long, keys array<long>").write.parquet(path)
        return spark.read.parquet(path)

    def distinct_sets(sketched: DataFrame) -> DataFrame:
        usable = sketched.where("doc_id is not null and n_shingles > 0")
        return usable.groupBy("set_id").agg(F.min("doc_id").alias("first"), F.any_value("keys").alias("keys"))

    sketched = sketched_with(NO_HASHES)
    in_sets = distinct_sets(sketched).select(F.explode("keys").alias("key")).groupBy("key").count()
    common = in_sets.where(F.col("count") > common_sets).select("key").toArrow()["key"].to_numpy()
    if len(common):
        sketched = sketched_with(np.sort(common.view(np.uint64)))
    usable = sketched.where("doc_id is not null and n_shingles > 0")
    distinct = distinct_sets(sketched)

    listed = distinct.select("set_id", "first", F.explode("keys").alias("key"))
    # Keys of the same sets have the same checksum, which names their group.
    lists = listed.groupBy("key").agg(F.count("*").alias("sets"), F.bit_xor("set_id").alias("members")).where("sets > 1")
    repeated = (
        listed.join(lists, "key")
        .groupBy("set_id", "first")
        .agg(F.collect_set(F.struct("sets", "members")).alias("lists"))
        .select(F.col("first").alias("doc_id"), "set_id", "lists")
    )

    def members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def routed() -> Iterator[tuple]:
            for key, text, set_id, lists in rows(batches):
                shingles = shingle_set(text, SHINGLE_WORDS)
                if np.int64(set_id).view(np.uint64) != xxhash.xxh3_64_intdigest(shingles.tobytes()):
                    continue
                packed = shingles.tobytes()
                for found in lists:
                    blocks = -(-found["sets"] // block_rows)
                    own = (set_id >> 7) % blocks
                    for other in range(blocks):
                        yield found["members"], min(own, other), max(own, other), key, own, packed

        yield from emit(MEMBER_SCHEMA, routed(), 1024)

    def links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked() -> Iterator[tuple]:
            group, ids, parts, sets = None, [], [], []
            for key, left, right, doc, part, shingles in rows(batches):
                if (key, left, right) != group:
                    if len(ids) > 1:
                        yield from group_links(ids, parts, sets, percent)
                    group, ids, parts, sets = (key, left, right), [], [], []
                ids.append(doc)
                parts.append(part)
                sets.append(np.frombuffer(shingles, np.uint64))
            if len(ids) > 1:
                yield from group_links(ids, parts, sets, percent)

        yield from emit(LINK_SCHEMA, linked())

    routed = texts.join(repeated, "doc_id").select("doc_id", "text", "set_id", "lists").mapInArrow(
        members, "key long, left int, right int, doc_id long, part int, shingles binary"
    )
    grouped = routed.repartition("key", "left", "right").sortWithinPartitions("key", "left", "right")
    # Rows with one id may have different sets; they are one node.
    same_id = usable.join(distinct.drop("keys"), "set_id").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    found = components(grouped.mapInArrow(links, "a long, b long").union(same_id))
    return sketched.join(found, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
    )


def one_of_each_group(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of similar documents, that with the smallest doc_id.

    Of rows with the same id one stays; rows without an id all stay.
    """
    groups = similar_documents(docs, percent).where("component_id = doc_id").select("doc_id").distinct()
    kept = docs.join(groups, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.union(docs.where("doc_id is null"))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of similar documents."""
    return similar_documents(spark.read.parquet(f"{base_dir}/documents.parquet"))
