"""Find benchmark items inside documents by size-partitioned MinHash containment search.

MinHash compares sets of like size, so a short item in a long document is
searched in windows of the document: items are partitioned by their number of
shingles, and each partition has windows twice its upper size that overlap by
half.  An item whose minimum under any hash function is also a window's
minimum is a candidate, verified by the share of its shingles that the whole
document contains.

Items of fewer than four shingles are too small for the smallest window; they
are looked up among the document's shingles directly.

A contained item has a Jaccard similarity of a quarter or more with its window,
and one at the threshold of 0.19 or more.  Each hash function finds it with that
probability, so 64 of them miss less than two in a million.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.texts import emit, rows, shingle_set, window_hashes, word_hashes

SHINGLE_WORDS = 5
LEAST_SIZE = 8
LEAST_SKETCHED = 4
SEGMENT = 1 << 14
MATCH_SCHEMA = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("containment", pa.float64())])


@dataclass
class ItemIndex:
    """Sketches of items by upper size; a sketch value leads to the items that have it.

    ``short`` has the shingles of items too small for a sketch, each with its item.
    """

    item_ids: list[int | None]
    shingles: list[np.ndarray]
    multipliers: np.ndarray
    values: dict[int, np.ndarray]
    owners: dict[int, np.ndarray]
    short: tuple[np.ndarray, np.ndarray]
    threshold: float

    def candidates(self, hashes: np.ndarray) -> set[int]:
        """Items that share a minimum with a window of the document's shingles, given in order, and short ones that share any."""
        values, items = self.short
        found: set[int] = set(items[np.isin(values, hashes)].tolist()) if len(values) else set()
        if not self.values:
            return found
        largest = max(self.values)
        for start in range(0, len(hashes), SEGMENT):
            part = hashes[start : start + SEGMENT + 2 * largest]
            starts = np.arange(0, len(part), LEAST_SIZE)
            # Minima of blocks of the least size, then of blocks twice as long, and so on.
            minima = np.minimum.reduceat(part[None, :] * self.multipliers[:, None], starts, axis=1)
            size = LEAST_SIZE
            while size <= largest:
                if size in self.values:
                    windows = np.minimum(minima[:, :-1], minima[:, 1:]) if minima.shape[1] > 1 else minima
                    known, owners, flat = self.values[size], self.owners[size], windows.ravel()
                    at = np.searchsorted(known, flat)
                    hits = np.unique(flat[known[np.minimum(at, len(known) - 1)] == flat])
                    for first, last in zip(np.searchsorted(known, hits), np.searchsorted(known, hits, "right")):
                        found.update(owners[first:last].tolist())
                if minima.shape[1] % 2:
                    minima = np.hstack([minima, minima[:, -1:]])
                minima = np.minimum(minima[:, ::2], minima[:, 1::2])
                size *= 2
        return found

    def matches(self, text: str | None) -> list[tuple[int | None, float]]:
        """Item ids and containments of the items that the text contains."""
        words = word_hashes(text, lower=True)
        hashes = window_hashes(words, min(SHINGLE_WORDS, len(words))) if len(words) else words
        if len(hashes) == 0 or not self.shingles:
            return []
        found = []
        own = None
        for item in sorted(self.candidates(hashes)):
            own = np.unique(hashes) if own is None else own
            shingles = self.shingles[item]
            at = np.minimum(np.searchsorted(own, shingles), len(own) - 1)
            share = float((own[at] == shingles).mean())
            if share >= self.threshold:
                found.append((self.item_ids[item], share))
        return found


def index_items(items: list[tuple[int | None, str | None]], threshold: float, functions: int = 64) -> ItemIndex:
    """An index of (item_id, text) pairs; items without words are left out."""
    multipliers = np.random.default_rng(11).integers(1 << 62, size=functions, dtype=np.uint64) * 2 + 1
    kept = [(key, shingle_set(text, SHINGLE_WORDS)) for key, text in items if text and text.split()]
    sizes: dict[int, list[int]] = {}
    short = [(value, number) for number, (_, own) in enumerate(kept) if len(own) < LEAST_SKETCHED for value in own]
    lookup = np.array([value for value, _ in short], np.uint64), np.array([number for _, number in short], np.int64)
    for number, (_, shingles) in enumerate(kept):
        if len(shingles) < LEAST_SKETCHED:
            continue
        size = max(LEAST_SIZE, 1 << (len(shingles) - 1).bit_length())
        sizes.setdefault(size, []).append(number)
    values, owners = {}, {}
    for size, members in sizes.items():
        minima = np.array([(kept[number][1][None, :] * multipliers[:, None]).min(axis=1) for number in members])
        order = np.argsort(minima, axis=None, kind="stable")
        values[size] = minima.ravel()[order]
        owners[size] = np.repeat(members, functions)[order]
    return ItemIndex([key for key, _ in kept], [own for _, own in kept], multipliers, values, owners, lookup, threshold)


def item_indexes(items: DataFrame, threshold: float, pass_chars: int) -> Iterator[ItemIndex]:
    """Indexes of ``items`` (item_id, text) in blocks of about ``pass_chars`` characters.

    Each block is small enough to ship to every task.
    """
    texts = items.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct()
    total = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = max(1, -(-total // pass_chars))
    for number in range(passes):
        block = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number)
        yield index_items(sorted(map(tuple, block.collect()), key=repr), threshold)


def find_items(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, pass_chars: int = 20_000_000
) -> DataFrame:
    """One row per document and item it contains: doc_id, item_id, containment.

    An item counts when the document has at least ``threshold`` of its
    distinct five-word shingles, with A-Z in lower case.  A text or item of
    fewer words is one shingle, so a short item matches the documents that
    consist of it.  Texts and items without words match nothing; null and
    repeated ids are searched row by row, equal item rows once; other columns
    are not read.  Documents are read once for each block of items.
    """

    def search(index: ItemIndex) -> DataFrame:
        def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from emit(MATCH_SCHEMA, ((key, *found) for key, text in rows(batches) for found in index.matches(text)))

        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            find, "doc_id long, item_id long, containment double"
        )

    return reduce(DataFrame.union, map(search, item_indexes(items, threshold, pass_chars)))


def drop_contaminated(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, pass_chars: int = 20_000_000
) -> DataFrame:
    """``docs`` without the rows whose text contains an item, as ``find_items`` defines it."""
    for index in item_indexes(items, threshold, pass_chars):

        def keep(batches: Iterable[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = [not index.matches(text.as_py()) for text in batch.column("text")]
                yield batch.filter(pa.array(clean, pa.bool_()))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return find_items(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))
