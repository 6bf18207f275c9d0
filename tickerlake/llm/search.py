"""Ranked lexical search: the best documents for each of many queries, by scanning the texts.

The terms of all items form one Aho-Corasick automaton.  It is broadcast and
run over every text, which gives each document's term counts directly; no
index of the documents is built.  A first scan counts in how many documents
each term occurs, a second one scores.

A term is a maximal run of ASCII letters, digits and non-ASCII characters;
only A-Z are lower-cased.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.llm.texts import emit, rows, slices, utf8

_TERMS_ONLY = bytes(code if code > 127 or chr(code).isalnum() else 32 for code in range(256)).lower()
DOCUMENTS, TERMS = -1, -2
MATCH_SCHEMA = pa.schema([("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])

RANKED_DOCUMENTS_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
), counts AS (
    SELECT doc_id, term, count(*) AS tf FROM words GROUP BY doc_id, term
), sizes AS (
    SELECT doc_id, count(*) AS n FROM words GROUP BY doc_id
), totals AS (
    SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM sizes
), weights AS (
    SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM counts, totals GROUP BY term, docs
), wanted AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
), scored AS (
    SELECT item_id, doc_id,
        sum(weight * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * docs) // terms))))::BIGINT AS score
    FROM wanted JOIN counts USING (term) JOIN weights USING (term) JOIN sizes USING (doc_id), totals
    GROUP BY item_id, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scored WHERE score > 0
QUALIFY rank <= 10
"""


def term_text(text: str | None) -> Iterator[bytes]:
    """The text in slices, with a space for every character that is in no term."""
    for part in slices(text or ""):
        yield utf8(part).translate(_TERMS_ONLY)


@dataclass
class TermScan:
    """The automaton of the items' terms and, for each term, the items that hold it.

    The items of term ``t`` are ``items[starts[t]:starts[t + 1]]``.
    """

    automaton: ahocorasick.Automaton
    starts: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, terms_by_item: list[set[str]]) -> TermScan:
        terms = sorted(set().union(*terms_by_item))
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for number, term in enumerate(terms):
            automaton.add_word(f" {term} ", number)
        automaton.make_automaton()
        numbers = {term: number for number, term in enumerate(terms)}
        pairs = sorted((numbers[term], item) for item, own in enumerate(terms_by_item) for term in own)
        held, items = np.array(pairs, dtype=np.int64).reshape(-1, 2).T
        return cls(automaton, np.searchsorted(held, np.arange(len(terms) + 1)), items)

    def count(self, text: str | None) -> tuple[int, Counter[int]]:
        """The number of terms in the text, and how often each of the items' terms occurs."""
        size, found = 0, Counter()
        for part in term_text(text):
            size += len(part.split())
            if len(self.starts) > 1:
                guarded = f" {part.decode('utf-8', 'surrogatepass')} "
                found.update([number for _, number in self.automaton.iter(guarded)])
        return size, found


class BestMatches:
    """The ``limit`` best documents of each item among those added so far."""

    def __init__(self, items: int, limit: int, pending_rows: int = 100_000):
        self.limit = limit
        self.pending_rows = pending_rows
        self.least = np.ones(items, dtype=np.int64)
        self.kept = np.zeros((4, 0), dtype=np.int64)
        self.added: list[np.ndarray] = []
        self.waiting = 0

    def add(self, doc_id: int | None, scores: np.ndarray) -> None:
        items = np.flatnonzero(scores >= self.least)
        if len(items):
            own = np.empty((4, len(items)), dtype=np.int64)
            own[0], own[1], own[2], own[3] = items, -scores[items], doc_id is None, doc_id or 0
            self.added.append(own)
            self.waiting += len(items)
            if self.waiting > self.pending_rows:
                self.reduce()

    def reduce(self) -> np.ndarray:
        """Rows of item, negative score, whether the id is null, and id; best first."""
        found = np.concatenate([self.kept, *self.added], axis=1)
        found = found[:, np.lexsort(found[::-1])]
        place = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
        self.kept = found[:, place < self.limit]
        full = found[:, place == self.limit - 1]
        self.least[full[0]] = -full[1]
        self.added, self.waiting = [], 0
        return self.kept


def term_statistics(docs: DataFrame, scan: TermScan) -> tuple[int, int, dict[int, int]]:
    """Documents with terms, terms in all documents, and documents by term number.

    Tasks add up their own documents, so each passes on one row per term at most.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scan)
    schema = pa.schema([("term", pa.int64()), ("seen", pa.int64())])

    def count_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[int] = Counter()
        for (text,) in rows(batches):
            size, found = shared.value.count(text)
            seen.update(found.keys())
            seen[DOCUMENTS] += size > 0
            seen[TERMS] += size
        yield from emit(schema, seen.items())

    counted = docs.select("text").mapInArrow(count_documents, "term long, seen long")
    seen = {row.term: row.seen for row in counted.groupBy("term").agg(F.sum("seen").alias("seen")).collect()}
    return seen.pop(DOCUMENTS, 0), seen.pop(TERMS, 0), seen


def best_matches(docs: DataFrame, item_ids: list[int | None], scan: TermScan, limit: int) -> DataFrame:
    """Each task's ``limit`` best documents per item: item_id, doc_id, score."""
    total_docs, total_terms, documents = term_statistics(docs, scan)
    weights = np.zeros(len(scan.starts) - 1, dtype=np.int64)
    for term, seen in documents.items():
        weights[term] = math.floor(1000 * math.log((2 * total_docs + 2) / (2 * seen + 1)))
    shared = docs.sparkSession.sparkContext.broadcast((scan, weights, item_ids))

    def score_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan, weights, item_ids = shared.value
        best = BestMatches(len(item_ids), limit)
        for doc_id, text in rows(batches):
            size, found = scan.count(text)
            if not found:
                continue
            terms = np.fromiter(found.keys(), dtype=np.int64, count=len(found))
            times = np.fromiter(found.values(), dtype=np.int64, count=len(found))
            length = 10 + 90 * size * total_docs // total_terms
            gained = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * length))
            held = scan.starts[terms + 1] - scan.starts[terms]
            before = np.cumsum(held) - held
            at = np.arange(held.sum()) + np.repeat(scan.starts[terms] - before, held)
            scores = np.zeros(len(item_ids), dtype=np.int64)
            np.add.at(scores, scan.items[at], np.repeat(gained, held))
            best.add(doc_id, scores)
        found = best.reduce()
        yield from emit(
            MATCH_SCHEMA,
            ((item_ids[item], None if no_id else doc_id, -score) for item, score, no_id, doc_id in found.T.tolist()),
        )

    return docs.select("doc_id", "text").mapInArrow(score_documents, "item_id long, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, limit: int = 10, block_chars: int = 50_000_000) -> DataFrame:
    """The ``limit`` best documents of ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score; equal scores rank by
    doc_id, nulls last.  Every row of ``docs`` is a document, repeated ids
    included.  Rows of ``items`` with the same id, null too, form one item
    with the terms of all.  Null and empty texts have no terms and match
    nothing; documents without a term of the item are left out, and an empty
    table on either side gives an empty result.  Other columns are not read.

    Items are taken in blocks of about ``block_chars`` characters (at least
    one item), so what is broadcast at once is bounded; each block scans the
    documents twice.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where(F.length("text") > 0)
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = chars // block_chars + 1
    matches = None
    for block in range(blocks):
        own: dict[int | None, set[str]] = {}
        for row in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            terms = own.setdefault(row.item_id, set())
            for part in term_text(row.text):
                terms.update(part.decode("utf-8", "surrogatepass").split(" "))
            terms.discard("")
        found = best_matches(docs, list(own), TermScan.of(list(own.values())), limit)
        matches = found if matches is None else matches.unionAll(found)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
    return ranked.select("item_id", "rank", "doc_id", "score")


def benchmark_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return ranked_documents(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))
