"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight for each term, the machine learns a small vector per term
whose products weigh pairs, so that a term can count only next to another,
such as an insult next to the mention of a group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.texts import emit, row_share, rows, slices, utf8

BUCKET_BITS = 22
PREFIX_BYTES = (4, 5, 6, 7)
# ASCII marks separate terms; letters, digits and all other characters form them.
_TERMS_ONLY = bytes(code if code > 127 or chr(code).isalnum() else 32 for code in range(256))
SCORE_SCHEMA = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])


def term_buckets(text: str | None) -> np.ndarray:
    """Sorted distinct hash buckets of the text's terms, in lower case, and of their beginnings.

    The beginnings stand for all inflections of a word at once.
    """
    terms: set[bytes] = set()
    for part in slices(text or ""):
        terms.update(utf8(part.lower()).translate(_TERMS_ONLY).split())
    for size in PREFIX_BYTES:
        terms |= {b"^" + term[:size] for term in terms if len(term) > size and term[:1] != b"^"}
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, terms), dtype=np.uint64, count=len(terms))
    return np.unique(hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.uint32)


@dataclass
class FactorizationMachine:
    """Bias, weights and pair factors of the term buckets that tell the classes apart."""

    buckets: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, found: np.ndarray) -> float:
        """Probability of the positive class for the sorted buckets of a text."""
        at = np.searchsorted(self.buckets, found)
        known = at[self.buckets[np.minimum(at, len(self.buckets) - 1)] == found] if len(self.buckets) else at[:0]
        own = self.factors[known]
        pairs = (own.sum(axis=0) ** 2 - (own**2).sum(axis=0)).sum() / 2
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[known].sum() + pairs, -60, 60))))


def telling_buckets(sample: DataFrame, size: int, share: float, total: int, least_texts: int = 5) -> np.ndarray:
    """The ``size`` buckets whose presence in a text depends most on its label, by chi-square.

    Tasks count the buckets of their texts before the counts are shuffled.
    """
    schema = pa.schema([("bucket", pa.int64()), ("texts", pa.int64()), ("positive", pa.int64())])

    def count_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(label, term_buckets(text)) for label, text in rows([batch])]
            for start in range(0, len(found), 500):
                part = found[start : start + 500]
                buckets, at = np.unique(np.concatenate([own for _, own in part]), return_inverse=True)
                labels = np.repeat([label for label, _ in part], [len(own) for _, own in part])
                columns = (buckets, np.bincount(at), np.bincount(at, labels))
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], schema=schema)

    expected = F.col("texts") * share
    spread = expected * (1 - share) * (1 - F.col("texts") / (total + 1))
    counted = (
        sample.select("label", "text")
        .mapInArrow(count_buckets, "bucket long, texts long, positive long")
        .groupBy("bucket")
        .agg(F.sum("texts").alias("texts"), F.sum("positive").alias("positive"))
        .where(F.col("texts") >= least_texts)
        .select("bucket", (F.pow(F.col("positive") - expected, 2) / spread).alias("chi"))
    )
    chosen = counted.orderBy(F.desc("chi"), "bucket").limit(size).collect()
    return np.array(sorted(row.bucket for row in chosen), dtype=np.uint32)


def fit_machine(
    docs: DataFrame,
    labels: DataFrame,
    training_rows: int = 20_000,
    terms: int = 1_000,
    rank: int = 4,
    steps: int = 500,
    decay: float = 3e-5,
) -> FactorizationMachine:
    """A machine from the texts of ``docs`` (doc_id, text) and ``labels`` (doc_id, label 0 or 1).

    Learns from at most ``training_rows`` labels, chosen by a hash of the row,
    so they can be broadcast to the texts.  Of the texts, only the positions of
    the ``terms`` most telling buckets reach the driver.  Without labels of both kinds it scores every text alike: 1
    when all labels are 1, else 0.
    """
    labels = labels.where(F.col("label").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "label")
    share = training_rows / max(labels.count(), 1)
    chosen = labels.where(row_share("doc_id", "label") < share).limit(training_rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sample = sample.select(F.col("label").cast("int"), "text")
    total, share = sample.agg(F.count("*"), F.coalesce(F.avg("label"), F.lit(0.0))).first()
    if share in (0, 1):
        bias = 60.0 if share else -60.0
        return FactorizationMachine(np.zeros(0, np.uint32), bias, np.zeros(0), np.zeros((0, rank)))
    kept = telling_buckets(sample, terms, share, total)
    schema = pa.schema([("label", pa.int32()), ("at", pa.binary())])

    def find_kept(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        positions = (
            (label, np.flatnonzero(np.isin(kept, term_buckets(text))).astype("<i4").tobytes())
            for label, text in rows(batches)
        )
        yield from emit(schema, positions)

    found = sorted((row.label, bytes(row.at)) for row in sample.mapInArrow(find_kept, "label int, at binary").collect())
    terms_of = [np.frombuffer(data, dtype="<i4") for _, data in found]
    text = np.repeat(np.arange(len(found)), [len(own) for own in terms_of])
    labels = np.array([label for label, _ in found], dtype=float)
    return _descend(kept, text, np.concatenate(terms_of), labels, rank, steps, decay)


def _descend(
    buckets: np.ndarray, text: np.ndarray, term: np.ndarray, labels: np.ndarray, rank: int, steps: int, decay: float
) -> FactorizationMachine:
    """Minimise the logistic loss over (text, term) entries with Adam on all texts at once."""
    size, n = len(buckets), len(labels)
    share = labels.mean()
    values = np.concatenate([[np.log(share / (1 - share))], np.zeros(size)])
    values = np.concatenate([values, np.random.default_rng(7).normal(0, 0.05, size * rank)])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        weights, factors = values[1 : size + 1], values[size + 1 :].reshape(size, rank)
        own = factors[term]
        sums = np.stack([np.bincount(text, own[:, k], n) for k in range(rank)], axis=1)
        squares = np.bincount(text, (own**2).sum(axis=1), n)
        raw = values[0] + np.bincount(text, weights[term], n) + ((sums**2).sum(axis=1) - squares) / 2
        error = (1 / (1 + np.exp(-np.clip(raw, -60, 60))) - labels) / n
        by_entry = error[text]
        pair = by_entry[:, None] * (sums[text] - own)
        slope = np.concatenate(
            [
                [error.sum()],
                np.bincount(term, by_entry, size),
                np.stack([np.bincount(term, pair[:, k], size) for k in range(rank)], axis=1).ravel(),
            ]
        )
        slope[1:] += decay * values[1:]
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        values = values - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return FactorizationMachine(buckets, float(values[0]), values[1 : size + 1], values[size + 1 :].reshape(size, rank))


def score_texts(
    docs: DataFrame, machine: FactorizationMachine, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row of ``docs``: doc_id and score, the probability that the text is toxic.

    Null and empty texts get the score of a text without known terms.  Null
    and repeated ids keep their rows; other columns of ``docs`` are not read.
    """

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from emit(SCORE_SCHEMA, ((key, machine.score(term_buckets(text))) for key, text in rows(batches)))

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(score, "doc_id long, score double")


def held_out() -> Column:
    """Documents kept apart from learning: a fifth of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of documents that are not held out."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").where(~held_out())
    scored = score_texts(docs, fit_machine(docs, labels.select("doc_id", F.col("toxic").alias("label"))))
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted"))
