"""Language identification by the nearest of several centroids per language.

A text becomes a normalised TF-IDF vector of hashed three-byte grams of its
letters.  Each language's labelled texts are clustered, and a text takes the
language of the centroid with the largest cosine.  Texts farther from every
centroid than any labelled text of their length, by a margin, are rejected:
long texts of any language come nearer than short ones.  Length counts
distinct grams, since a repeated word tells no more than a single one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.llm.texts import emit, row_share, rows, slices, utf8

UNKNOWN = "und"
BUCKET_BITS = 12
# ASCII letters and all bytes of other characters are kept; the rest separates words.
_LETTERS_ONLY = bytes(code if code > 127 or chr(code).isalpha() else 32 for code in range(256))
PREDICTION_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())]
)


def gram_counts(text: str) -> np.ndarray:
    """Counts of the text's hashed three-byte grams."""
    counts = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
    for part in slices(text):
        data = np.frombuffer(b" " + utf8(part.lower()).translate(_LETTERS_ONLY) + b" ", dtype=np.uint8)
        codes = data.astype(np.uint32)
        grams = codes[:-2] | (codes[1:-1] << np.uint32(8)) | (codes[2:] << np.uint32(16))
        buckets = (grams * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)
        counts += np.bincount(buckets, minlength=len(counts))
    return counts


@dataclass
class Centroids:
    """Unit centroids with the language of each and the least cosine it accepts, by length band."""

    idf: np.ndarray
    vectors: np.ndarray
    languages: list[str]
    least: np.ndarray

    def similarities(self, counts: np.ndarray) -> np.ndarray:
        return unit_rows(np.log1p(counts) * self.idf) @ self.vectors.T

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine and whether the text is rejected."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, True
        counts = gram_counts(text)[None, :]
        near = self.similarities(counts)[0]
        best = int(near.argmax())
        rejected = near[best] < self.least[best, length_bands(counts)[0]]
        return self.languages[best], float(min(max(near[best], 0.0), 1.0)), bool(rejected)


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.where(norms == 0, 1, norms)).astype(np.float32)


def length_bands(counts: np.ndarray) -> np.ndarray:
    """For each row of gram counts, the power of two that its number of distinct grams reaches."""
    return np.log2(np.maximum((counts > 0).sum(axis=1), 1)).astype(int)


def least_cosines(cosines: np.ndarray, bands: np.ndarray) -> np.ndarray:
    """The least cosine of labelled texts in each length band.

    Half of a text's grams have at least about the root of a half of its
    cosine, which bounds bands with few short texts.  Bands above the longest
    text take its band's value.
    """
    least = np.full(BUCKET_BITS + 1, np.inf)
    np.minimum.at(least, bands, cosines)
    least[bands.max() :] = least[bands.max()]
    for band in reversed(range(bands.max())):
        least[band] = min(least[band], least[band + 1] * np.sqrt(0.5))
    return least


def cluster(vectors: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """At most ``size`` unit centroids of unit vectors, started from vectors far apart."""
    centroids = unit_rows(vectors.mean(axis=0, keepdims=True))
    while len(centroids) < min(size, len(vectors)):
        farthest = (vectors @ centroids.T).max(axis=1).argmin()
        centroids = np.vstack([centroids, vectors[farthest]])
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        centroids = unit_rows(np.stack([vectors[nearest == k].sum(axis=0) for k in np.unique(nearest)]))
    return centroids


def fit_centroids(
    labelled: DataFrame, per_language: int = 500, clusters: int = 4, slack: float = 0.5
) -> Centroids:
    """Centroids from columns ``text`` and ``lang``.

    Learns from about ``per_language`` distinct texts of each language, and
    never more, chosen by a hash of the text; only their gram counts reach the
    driver (8 kB a text).  A
    centroid accepts ``slack`` times the cosine of its language's farthest
    labelled text of like length.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select(
        "lang", "text", F.xxhash64("text").alias("digest")
    )
    distinct = labelled.select("lang", "digest").distinct()
    sizes = {row.lang: row.n for row in distinct.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return Centroids(np.zeros(1 << BUCKET_BITS), np.zeros((0, 1 << BUCKET_BITS)), [], np.zeros((0, BUCKET_BITS + 1)))
    shares = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, per_language / n)))
    drawn = labelled.where(row_share("text") < shares[F.col("lang")])
    sample = drawn.groupBy("lang", "digest").agg(F.any_value("text").alias("text"))
    schema = pa.schema([("lang", pa.string()), ("digest", pa.int64()), ("counts", pa.binary())])

    def count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = (
            (lang, digest, gram_counts(text).clip(max=65535).astype("<u2").tobytes())
            for lang, digest, text in rows(batches)
        )
        yield from emit(schema, grams, 512)

    counted = sample.mapInArrow(count_grams, "lang string, digest long, counts binary")
    place = F.row_number().over(Window.partitionBy("lang").orderBy("digest"))
    limited = counted.withColumn("place", place).where(F.col("place") <= per_language)
    found = sorted((row.lang, bytes(row.counts)) for row in limited.select("lang", "counts").collect())
    counts = np.stack([np.frombuffer(data, dtype="<u2") for _, data in found]).astype(np.float32)
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1
    vectors = unit_rows(np.log1p(counts) * idf)
    bands = length_bands(counts)
    names = np.array([lang for lang, _ in found])
    centroids, languages, least = [], [], []
    for lang in sorted(set(names)):
        own = vectors[names == lang]
        near = cluster(own, clusters)
        centroids.append(near)
        languages += [str(lang)] * len(near)
        least += [slack * least_cosines((own @ near.T).max(axis=1), bands[names == lang])] * len(near)
    return Centroids(idf.astype(np.float32), np.vstack(centroids), languages, np.array(least))


def predict_languages(docs: DataFrame, centroids: Centroids, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, lang_pred, score (the cosine, 0 to 1) and rejected.

    Texts that are null or have no letter, and all texts when no language was
    learned, are ``und`` with score 0 and rejected.  Null and repeated ids keep
    their rows; other columns of ``docs`` are not read.
    """

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from emit(PREDICTION_SCHEMA, ((key, *centroids.predict(text)) for key, text in rows(batches)))

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        predict, "doc_id long, lang_pred string, score double, rejected boolean"
    )


def drop_unidentified(docs: DataFrame, centroids: Centroids, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text is rejected, as ``predict_languages`` defines it."""

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [not centroids.predict(text.as_py())[2] for text in batch.column(text_col)]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def held_out() -> Column:
    """Documents kept apart from learning: a third of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learned from documents that are not held out."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    centroids = fit_centroids(docs.where(~held_out()).select("text", "lang"))
    predicted = predict_languages(docs, centroids)
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
