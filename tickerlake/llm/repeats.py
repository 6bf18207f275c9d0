"""Remove passages that repeat across documents, by windows of doubling length.

A long window repeats only if the shorter windows inside it do.  So windows of
a few words are compared first, and only around those that occur in several
documents are windows of twice the length compared, up to the wanted length.

At the first length not all windows are needed: of the windows inside each
window of the full length the one with the smallest hash is taken, which is
the same one in every document that has the passage.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.texts import emit, rows, utf8, window_hashes, word_hashes

FIRST_WORDS = 8
WINDOW_SCHEMA = pa.schema([("window", pa.int64()), ("doc_id", pa.int64())])
WINDOW_DDL = "window long, doc_id long"
SEEN_SCHEMA = WINDOW_SCHEMA.append(pa.field("state", pa.int8()))
SEEN_DDL = WINDOW_DDL + ", state tinyint"
# Of a window's rows in one task, the smallest doc_id is alone or has company; the others are later ones.
ALONE, ACCOMPANIED, LATER = 0, 1, 2
KEPT_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string())]
)


def window_lengths(length: int) -> list[int]:
    """Lengths to compare, each at most twice the one before, up to ``length``."""
    lengths = [length]
    while lengths[0] > FIRST_WORDS:
        lengths.insert(0, -(-lengths[0] // 2))
    return lengths


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    minima, covered = values, 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[: len(minima) - step], minima[step:])
        covered += step
    return minima


def around(found: np.ndarray, reach: int) -> np.ndarray:
    """For each start of a longer window, whether one of the ``reach`` + 1 shorter windows in it is ``found``."""
    total = np.concatenate([[0], np.cumsum(found)])
    return total[reach + 1 :] > total[: len(total) - reach - 1]


def seen_windows(found: Iterable[tuple[int, np.ndarray]], size: int) -> Iterator[pa.RecordBatch]:
    """Batches of (window, doc_id, state) from window hashes by document, compared within each batch."""
    held: list[tuple[int, np.ndarray]] = []
    count = 0
    for key, hashes in found:
        held.append((key, hashes))
        count += len(hashes)
        if count >= size:
            yield _compared(held)
            held, count = [], 0
    if count:
        yield _compared(held)


def _compared(held: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
    windows = np.concatenate([hashes for _, hashes in held]).view(np.int64)
    docs = np.repeat(np.array([key for key, _ in held], np.int64), [len(hashes) for _, hashes in held])
    order = np.lexsort((docs, windows))
    windows, docs = windows[order], docs[order]
    first = np.append(True, windows[1:] != windows[:-1])
    distinct = first | np.append(True, docs[1:] != docs[:-1])
    windows, docs, first = windows[distinct], docs[distinct], first[distinct]
    state = np.where(first, np.where(np.append(first[1:], True), ALONE, ACCOMPANIED), LATER)
    return pa.RecordBatch.from_arrays([pa.array(windows), pa.array(docs), pa.array(state, pa.int8())], schema=SEEN_SCHEMA)


def shared_windows(windows: DataFrame, first_too: bool) -> DataFrame:
    """The rows of windows that occur in several documents, without those of the smallest doc_id unless ``first_too``.

    A row that is later within its own batch needs no further comparison, so
    such rows are spread over all tasks.  Only one row per window and batch
    meets those of other batches, however many documents have the window.
    """

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, first, reported = None, 0, False
        for batch in batches:
            window, doc, state = (column.to_numpy() for column in batch.columns)
            settled = state == LATER
            window_out, doc_out = window[settled], doc[settled]
            window, doc, state = window[~settled], doc[~settled], state[~settled]
            if len(window):
                starts = np.flatnonzero(np.append(True, window[1:] != window[:-1]))
                firsts = doc[starts]
                done = np.zeros(len(starts), bool)
                if window[0] == last:
                    firsts[0], done[0] = first, reported
                run = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(window))))
                later = doc != firsts[run]
                repeated = np.zeros(len(starts), bool)
                repeated[run[later | (state == ACCOMPANIED)]] = True
                last, first, reported = window[-1], firsts[-1], done[-1] or repeated[-1]
                new = repeated & ~done if first_too else np.zeros(len(starts), bool)
                window_out = np.concatenate([window_out, window[later], window[starts[new]]])
                doc_out = np.concatenate([doc_out, doc[later], firsts[new]])
            yield pa.RecordBatch.from_arrays([pa.array(window_out), pa.array(doc_out)], schema=WINDOW_SCHEMA)

    meeting = F.when(F.col("state") == LATER, F.xxhash64("window", "doc_id")).otherwise(F.col("window"))
    return windows.repartition(meeting).sortWithinPartitions("window", "doc_id").mapInArrow(find, WINDOW_DDL)


def remove_repeats(docs: DataFrame, length: int = 13, batch_windows: int = 1_000_000) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_words, n_removed and kept_text.

    A word goes when it lies in a window of ``length`` consecutive words that
    also occurs in a document with a smaller doc_id; windows are judged on the
    given texts.  ``kept_text`` joins the kept words by single spaces.

    Null and empty texts have no words.  Texts without an id are kept whole
    and not compared; rows with the same id count as one document.  Other
    columns are not read.  Windows are compared by 64-bit hashes, first among the
    ``batch_windows`` that a task holds at a time.
    """
    lengths = window_lengths(length)
    # Both joins shuffle this same selection, so Spark does it once.
    texts = docs.select("doc_id", "text")
    known = texts.where("doc_id is not null")

    def first_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = ((key, window_hashes(word_hashes(text), lengths[0])) for key, text in rows(batches))
        width = length - lengths[0] + 1
        minima = ((key, np.unique(sliding_minima(own, width))) for key, own in hashes if len(own) >= width)
        yield from seen_windows(minima, batch_windows)

    def longer_windows(shorter: int, longer: int):
        def extend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            def found() -> Iterator[tuple[int, np.ndarray]]:
                for key, text, shared in rows(batches):
                    words = word_hashes(text)
                    hit = np.isin(window_hashes(words, shorter), np.array(shared, np.int64).view(np.uint64))
                    if len(words) >= longer:
                        yield key, np.unique(window_hashes(words, longer)[around(hit, longer - shorter)])

            yield from seen_windows(found(), batch_windows)

        return extend

    def by_document(windows: DataFrame) -> DataFrame:
        return windows.groupBy("doc_id").agg(F.collect_list("window").alias("windows"))

    shared = shared_windows(known.mapInArrow(first_windows, SEEN_DDL), first_too=length > lengths[0])
    for shorter, longer in zip(lengths, lengths[1:]):
        around_shared = known.join(by_document(shared), "doc_id").select("doc_id", "text", "windows")
        windows = around_shared.mapInArrow(longer_windows(shorter, longer), SEEN_DDL)
        shared = shared_windows(windows, first_too=longer < length)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def kept() -> Iterator[tuple]:
            for key, text, windows in rows(batches):
                words = utf8(text or "").split()
                left = words
                if windows:
                    hashes = window_hashes(word_hashes(text), length)
                    starts = np.isin(hashes, np.array(windows, np.int64).view(np.uint64))
                    padding = np.zeros(length - 1, bool)
                    covered = around(np.concatenate([padding, starts, padding]), length - 1)
                    left = list(compress(words, ~covered))
                yield key, len(words), len(words) - len(left), b" ".join(left).decode("utf-8", "replace")

        yield from emit(KEPT_SCHEMA, kept(), 1024)

    judged = known.join(by_document(shared), "doc_id", "left").select("doc_id", "text", "windows")
    without_id = texts.where("doc_id is null").withColumn("windows", F.lit(None).cast("array<long>"))
    return judged.union(without_id).mapInArrow(keep, "doc_id long, n_words long, n_removed long, kept_text string")


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts of every document before and after removing repeated passages, and a digest of what is kept."""
    kept = remove_repeats(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
