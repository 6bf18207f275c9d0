"""Helpers shared by the text operators: slices, words and hashes of word windows.

A word is a maximal run of characters other than ASCII white space
(``[^\\x20\\x09-\\x0D]+``), which is what ``bytes.split()`` yields.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_CHARS = 1 << 20
_BETWEEN_WORDS = re.compile(r"(?<=\S)(?= \S)")
_TO_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_MIX_A = np.uint64(0x9E3779B97F4A7C15)
_MIX_B = np.uint64(0xBF58476D1CE4E5B9)


def slices(text: str, size: int = SLICE_CHARS) -> Iterator[str]:
    """The text in slices of about ``size`` characters, cut before a space between two words.

    Keeps the word lists of very long texts small.  A text without such a
    space after ``size`` characters stays in one slice.
    """
    start = 0
    while len(text) - start > size:
        cut = _BETWEEN_WORDS.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches as tuples, one Python row at a time."""
    for batch in batches:
        for values in zip(*batch.columns):
            yield tuple(value.as_py() for value in values)


def emit(schema: pa.Schema, found: Iterable[tuple], size: int = 8192) -> Iterator[pa.RecordBatch]:
    """Arrow batches of at most ``size`` rows from tuples in schema order."""
    buffer: list[tuple] = []
    for row in found:
        buffer.append(row)
        if len(buffer) == size:
            yield _batch(schema, buffer)
            buffer = []
    if buffer:
        yield _batch(schema, buffer)


def _batch(schema: pa.Schema, buffer: list[tuple]) -> pa.RecordBatch:
    columns = [pa.array(values, field.type) for values, field in zip(zip(*buffer), schema)]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def utf8(text: str) -> bytes:
    return text.encode("utf-8", "surrogatepass")


def word_hashes(text: str | None, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word, in order; ``lower`` folds A-Z first."""
    data = utf8(text or "")
    if lower:
        data = data.translate(_TO_LOWER)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, data.split()), dtype=np.uint64)


def join_windows(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of windows made of a left and a right part, order-sensitive."""
    mixed = (left * _MIX_A) ^ (right + (left >> np.uint64(29)))
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _MIX_B
    return mixed ^ (mixed >> np.uint64(31))


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every window of ``length`` consecutive words, by their first word.

    Windows double in length until they reach ``length``; the last step
    overlaps the two halves when ``length`` is not a power of two.
    """
    if len(words) < length:
        return words[:0]
    hashes, covered = words, 1
    while covered < length:
        step = min(covered, length - covered)
        hashes = join_windows(hashes[: len(hashes) - step], hashes[step:])
        covered += step
    return hashes


def shingle_set(text: str | None, size: int, lower: bool = True) -> np.ndarray:
    """Sorted distinct hashes of the text's ``size``-word shingles.

    A text of fewer words is one shingle, its whole sequence; one without
    words has none.
    """
    words = word_hashes(text, lower)
    if len(words) == 0:
        return words
    return np.unique(window_hashes(words, min(size, len(words))))


def row_share(*columns: str) -> Column:
    """A number from 0 to 1 fixed by the row's values, for repeatable bounded samples."""
    return F.pmod(F.xxhash64(*columns), F.lit(1_000_003)) / 1_000_003
