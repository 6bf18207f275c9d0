"""Passages that repeat themselves: runs of one group of words at least four times in a row.

A run is a stretch of words in which words one period apart are equal and
which no neighbouring word extends.  Each text is searched with the suffix
array of its words: suffixes that share exactly their first ``d`` words and
start ``d`` words apart begin a square whose next word breaks the period.
Moving such a square to the left as far as the words allow gives the run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.texts import rows, utf8

LEAST_TIMES = 4
LEAST_WORDS = 6
RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RUN_SCHEMA = pa.schema([("doc_id", pa.int64()), ("runs", pa.list_(RUN_TYPE)), ("collapsed", pa.string())])


def repeatable_words(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the words that can lie in a run, and their positions in the text.

    Every word of a run occurs in it at least four times.  Stretches of such
    words are kept when long enough; between two of them stands a number that
    occurs once, so no run crosses the gap.
    """
    codes = {word: code for code, word in enumerate(dict.fromkeys(words))}
    numbers = np.fromiter(map(codes.__getitem__, words), dtype=np.int64, count=len(words))
    often = np.concatenate([[False], np.bincount(numbers)[numbers] >= LEAST_TIMES, [False]])
    edges = np.flatnonzero(often[1:] != often[:-1]).reshape(-1, 2)
    edges = edges[edges[:, 1] - edges[:, 0] >= LEAST_WORDS]
    sizes = edges[:, 1] - edges[:, 0] + 1
    at = np.arange(sizes.sum()) + np.repeat(edges[:, 0] - np.cumsum(sizes) + sizes, sizes)
    gaps = np.cumsum(sizes) - 1
    kept = np.append(numbers, 0)[at]
    kept[gaps] = len(codes) + np.arange(len(gaps))
    return kept, at


def window_names(numbers: np.ndarray) -> list[np.ndarray]:
    """Names of the windows of 1, 2, 4, ... words at each position, in the order of their words.

    The last level has no equal names: it ranks the suffixes.
    """
    levels = [np.unique(numbers, return_inverse=True)[1]]
    width, size = 1, len(numbers)
    while levels[-1].max() < size - 1:
        following = np.zeros(size, dtype=np.int64)
        following[: size - width] = levels[-1][width:] + 1
        levels.append(np.unique(levels[-1] * (size + 1) + following, return_inverse=True)[1])
        width *= 2
    return levels


def shared_length(levels: list[np.ndarray], left: np.ndarray, right: np.ndarray, backward: bool = False) -> np.ndarray:
    """How many words agree from ``left`` and ``right`` (> left) on, or before them if ``backward``."""
    shared = np.zeros(len(left), dtype=np.int64)
    size = len(levels[0])
    for level in range(len(levels) - 2, -1, -1):
        step = -shared - (1 << level) if backward else shared
        inside = (left + step >= 0) & (right + step < size)
        agree = levels[level][np.where(inside, left + step, 0)] == levels[level][np.where(inside, right + step, 0)]
        shared += (inside & agree) << level
    return shared


def split_bounds(common: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For each border between neighbouring suffixes, the nearest border before it that shares
    no more words, and the nearest after it that shares fewer."""
    before, after = [0] * len(common), [len(common)] * len(common)
    open_borders: list[int] = []
    for border, depth in enumerate(common):
        while open_borders and common[open_borders[-1]] > depth:
            after[open_borders.pop()] = border
        before[border] = open_borders[-1] if open_borders else 0
        open_borders.append(border)
    return np.array(before), np.array(after)


def find_runs(words: list[bytes], block: int = 4_000_000) -> np.ndarray:
    """Rows of start, length and smallest period of all runs, by start, then period."""
    numbers, at = repeatable_words(words)
    if len(numbers) == 0:
        return np.zeros((0, 3), dtype=np.int64)
    levels = window_names(numbers)
    rank = levels[-1]
    suffix = np.empty_like(rank)
    suffix[rank] = np.arange(len(rank))
    low, high = np.minimum(suffix[:-1], suffix[1:]), np.maximum(suffix[:-1], suffix[1:])
    common = np.concatenate([[0], shared_length(levels, low, high)])
    before, after = split_bounds(common.tolist())
    borders = np.flatnonzero(common)
    smaller = np.minimum(borders - before[borders], after[borders] - borders)
    found = []
    for part in np.split(borders, np.flatnonzero(np.diff(np.cumsum(smaller) // block)) + 1):
        found.append(_runs_of_borders(levels, suffix, common, before, after, part))
    runs = np.concatenate(found)
    runs = runs[np.lexsort(runs.T[[2, 1, 0]])]
    # Multiples of the smallest period give the same stretch again.
    first = np.ones(len(runs), dtype=bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    runs[:, 0] = at[runs[:, 0]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _runs_of_borders(
    levels: list[np.ndarray],
    suffix: np.ndarray,
    common: np.ndarray,
    before: np.ndarray,
    after: np.ndarray,
    borders: np.ndarray,
) -> np.ndarray:
    """Runs whose last square starts suffixes on both sides of one of the ``borders``.

    Only the smaller side is walked; each of its suffixes looks for its partner,
    one depth further on or back, among the ranks of the other side.
    """
    start, end = before[borders], after[borders]
    on_left = borders - start <= end - borders
    sizes = np.where(on_left, borders - start, end - borders)
    walked = np.arange(sizes.sum()) + np.repeat(np.where(on_left, start, borders) - np.cumsum(sizes) + sizes, sizes)
    depth = np.repeat(common[borders], sizes)
    other_start = np.repeat(np.where(on_left, borders, start), sizes)
    other_end = np.repeat(np.where(on_left, end, borders), sizes)
    own, rank, size = suffix[walked], levels[-1], len(suffix)
    squares, periods = [], []
    for partner in (own + depth, own - depth):
        inside = (partner >= 0) & (partner < size)
        place = rank[np.where(inside, partner, 0)]
        pair = inside & (place >= other_start) & (place < other_end)
        squares.append(np.minimum(own, partner)[pair])
        periods.append(depth[pair])
    square, period = np.concatenate(squares), np.concatenate(periods)
    moved = shared_length(levels, square, square + period, backward=True)
    runs = np.stack([square - moved, moved + 2 * period, period], axis=1)
    return runs[runs[:, 1] >= np.maximum(LEAST_WORDS, LEAST_TIMES * period)]


def collapse(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words without those that a run repeats: all but each run's first period."""
    if len(runs) == 0:
        return words
    change = np.bincount(runs[:, 0] + runs[:, 2], minlength=len(words) + 1)
    change = change - np.bincount(runs[:, 0] + runs[:, 1], minlength=len(words) + 1)
    return [words[at] for at in np.flatnonzero(np.cumsum(change)[:-1] == 0)]


def repeating_passages(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, runs and collapsed.

    ``runs`` holds each run's start (number of its first word, from 0), length
    and period in words, by start, then period; ``collapsed`` is the text's
    words joined by one space, without the repeats of any run.  Null and empty
    texts have no runs and collapse to an empty text.  Null and repeated ids
    keep their rows; other columns are not read.
    """

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, text in rows([batch]):
                words = utf8(text or "").split()
                runs = find_runs(words)
                fields = [dict(zip(("start", "length", "period"), run)) for run in runs.tolist()]
                found.append((doc_id, fields, b" ".join(collapse(words, runs)).decode("utf-8", "surrogatepass")))
            columns = [pa.array(values, field.type) for values, field in zip(zip(*found), RUN_SCHEMA)]
            if found:
                yield pa.RecordBatch.from_arrays(columns, schema=RUN_SCHEMA)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )


def run_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: its number of runs, the run that repeats most, and digests of the result.

    The run shown has the greatest ratio of length to period; equal ones go by
    start, then period.  Texts without runs have nulls there.
    """
    most = F.expr(
        "aggregate(runs, cast(null AS struct<start: long, length: long, period: long>), (best, run) -> "
        "CASE WHEN best IS NULL OR run.length * best.period > best.length * run.period THEN run ELSE best END)"
    )
    lines = F.expr("array_join(transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n')), '')")
    return (
        repeating_passages(docs)
        .withColumn("most", most)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "most.start",
            "most.length",
            "most.period",
            F.expr("1000 * most.length div most.period").alias("exponent_milli"),
            F.sha2(lines, 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
