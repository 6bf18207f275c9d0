"""Runs equal those of a search over every start and period."""

import hashlib
import random

import numpy as np
import pytest

from tickerlake.llm import runs


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_words(source):
    """Few different words, some of them repeated as a group."""
    words = source.choices([b"a", b"b", b"c", b"dd"][: source.randrange(1, 5)], k=source.randrange(30))
    for _ in range(source.randrange(4)):
        group = source.choices([b"a", b"b", b"x", b"y", b"z"], k=source.randrange(1, 7))
        words += (group * source.randrange(1, 9))[source.randrange(3) :] + source.choices([b"q", b"a"], k=source.randrange(3))
    return words


@pytest.mark.parametrize("block", [4_000_000, 3])
def test_runs_equal_a_plain_search(block):
    source = random.Random(5)
    for _ in range(1_500):
        words = made_up_words(source)
        assert list(map(tuple, runs.find_runs(words, block).tolist())) == plain_runs(words), words


def test_long_texts():
    """Long texts of one word, of a long group and of a Fibonacci word stay quick."""
    assert runs.find_runs([b"a"] * 50_000).tolist() == [[0, 50_000, 1]]
    group = [str(i % 977).encode() for i in range(40_000)]
    assert runs.find_runs([b"x"] + group).tolist() == [[1, 40_000, 977]]
    short, long = [b"a"], [b"a", b"b"]
    while len(long) < 5_000:
        short, long = long, long + short
    assert runs.find_runs(long).tolist() == []


def test_collapsed_text_keeps_the_first_period():
    words = b"so we say no no no no no no and we say it and we say it and we say it and we say it and go".split()
    found = runs.find_runs(words)
    assert found.tolist() == [[3, 6, 1], [9, 17, 4]]
    assert b" ".join(runs.collapse(words, found)) == b"so we say no and we say it go"
    assert runs.collapse(words, np.zeros((0, 3), dtype=np.int64)) == words


def test_report_of_odd_rows(spark, odd_docs):
    found = {(row.doc_id, row.n_runs): row for row in runs.run_report(odd_docs).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    nothing = (1, 0, None, None, None, None, empty, empty)
    assert found[1, 0] == nothing and found[2, 0][1:] == nothing[1:] and found[5, 0][1:] == nothing[1:]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[6, 1] == (6, 1, 0, 60_000, 2, 30_000_000, digest("0,60000,2\n"), digest("long word"))
    assert found[None, 1][1:6] == (1, 0, 16, 2, 8_000)
    assert runs.run_report(odd_docs).count() == odd_docs.count()
    assert runs.run_report(odd_docs.limit(0)).count() == 0


def test_the_run_that_repeats_most(spark):
    """Equal ratios of length to period go to the first; a shorter period alone does not win."""
    rows = [(1, "a " * 6 + "b " + "c d " * 6 + "e " + "f " * 6), (2, "a " * 6 + "b " + "c d " * 7)]
    found = runs.run_report(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [row[1:6] for row in found] == [(3, 0, 6, 1, 6_000), (2, 7, 14, 2, 7_000)]
