"""Duplicate, repeat and benchmark searches equal brute force over all pairs."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerlake.llm import components, decontamination, repeats, similarity


def words(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()


def shingles(text, size=5):
    own = words(text)
    return {tuple(own[i : i + size]) for i in range(max(1, len(own) - size + 1))} if own else set()


def smallest_reachable(ids, links):
    found = {key: key for key in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(found[a], found[b])
            changed |= found[a] != least or found[b] != least
            found[a] = found[b] = least
    return found


def expected_components(docs):
    sets = {key: shingles(text) for key, text in docs}
    alike = lambda a, b: a and b and 100 * len(a & b) >= 80 * len(a | b)
    return smallest_reachable(sets, [(a, b) for a in sets for b in sets if a < b and alike(sets[a], sets[b])])


@pytest.mark.parametrize("block_rows", [4_000, 2])
def test_groups_equal_all_pairs(spark, texts, block_rows):
    edited = texts[10][1].split()
    near = [(500 + i, " ".join(edited[:i] + ["new"] + edited[i:])) for i in range(0, len(edited), 4)]
    docs = texts + near
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    found = similarity.similar_documents(table, block_rows=block_rows).collect()
    assert {row.doc_id: row.component_id for row in found} == expected_components(docs)
    assert {row.doc_id: row.n_shingles for row in found} == {key: len(shingles(text)) for key, text in docs}


def test_common_hashes_bring_texts_together_only_if_little_else_does(spark, texts):
    line = " ".join(f"line{i}" for i in range(12))
    common = similarity.shingle_set(line, 5)
    keys = lambda text: set(np.array(similarity.sketch(0, text, 80, common)[3], np.int64).view(np.uint64).tolist())
    own = " ".join(f"own{i}" for i in range(200))
    # A common part of 8 in 208 shingles takes one hash more than sixteen.
    assert len(keys(f"{own} {line}")) == 17 and not keys(f"{own} {line}") & set(common.tolist())
    assert keys(line) & set(common.tolist())
    docs = [(key, f"{text} {line}") for key, text in texts]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    found = similarity.similar_documents(table, common_sets=3).collect()
    assert {row.doc_id: row.component_id for row in found} == expected_components(docs)


def test_near_copies_with_a_rarer_passage_are_linked(spark):
    """Half of the smallest hashes of a near copy come from a passage that fewer documents have."""
    source = random.Random(6)
    base = [f"base{i}" for i in range(100)]
    keys = lambda own: set(similarity.sketch(0, " ".join(own), 80)[3])
    while True:
        passage = [f"passage{source.random()}" for _ in range(22)]
        if len(keys(base + passage) - keys(base)) >= 8:
            break
    near = [base + passage] + [base + [f"end{i}"] for i in range(6)]
    others = [[f"other{i}x{j}" for j in range(20)] + base[-4:] + passage for i in range(2)]
    docs = [(key, " ".join(own)) for key, own in enumerate(near + others)]
    found = similarity.similar_documents(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {row.doc_id: row.component_id for row in found} == expected_components(docs) == dict.fromkeys(range(7), 0) | {7: 7, 8: 8}


def test_very_long_texts_at_the_threshold(spark):
    """Texts of 200,000 words link when exactly enough shingles are shared, and not with one fewer."""
    size = 199_996
    enough = -(-160 * size // 180)
    docs = []
    for number, shared in enumerate((enough, enough - 1)):
        own = [f"{number}a{i}" for i in range(size + 4)]
        other = own[: shared + 4] + [f"{number}b{i}" for i in range(size - shared)]
        docs += [(2 * number, " ".join(own)), (2 * number + 1, " ".join(other))]
    found = similarity.similar_documents(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == {
        0: (size, 0), 1: (size, 0), 2: (size, 2), 3: (size, 3)
    }


def test_groups_of_odd_rows(odd_docs):
    found = similarity.similar_documents(odd_docs)
    rows = {(row.doc_id, row.component_id) for row in found.collect()}
    assert found.count() == odd_docs.count()
    assert rows == {(1, 1), (2, 2), (3, 3), (4, 3), (None, None), (5, 5), (6, 6)}
    kept = similarity.one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(row.doc_id or 0 for row in kept.collect()) == [0, 0, 1, 2, 3, 5, 6]
    assert similarity.similar_documents(odd_docs.limit(0)).count() == 0


def test_links_in_one_group_equal_all_pairs():
    source = np.random.default_rng(2)
    base = source.integers(0, 1 << 32, 60, dtype=np.uint32)
    sets = [np.unique(np.where(source.random(60) < source.random() / 4, source.integers(0, 1 << 32, 60, dtype=np.uint32), base)) for _ in range(80)]
    ids = list(range(80))
    alike = lambda a, b: 100 * len(set(a) & set(b)) >= 80 * len(set(a) | set(b))
    pairs = [(a, b) for a in ids for b in ids if a < b and alike(sets[a].tolist(), sets[b].tolist())]
    links = list(similarity.group_links(ids, [0] * 80, sets, 80))
    assert set(map(lambda p: tuple(sorted(p)), links)) <= set(pairs)
    assert smallest_reachable(ids, links) == smallest_reachable(ids, pairs)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (300, 299)]
    found = components.components(spark.createDataFrame(links, "a long, b long")).collect()
    nodes = {n for link in links for n in link}
    expected = smallest_reachable(nodes, links)
    assert {row.node: row.component for row in found} == {n: c for n, c in expected.items() if n != c}
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0


def expected_kept(docs, length):
    first, kept = {}, {}
    for key, text in sorted(docs):
        own = (text or "").encode().split()
        covered = [False] * len(own)
        for i in range(len(own) - length + 1):
            if first.setdefault(tuple(own[i : i + length]), key) < key:
                covered[i : i + length] = [True] * length
        kept[key] = (len(own), sum(covered), b" ".join(w for w, gone in zip(own, covered) if not gone).decode())
    return kept


@pytest.mark.parametrize("length", [3, 13, 18])
def test_repeats_equal_plain_search(spark, texts, length):
    table = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    for batch_windows in (1, 300, 10**6):
        found = repeats.remove_repeats(table, length, batch_windows).collect()
        assert {row.doc_id: tuple(row[1:]) for row in found} == expected_kept(texts, length)


def test_a_passage_in_every_document_meets_once_per_batch():
    passage = np.arange(5, dtype=np.uint64)
    batches = repeats.seen_windows(((key, passage) for key in range(1_000, 0, -1)), 2_500)
    open_rows = [batch.to_pandas().query(f"state != {repeats.LATER}") for batch in batches]
    assert [sorted(rows.window) for rows in open_rows] == [[0, 1, 2, 3, 4]] * 2
    assert [set(rows.doc_id) for rows in open_rows] == [{501}, {1}]


def test_repeats_of_odd_rows(odd_docs):
    found = repeats.remove_repeats(odd_docs)
    rows = {(row.doc_id, row.n_words, row.n_removed) for row in found.collect()}
    assert found.count() == odd_docs.count()
    assert rows == {
        (1, 0, 0), (2, 0, 0), (3, 14, 0), (3, 6, 0), (4, 14, 14), (None, 16, 0), (None, 0, 0), (5, 0, 0), (6, 60_000, 0)
    }
    assert repeats.remove_repeats(odd_docs.limit(0)).count() == 0


def test_benchmark_items_equal_plain_containment(spark, texts):
    items = [(1, texts[3][1]), (2, " ".join(texts[20][1].split()[:40])), (3, "never seen words in any text"), (4, "two words"), (5, None), (6, "One two three"), (7, " \n")]
    host = [(900, f"{texts[1][1]} {items[1][1].upper()} {texts[2][1]}"), (901, None)]
    docs = spark.createDataFrame(texts + host, "doc_id long, text string")
    table = spark.createDataFrame(items + items[:1], "item_id long, text string")
    expected = {
        (key, item)
        for key, text in texts + host
        for item, wanted in items
        if words(wanted) and len(shingles(wanted) & shingles(text)) >= 0.8 * len(shingles(wanted))
    }
    assert {item for _, item in expected} == {1, 2, 6}
    for pass_chars in (10**6, 100):
        found = decontamination.find_items(docs, table, pass_chars=pass_chars).collect()
        assert sorted((row.doc_id, row.item_id) for row in found) == sorted(expected)
    clean = decontamination.drop_contaminated(docs, table, pass_chars=100)
    assert {row.doc_id for row in clean.collect()} == {key for key, _ in texts + host} - {key for key, _ in expected}


def test_every_document_with_a_short_item_is_found():
    source = random.Random(9)
    items = [(1, "one item of five words"), (2, "another item that has seven words"), (3, " ".join(f"long{i}" for i in range(40)))]
    for wanted in (items, items[:1]):
        index = decontamination.index_items(wanted, 0.8)
        for _ in range(2_000):
            around = [" ".join(str(source.random()) for _ in range(20)) for _ in range(2)]
            assert index.matches(f"{around[0]} {items[0][1]} {around[1]}") == [(1, 1.0)]


def test_benchmark_search_of_odd_rows(spark, odd_docs):
    items = spark.createDataFrame([(8, "same words in a row of seven words that are repeated")], "item_id long, text string")
    assert sorted(row.doc_id for row in decontamination.find_items(odd_docs, items).collect()) == [3, 3, 4]
    assert decontamination.drop_contaminated(odd_docs, items).count() == odd_docs.count() - 3
    assert decontamination.find_items(odd_docs, items.limit(0)).count() == 0
    assert decontamination.find_items(odd_docs.limit(0), items).count() == 0
    assert decontamination.drop_contaminated(odd_docs, items.limit(0)).where(F.lit(True)).count() == odd_docs.count()
