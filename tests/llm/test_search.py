"""Ranked search equals its SQL statement, and has a defined result for odd rows."""

import os
import random

import duckdb
import numpy as np
import pytest

from tickerlake.llm import search


def sql_rows(base_dir):
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return sorted(con.sql(search.RANKED_DOCUMENTS_SQL).fetchall())


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_benchmark_documents_equal_sql(spark, size):
    base_dir = os.path.join(os.environ["TEST_DATA_DIR"], size)
    found = search.benchmark_documents(spark, base_dir)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == sql_rows(base_dir)


def test_blocks_and_odd_items(spark, texts, tmp_path):
    """Many blocks rank as one; items without terms and words inside longer ones match nothing."""
    odd = [(900, "BLUE-blue  blue\tblues ñandú7"), (901, "\x7fblue\x00river "), (902, None), (903, "?!")]
    docs = spark.createDataFrame(texts + odd, "doc_id long, text string").repartition(5)
    items = [(1, "Blue, river!"), (2, texts[5][1]), (3, "ñandú7 CAFÉ3"), (4, "lue"), (5, "..."), (6, None), (7, "")]
    asked = spark.createDataFrame(items, "item_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    asked.write.parquet(f"{tmp_path}/benchmark.parquet")
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tmp_path}/{name}.parquet/*.parquet')")
    expected = sorted(con.sql(search.RANKED_DOCUMENTS_SQL).fetchall())
    assert {row[0] for row in expected} == {1, 2, 3}
    for block_chars in (10_000, 40):
        assert sorted(map(tuple, search.ranked_documents(docs, asked, block_chars=block_chars).collect())) == expected


def test_only_the_best_are_kept():
    """Reducing in between changes nothing; equal scores go to the smaller id, null ids last."""
    source = random.Random(3)
    best = search.BestMatches(2, limit=3, pending_rows=5)
    added = [(source.choice([None, *range(50)]), [source.randrange(4), source.randrange(9)]) for _ in range(300)]
    for doc_id, scores in added:
        best.add(doc_id, np.array(scores))
    order = lambda item: sorted((-s[item], d is None, d or 0) for d, s in added if s[item])[:3]
    assert [tuple(row) for row in best.reduce().T.tolist()] == [(i, *row) for i in (0, 1) for row in order(i)]


def test_odd_rows_and_empty_tables(spark, odd_docs):
    items = spark.createDataFrame(
        [(1, "seven words", 0), (1, "twice", 0), (None, "long WORD", 0), (2, "absent", 0)],
        "item_id long, text string, score int",
    )
    found = search.ranked_documents(odd_docs, items).collect()
    ranked = {key: [row.doc_id for row in found if row.item_id == key] for key in (1, 2, None)}
    assert ranked == {1: [3, 3, 4], 2: [], None: [6]}
    assert search.ranked_documents(odd_docs.limit(0), items).count() == 0
    assert search.ranked_documents(odd_docs, items.limit(0)).count() == 0
