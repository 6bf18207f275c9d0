"""Classifiers tell held-out texts apart, and neighbour search finds nearly all true neighbours."""

import random

import numpy as np

from tickerlake.llm import language_id, neighbours, toxicity

SYLLABLES = {"aa": ["ka", "to", "ri", "mu"], "bb": ["sch", "ung", "eit", "ver"], "cc": ["ño", "ción", "lla", "que"]}


def made_up_text(source, lang, words):
    return " ".join("".join(source.choices(SYLLABLES[lang], k=source.randint(1, 3))) for _ in range(words))


def test_languages_of_held_out_texts(spark):
    source = random.Random(1)
    rows = [(i, made_up_text(source, lang, source.randint(3, 60)), lang) for i, lang in enumerate(list(SYLLABLES) * 80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_centroids(docs.where("doc_id % 5 <> 0"))
    found = {row.doc_id: row for row in language_id.predict_languages(docs, model).collect()}
    assert all(found[key].lang_pred == lang and not found[key].rejected for key, _, lang in rows)
    foreign = spark.createDataFrame([(1, "Жираф ест листья", None), (2, "12 34", None)], docs.schema)
    assert [row.rejected for row in language_id.predict_languages(foreign, model).collect()] == [True, True]
    assert language_id.drop_unidentified(docs.union(foreign), model).count() == len(rows)


def test_long_texts_of_an_unlearned_language_are_rejected(spark):
    """The made-up unlearned language shares its script and some syllables with those learned."""
    source = random.Random(2)
    rows = [(i, made_up_text(source, lang, source.choice([1, 8, 60, 900])), lang) for i, lang in enumerate(list(SYLLABLES) * 80)]
    model = language_id.fit_centroids(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    unlearned = ["pel", "dor", "win", "ka", "to", "ung"]
    for words in (200, 1_000):
        text = " ".join("".join(source.choices(unlearned, k=source.randint(1, 3))) for _ in range(words))
        assert model.predict(text)[2], model.predict(text)
    for lang in SYLLABLES:
        for words in (1, 2, 3, 5, 2_000):
            assert not model.predict(made_up_text(source, lang, words))[2]


def test_copies_do_not_crowd_out_other_texts(spark):
    source = random.Random(3)
    rows = [(made_up_text(source, lang, 30), lang) for lang in SYLLABLES for _ in range(40)]
    copies = [(made_up_text(source, lang, 30), lang) for lang in SYLLABLES] * 3_000
    labelled = spark.createDataFrame(rows + copies, "text string, lang string")
    model = language_id.fit_centroids(labelled, per_language=50)
    assert set(model.languages) == set(SYLLABLES)
    alone = language_id.fit_centroids(labelled.distinct(), per_language=50)
    assert np.allclose(model.idf, alone.idf) and np.allclose(model.vectors, alone.vectors, atol=1e-5)


def test_languages_of_odd_rows(odd_docs):
    model = language_id.fit_centroids(odd_docs)
    found = language_id.predict_languages(odd_docs, model).collect()
    assert len(found) == odd_docs.count()
    assert {row.lang_pred for row in found if row.doc_id in (1, 2, 5)} == {"und"}
    assert [model.predict(text)[0] for text in ("²", "½ ① 7 _", "...")] == ["und"] * 3
    unlearned = language_id.fit_centroids(odd_docs.limit(0))
    assert {row.lang_pred for row in language_id.predict_languages(odd_docs, unlearned).collect()} == {"und"}


def test_toxicity_learns_pairs_of_terms(spark):
    """A made-up insult counts only next to a made-up group name."""
    source = random.Random(5)
    rows = []
    for key in range(1200):
        insult, group = source.random() < 0.5, source.random() < 0.5
        terms = made_up_text(source, "aa", 12).split() + ["blorb"] * insult + ["zindari"] * group
        source.shuffle(terms)
        rows.append((key, " ".join(terms), int(insult and group)))
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    train = table.where("doc_id % 5 <> 0")
    machine = toxicity.fit_machine(train, train.select("doc_id", "label"), terms=50)
    scores = dict(toxicity.score_texts(table, machine).collect())
    held_out = [(scores[key] >= 0.5) == bool(label) for key, _, label in rows if key % 5 == 0]
    assert np.mean(held_out) > 0.98


def test_toxicity_of_odd_rows(spark, odd_docs):
    labels = spark.createDataFrame([(3, 1), (4, 0), (6, 0), (None, 1), (1, None)], "doc_id long, label int")
    for own in (labels, labels.where("label = 0"), labels.limit(0)):
        found = toxicity.score_texts(odd_docs, toxicity.fit_machine(odd_docs, own)).collect()
        assert len(found) == odd_docs.count() and all(0 <= row.score <= 1 for row in found)


def test_neighbours_reach_recall(spark):
    source = np.random.default_rng(8)
    points = source.normal(size=(3000, 32)).astype(np.float32)
    points[100:400] = points[100]
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(points)], "vec_id long, embedding array<float>")
    asked = table.where("vec_id % 20 = 0")
    found = neighbours.nearest_neighbours(table, asked, block_rows=500, query_block=60).toPandas()
    hits = total = 0
    for key, own in found.groupby("query_id"):
        own = own.sort_values("rank")
        exact = points.astype(float) @ points[key].astype(float)
        assert np.allclose(own.score, exact[own.vec_id]) and key not in set(own.vec_id)
        assert own["rank"].tolist() == list(range(1, 21))
        exact[key] = -np.inf
        best = np.lexsort((np.arange(len(points)), -exact.round(9)))[:20]
        hits, total = hits + len(set(best) & set(own.vec_id)), total + 20
    assert total == 20 * asked.count() and hits / total >= 0.95


def test_neighbours_of_odd_vectors(spark):
    rows = [
        (1, [1.0, 0.0]), (2, [2.0, 0.0]), (2, [2.0, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [None, 1.0]),
        (6, [float("nan"), 1.0]), (7, [float("inf"), 1.0]), (8, [1.0, 2.0, 3.0]), (None, [1.0, 1.0]), (9, [1.0, 0.0]),
    ]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "vec_id as list", "vec_id as score")
    found = neighbours.nearest_neighbours(table, table).collect()
    lists = {}
    for row in sorted(found, key=lambda r: (r.query_id, r.rank)):
        lists.setdefault(row.query_id, []).append((row.vec_id, row.score))
    assert lists == {1: [(2, 2.0), (2, 2.0), (9, 1.0)], 2: [(1, 2.0), (9, 2.0)], 9: [(2, 2.0), (2, 2.0), (1, 1.0)]}
    assert neighbours.nearest_neighbours(table.limit(0), table).count() == 0
    assert neighbours.nearest_neighbours(table, table.limit(0)).count() == 0
