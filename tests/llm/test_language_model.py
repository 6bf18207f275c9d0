"""Texts get the probability of a plain double loop, and the recurrent model learns."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tickerlake.llm import language_model, recurrent
from tickerlake.llm.recurrent import RecurrentModel


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def test_slopes_equal_small_differences():
    """Truncation aside, the backward pass gives the slopes of the summed log-probabilities."""
    source = np.random.default_rng(2)
    model = RecurrentModel(np.arange(9, 0, -1.0), 5, size=3)
    model = RecurrentModel(*model.counts, 3, source.normal(0, 0.6, len(model.values)))
    targets = source.integers(0, 11, (7, 2)).clip(max=9)
    before = np.concatenate([np.zeros((1, 2), dtype=int), targets[:-1]])
    slopes = np.zeros_like(model.values)
    model._window(before, targets, np.zeros((2, 3)), model.views(slopes))

    def total(values):
        other = RecurrentModel(*model.counts, 3, values)
        texts = []
        for lane in targets.T:
            ends = np.flatnonzero(lane == 0) + 1
            texts += [part for part in np.split(lane, ends) if len(part)]
        return other.score(texts).sum()

    for at in source.choice(len(slopes), 60, replace=False):
        step = np.zeros_like(model.values)
        step[at] = 1e-4
        assert math.isclose((total(model.values + step) - total(model.values - step)) / 2e-4, slopes[at], abs_tol=1e-5)


def test_next_word_probabilities_add_up_to_one():
    model = RecurrentModel(np.arange(7, 0, -1.0), 5, size=4)
    model.learn(np.tile([1, 2, 3, 0, 4, 9, 0], 200), updates=20)
    before = np.array([3, 5], dtype=np.int64)
    alone = model.score([before])[0]
    assert math.isclose(sum(math.exp(model.score([np.append(before, word)])[0] - alone) for word in range(8)), 1, abs_tol=1e-5)


def test_state_is_carried_to_the_end_of_long_texts():
    """Windows and neighbours of other lengths change nothing."""
    model = RecurrentModel(np.arange(9, 0, -1.0), 5, size=4)
    source = np.random.default_rng(4)
    texts = [source.integers(0, 12, size) for size in (1, 300, 33, 32, 31, 64, 2)]
    plain = [model.score([text], steps=1_000)[0] for text in texts]
    assert np.allclose(model.score(texts, lanes=3, steps=8), plain, atol=1e-3)


def test_words_of_all_classes_share_one_softmax(monkeypatch):
    """The output layer does the work per class once for all classes, and long input in few calls."""
    calls = []
    plain = recurrent._log_softmax
    monkeypatch.setattr(recurrent, "_log_softmax", lambda *given: calls.append(len(given[1])) or plain(*given))
    model = RecurrentModel(np.arange(400, 0, -1.0), 5, size=4)
    words = np.random.default_rng(5).integers(0, 401, 4_000)
    alone = sum(model.score([text])[0] for text in np.split(words, 40))
    calls.clear()
    assert math.isclose(model.score(np.split(words, 40)).sum(), alone, rel_tol=1e-5)
    assert len(calls) == 2


def test_words_of_many_texts_are_found_together():
    """One array holds them all, unless the texts are large; each word keeps its text."""
    texts = ["Ab  cD\x0b", None, " \u00c9a\x1cB\u00a0c\n", "", "x", " ", "a\tB a"]
    plain = [(token.encode(), number) for number, text in enumerate(texts) for token in tokens(text)[:-1]]
    for most_bytes, parts in ((1_000, 1), (4, 5)):
        found = list(language_model.text_words(pa.array(texts), most_bytes))
        assert [pair for words, owners in found for pair in zip(words.to_pylist(), owners.tolist())] == plain
        assert len([words for words, _ in found if len(words)]) <= parts


def test_scores_equal_plain_counts(spark, texts):
    """Few common words, so that most counts come by the join."""
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    scored = language_model.score_texts(docs, F.col("doc_id") % 3 != 0, own_words=20, common_words=60)
    seen = Counter(token for key, text in texts if key % 3 for token in tokens(text))
    total = sum(seen.values())
    chance = lambda token: math.log10((seen[token] + 0.1) / (total + 0.1 * (len(seen) + 1)))
    found = {row.doc_id: row for row in scored.collect()}
    assert len(found) == len(texts)
    for key, text in texts:
        own = tokens(text)
        row = found[key]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(seen[t] > 0 for t in own), total)
        assert math.isclose(row.base_score, sum(map(chance, own)), rel_tol=1e-9)
        assert math.isfinite(row.score) and row.score < 0


def test_word_order_is_learned(spark):
    """Unseen texts of the learned order are likelier than by frequency, and than in another order."""
    source = random.Random(8)
    names = [f"name{i}" for i in range(12)]
    line = lambda: f"{source.choice(names)} likes {source.choice(names)} and not {source.choice(names)} ."
    docs = [(key, " ".join(line() for _ in range(40))) for key in range(400)]
    shuffled = [(key + 1_000, " ".join(source.sample(text.split(), 280))) for key, text in docs[:20]]
    table = spark.createDataFrame(docs + shuffled, "doc_id long, text string").repartition(2)
    learns = (F.col("doc_id") >= 20) & (F.col("doc_id") < 1_000)
    found = {row.doc_id: row for row in language_model.score_texts(table, learns, share=1.0).collect()}
    for key in range(20):
        assert found[key].score > 0.8 * found[key].base_score
        assert found[key].score > found[key + 1_000].score


def test_every_training_text_is_learned_from(spark, texts, monkeypatch):
    learned_tokens = []

    def noted(learned):
        learned_tokens.append(learned.where("part = 0").agg(F.sum("tokens")).first()[0] or 0)
        return average_weights(learned)

    average_weights = language_model.average_weights
    monkeypatch.setattr(language_model, "average_weights", noted)
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    language_model.score_texts(docs, F.lit(True))
    assert sum(learned_tokens) == sum(len(tokens(text)) for _, text in texts)


def test_odd_rows_and_empty_tables(spark, odd_docs):
    found = language_model.score_texts(odd_docs, F.lit(True))
    assert sorted(row.n_tokens for row in found.collect()) == [1, 1, 1, 1, 7, 15, 15, 15, 17, 60_001]
    assert language_model.score_texts(odd_docs.limit(0), F.lit(True)).count() == 0
    unlearned = language_model.score_texts(odd_docs, F.lit(False)).collect()
    assert len(unlearned) == 10 and {row.n_known for row in unlearned} == {0}
