import random

import pytest

WORDS = ["the", "of", "run", "blue", "stone", "Café", "ñandú", "x1", "river", "seven", "lamp", "quiet"]


def random_text(source: random.Random, words: int) -> str:
    return " ".join(source.choice(WORDS) + str(source.randrange(60)) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> list[tuple[int, str]]:
    """Made-up documents: copies, near copies, shared passages and short texts."""
    source = random.Random(4)
    docs = [random_text(source, source.randrange(1, 120)) for _ in range(60)]
    passage = random_text(source, 20)
    docs += [docs[3], docs[3], docs[7] + " tail"]
    docs += [f"{random_text(source, 30)} {passage} {random_text(source, 9)}" for _ in range(5)]
    docs += ["one", "one two three", "ONE two THREE", ""]
    return list(enumerate(docs, 1))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, repeated rows and ids, a very long text, and columns named like the operators' own."""
    rows = [
        (1, None, "a"),
        (2, "", "b"),
        (3, "same words in a row of seven words that are repeated here twice over", None),
        (3, "same words in a row of seven words that are repeated here twice over", None),
        (3, "another text with the same id", "c"),
        (4, "same words in a row of seven words that are repeated here twice over", "d"),
        (None, "no id " * 8, "e"),
        (None, None, None),
        (5, " \t\n ", "f"),
        (6, "long word " * 30_000, "g"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    clashing = ["key", "keys", "set_id", "lists", "windows", "start", "score", "sets", "row", "component", "label", "n"]
    return docs.selectExpr("*", *(f"lang as {name}" for name in clashing))
