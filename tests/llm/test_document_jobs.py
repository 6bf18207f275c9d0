"""The jobs over the documents table return the digests and folds that plain Python gives."""

import hashlib
import re
import zlib

import pytest

from tickerlake.llm import language_id, repeats, secrets, toxicity

PLAIN_SECRETS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 32),
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def documents(spark, small_dir):
    return {row.doc_id: row.text or "" for row in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}


def test_secret_counts_and_digests(spark, tmp_path, documents):
    # Credentials made up for the test, some too short to count.
    planted = [
        "password = hunter2hunter2", "API_KEY:'abc'", "token=" + "0f" * 20, "AKIA" + "Q7" * 6, "AKIAQ7", "é secret: " + "AKIA" + "Z9" * 8, "ab" * 16
    ]
    texts = {key: f"{text} {planted[key % 7]}\n{planted[key % 5]} {text[:40]}" for key, text in documents.items()}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {row.doc_id: tuple(row[1:5]) for row in secrets.document_secrets(spark, str(tmp_path)).collect()}
    expected = {}
    for key, text in texts.items():
        spans = [
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, pattern, group, least) in enumerate(PLAIN_SECRETS)
            for match in pattern.finditer(text)
            if len(match[group]) >= least
        ]
        counts = [sum(own == rank for _, own, _ in spans) for rank in range(3)]
        expected[key] = (*counts, sha256(",".join(name for _, _, name in sorted(spans))))
    assert found == expected
    assert all(any(row[rank] for row in expected.values()) for rank in range(3))


def test_digest_of_texts_without_repeats(spark, small_dir, documents):
    found = {row.doc_id: tuple(row[1:]) for row in repeats.documents_without_repeats(spark, small_dir).collect()}
    words = {key: [word for word in re.split(r"[\x20\x09-\x0D]+", text) if word] for key, text in sorted(documents.items())}
    seen, expected = {}, {}
    for key, own in words.items():
        gone = set()
        for start in range(len(own) - 12):
            if seen.setdefault(tuple(own[start : start + 13]), key) < key:
                gone.update(range(start, start + 13))
        expected[key] = (len(own), len(gone), sha256(" ".join(word for at, word in enumerate(own) if at not in gone)))
    assert found == expected and any(removed for _, removed, _ in expected.values())


@pytest.mark.parametrize("job,folds,fold", [(toxicity.document_toxicity, 5, 0), (language_id.document_languages, 3, 1)])
def test_held_out_documents(spark, small_dir, documents, job, folds, fold):
    found = job(spark, small_dir).collect()
    assert {row.doc_id: row.held_out for row in found} == {key: zlib.crc32(str(key).encode()) % folds == fold for key in documents}
    assert len(found) == len(documents) and all(0 <= row.score <= 1 for row in found)
