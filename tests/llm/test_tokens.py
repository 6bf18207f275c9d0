"""Token counts and packing give what the tokenizer libraries give for whole texts."""

import os
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tickerlake.llm import packing, token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
MODEL = os.path.join(FOLDER, "piece_bpe_32k.model")
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
# Made up to hold marks and spaces that tokenizers treat apart.
SPACED = ["", " ", "  a  b ", "a\n \n b", "▁a ▁", "<s> a </s>", "don't\t x", "a   b", "é😀 日本", "x<|endoftext|> y", "\x1c \x85"]


@pytest.mark.parametrize("slice_chars", [3, 1 << 20])
def test_token_lengths_equal_library(monkeypatch, slice_chars, texts):
    monkeypatch.setattr("tickerlake.llm.texts.slices.__defaults__", (slice_chars,))
    with open(MODEL, "rb") as file:
        table = token_counts.TokenLengths(file.read(), {"the": 1}, cache_size=10)
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for text in SPACED + [text for _, text in texts]:
        assert table.count(text) == len(library.encode(text)), repr(text)


def test_token_counts_of_odd_rows(odd_docs):
    found = token_counts.token_counts(odd_docs, MODEL, token_limit=1000).collect()
    assert len(found) == odd_docs.count()
    assert {(r.n_bytes, r.n_tokens) for r in found if r.doc_id in (1, 2)} == {(0, 0)}
    assert [r.doc_id for r in found if r.over_limit] == [6]
    assert token_counts.token_counts(odd_docs.limit(0), MODEL).count() == 0


def test_frequent_words_come_without_a_shuffle(spark, capsys):
    docs = spark.createDataFrame([("river stone river",), ("stone river",), ("",), (None,)], "text string")
    assert token_counts.frequent_pre_tokens(docs, 1, 4) == ["river"]
    token_counts.token_counts(docs.selectExpr("1L as doc_id", "text"), MODEL).explain()
    assert "Exchange" not in capsys.readouterr().out


def expected_ids(text):
    library = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    return library.encode(text or "", add_special_tokens=False).ids + [1]


@pytest.mark.parametrize("length", [16, 2048])
def test_packing_keeps_every_id_once(spark, texts, length):
    docs = texts + list(enumerate(SPACED, 1000))
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    pieces = packing.pack_documents(table, RANKS, length, open_windows=4).toPandas()
    for key, text in docs:
        ids = expected_ids(text)
        own = pieces[pieces.doc_id == key].sort_values("start")
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() == len(ids)
        assert set(own.doc_tokens) == {len(ids)}
        for piece in own.itertuples():
            part = np.array(ids[piece.start : piece.start + piece.length], dtype="<u4")
            assert zlib.crc32(part.tobytes()) == piece.ids_crc32
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]]
        total = sequence.length.sum()
        assert total <= length and total & (total - 1) == 0


def test_packing_of_odd_rows(odd_docs):
    pieces = packing.pack_documents(odd_docs, RANKS).toPandas()
    assert pieces[pieces.doc_id == 1].doc_tokens.tolist() == [1]
    assert pieces[pieces.doc_id == 6].length.sum() == len(expected_ids("long word " * 30_000))
    assert packing.pack_documents(odd_docs.limit(0), RANKS).count() == 0
