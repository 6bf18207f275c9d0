"""Token counts of whole texts with a sentencepiece model, without shuffling their words.

The model never merges characters across the start of a run of spaces, so a
text's count is the sum over its pre-tokens: a run of spaces and the word
after it.  Lengths of frequent pre-tokens come from a broadcast table;
each worker encodes the others once and remembers them in a bounded cache.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.texts import emit, rows, slices, utf8

SPACE_MARK = "▁"
_PRE_TOKEN = re.compile(r" +[^ ]*")
COUNT_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64())])


def pre_tokens(text: str) -> Iterator[list[str]]:
    """Lists of the text's pre-tokens, each without its last leading space.

    The model reads its space mark as a space and puts one space before a
    text, so every pre-token starts with at least one.
    """
    for number, part in enumerate(slices(text.replace(SPACE_MARK, " "))):
        spaced = part if number else " " + part
        if "  " in spaced or spaced[-1] == " ":
            yield [unit[1:] for unit in _PRE_TOKEN.findall(spaced)]
        else:
            yield spaced[1:].split(" ")


class TokenLengths(dict):
    """Token counts by pre-token: the frequent ones, then a bounded cache, then the model."""

    def __init__(self, model: bytes, frequent: dict[str, int], cache_size: int = 500_000, cached_chars: int = 64):
        super().__init__(frequent)
        self.encode = sentencepiece.SentencePieceProcessor(model_proto=model).encode
        self.recent: dict[str, int] = {}
        self.cache_size = cache_size
        self.cached_chars = cached_chars

    def __missing__(self, word: str) -> int:
        count = self.recent.get(word)
        if count is None:
            # After a one-token word the pre-token is encoded as inside a text.
            count = len(self.encode("a " + word)) - 1
            if len(word) <= self.cached_chars:
                if len(self.recent) >= self.cache_size:
                    self.recent.clear()
                self.recent[word] = count
        return count

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        return sum(sum(map(self.__getitem__, words)) for words in pre_tokens(text))


def frequent_pre_tokens(texts: DataFrame, size: int, sample_texts: int, text_words: int = 1_000) -> list[str]:
    """The ``size`` most frequent pre-tokens of about ``sample_texts`` texts, chosen by a hash.

    Each sampled text passes at most its ``text_words`` most frequent ones to
    the driver, which adds them up; nothing is shuffled.  The table only saves
    work: counts are the same with any choice.
    """
    schema = pa.schema([("word", pa.string()), ("seen", pa.int64())])

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple[str, int]]:
            for (text,) in rows(batches):
                seen: Counter[str] = Counter()
                for words in pre_tokens(text):
                    seen.update(word for word in words if len(word) <= 64)
                yield from seen.most_common(text_words)

        yield from emit(schema, found())

    named = texts.toDF("text").where("text != ''")
    share = sample_texts / max(texts.count(), 1)
    # Copies of a text are drawn apart, so that one with many copies cannot fill the sample.
    drawn = named.where(F.rand(seed=11) < share)
    found = drawn.mapInArrow(count_words, "word string, seen long").toArrow()
    total = found.group_by("word").aggregate([("seen", "sum")]).sort_by([("seen_sum", "descending"), ("word", "ascending")])
    return total["word"].slice(0, size).to_pylist()


def token_counts(
    docs: DataFrame,
    model_path: str,
    token_limit: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
    frequent_size: int = 16_384,
    sample_texts: int = 2_000,
) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes (UTF-8), n_tokens and over_limit.

    Null and empty texts count nothing; null or repeated ids keep their rows;
    an empty table gives an empty result; other columns of ``docs`` are not
    read.  ``model_path`` is read once on the driver and shipped to the tasks.
    """
    spark = docs.sparkSession
    with open(model_path, "rb") as file:
        model = file.read()
    words = frequent_pre_tokens(docs.select(F.col(text_col)), frequent_size, sample_texts)
    lengths = TokenLengths(model, {})
    shared = spark.sparkContext.broadcast((model, {word: lengths[word] for word in words}))

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = TokenLengths(*shared.value)
        yield from emit(COUNT_SCHEMA, ((key, len(utf8(text or "")), table.count(text)) for key, text in rows(batches)))

    counted = docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        count_tokens, "doc_id long, n_bytes long, n_tokens long"
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > token_limit)


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of every document, for budgeting a training run."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
