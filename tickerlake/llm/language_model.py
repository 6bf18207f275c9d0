"""Scores whole texts with a recurrent language model and with plain word frequencies.

Words are counted over all training texts.  The recurrent model predicts the
most frequent ones and the class of all others; a word of that class gets its
share by frequency, so every text has a probability.  Counts of common words
are broadcast; those of all others reach the texts by a join.

Tokens of a text are its words (maximal runs of characters other than ASCII
white space, A-Z lower-cased), then one end.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.recurrent import START, RecurrentModel
from tickerlake.llm.texts import emit, rows, slices
from tickerlake.session import new_work_dir

END = b""
CHUNK_WEIGHTS = 1 << 14
COUNT_SCHEMA = pa.schema([("word", pa.binary()), ("seen", pa.int64())])
WEIGHT_SCHEMA = pa.schema([("part", pa.int32()), ("tokens", pa.int64()), ("weights", pa.binary())])
SCORE_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_tokens", pa.int64()),
        ("n_common", pa.int64()),
        ("n_outside", pa.int64()),
        ("common_log", pa.float64()),
        ("outside_log", pa.float64()),
        ("model_log", pa.float64()),
        ("rare", pa.list_(pa.struct([("word", pa.binary()), ("times", pa.int64())]))),
    ]
)
SCORE_COLUMNS = (
    "doc_id long, n_tokens long, n_common long, n_outside long, common_log double, outside_log double, "
    "model_log double, rare array<struct<word: binary, times: long>>"
)


def text_words(texts: pa.Array, most_bytes: int = 1 << 25) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """The words of the texts, in order, and for each the number of its text, in parts of about ``most_bytes``."""
    owners, sizes = np.arange(len(texts)), pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    if len(texts) and sizes.max() > most_bytes:
        cut = [(number, part) for number, text in enumerate(texts) for part in slices(text.as_py() or "")]
        owners, texts = np.array([number for number, _ in cut]), pa.array([part for _, part in cut], pa.large_string())
        sizes = pc.binary_length(texts).to_numpy()
    borders = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // most_bytes, prepend=0, append=-1))
    for start, end in zip([0, *borders], borders):
        part = pc.fill_null(texts[start:end].cast(pa.large_string()), "")
        lists = pc.ascii_split_whitespace(pc.ascii_lower(part))
        words = lists.flatten().cast(pa.large_binary())
        own = np.repeat(owners[start:end], lists.value_lengths().to_numpy())
        # White space at either end of a text leaves an empty word there.
        filled = pc.greater(pc.binary_length(words), 0)
        if not pc.all(filled).as_py():
            words, own = words.filter(filled), own[filled.to_numpy(zero_copy_only=False)]
        yield words, own


def count_words(texts: DataFrame, most_words: int = 4_000_000) -> DataFrame:
    """How often each token occurs in the texts: word, seen; the end is the empty word.

    Tasks add up their texts' words and pass them on when they hold ``most_words``.
    """

    def add_up(waiting: list[pa.Array], ends: int) -> pa.RecordBatch:
        words, seen = pc.value_counts(pa.chunked_array(waiting, pa.large_binary())).flatten()
        words = pa.concat_arrays([words.cast(pa.binary()), pa.array([END])])
        return pa.RecordBatch.from_arrays([words, pa.concat_arrays([seen, pa.array([ends])])], schema=COUNT_SCHEMA)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held, ends = [], 0, 0
        for batch in batches:
            ends += len(batch)
            for words, _ in text_words(batch.column(0)):
                waiting.append(words)
                held += len(words)
                if held > most_words:
                    yield add_up(waiting, ends)
                    waiting, held, ends = [], 0, 0
        if held or ends:
            yield add_up(waiting, ends)

    counted = texts.select("text").mapInArrow(count, "word binary, seen long")
    return counted.groupBy("word").agg(F.sum("seen").alias("seen"))


@dataclass
class Vocabulary:
    """Numbers and counts of the common words, the end first, then by falling count.

    The first ``own`` of them are the model's.  ``tokens`` and ``distinct``
    count all training tokens, ``outside_tokens`` and ``outside_distinct``
    those that are not the model's own words.
    """

    words: pa.Array
    counts: np.ndarray
    own: int
    tokens: int
    distinct: int

    @classmethod
    def of(cls, word_counts: DataFrame, own_words: int, common_words: int) -> Vocabulary:
        """The most frequent words, at most ``common_words``, from a table of all counts.

        A coarse histogram of the counts gives the least count to take, so no
        more than the chosen words reaches the driver.
        """
        height = F.floor(F.log2("seen") * 32)
        heights = word_counts.groupBy(height.alias("height")).agg(F.count("*").alias("words"), F.sum("seen").alias("seen"))
        found = sorted(map(tuple, heights.collect()), reverse=True)
        least, taken = math.inf, 0
        for at, words, _ in found:
            taken += words
            if taken > common_words:
                break
            least = at
        is_end = F.length("word") == 0
        chosen = word_counts.where(is_end | (height >= least)).toArrow().to_pydict() if found else {"word": [], "seen": []}
        counts = dict(zip(chosen["word"], chosen["seen"]))
        ends = counts.pop(END, 0)
        words = sorted(counts, key=lambda word: (-counts[word], word))
        return cls(
            pa.array([END, *words], pa.large_binary()),
            np.array([ends, *(counts[word] for word in words)], dtype=np.float64),
            min(own_words, len(words) + 1),
            sum(seen for _, _, seen in found),
            sum(words for _, words, _ in found),
        )

    @property
    def outside_tokens(self) -> int:
        return self.tokens - int(self.counts[: self.own].sum())

    @property
    def outside_distinct(self) -> int:
        return self.distinct - int((self.counts[: self.own] > 0).sum())

    def encode(self, texts: pa.Array, known: int) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
        """The texts' token numbers, one after the other, and where each text ends.

        Only the first ``known`` words have their number, all others have
        ``known``.  These are returned too, each with the number of its text.
        """
        listed, numbers, owners, others = self.words[:known], [], [], []
        for words, own in text_words(texts):
            found = pc.index_in(words, value_set=listed)
            others.append(words.filter(found.is_null()))
            numbers.append(pc.fill_null(found, known).to_numpy())
            owners.append(own)
        numbers, owners = np.concatenate(numbers), np.concatenate(owners)
        ends = np.cumsum(np.bincount(owners, minlength=len(texts)))
        other_owners = owners[numbers == known]
        return np.insert(numbers, ends, 0), ends + np.arange(1, len(texts) + 1), pa.concat_arrays(others), other_owners


def average_weights(learned: DataFrame) -> np.ndarray | None:
    """The mean of all tasks' weights, each by its number of tokens; None without any.

    ``learned`` holds the weights in parts.  A part's copies are added up one
    by one, so no task holds more than one sum of each part.
    """

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list] = {}
        for part, tokens, weights in rows(batches):
            own = sums.setdefault(part, [0, 0.0])
            own[0] += tokens
            own[1] = own[1] + tokens * np.frombuffer(weights, dtype=np.float32).astype(np.float64)
        means = ((part, tokens, (total / tokens).astype(np.float32).tobytes()) for part, (tokens, total) in sums.items())
        yield from emit(WEIGHT_SCHEMA, means)

    summed = learned.repartition("part").mapInArrow(add_up, learned.schema)
    parts = {row.part: np.frombuffer(row.weights, dtype=np.float32) for row in summed.collect()}
    return np.concatenate([parts[part] for part in sorted(parts)]) if parts else None


def learn_model(
    texts: DataFrame, vocabulary: Vocabulary, size: int = 32, rounds: int = 3, share: float = 1.0, block: int = 2_000_000
) -> RecurrentModel:
    """A recurrent model of the texts.

    In each round every task learns from its own texts, starting from the
    shared weights, and the results are averaged.  Rounds take different texts,
    chosen by a hash, and together all of them.  A smaller ``share`` learns from
    about that part; the counts behind the output layer always come from all.
    """
    spark = texts.sparkSession
    counts = vocabulary.counts[: vocabulary.own]
    model = RecurrentModel(counts, vocabulary.outside_tokens, size)
    shared_vocabulary = spark.sparkContext.broadcast(vocabulary)
    for number in range(rounds):
        chosen = texts.where(F.pmod(F.xxhash64("text"), F.lit(round(rounds / share))) == number)
        shared_model = spark.sparkContext.broadcast(model)

        def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model = shared_model.value.copy()
            waiting, total, seen = [], 0, 0
            for batch in batches:
                waiting.append(shared_vocabulary.value.encode(batch.column(0), model.words)[0])
                total += len(waiting[-1])
                if total > block:
                    model.learn(np.concatenate(waiting))
                    waiting, total, seen = [], 0, seen + total
            if waiting:
                model.learn(np.concatenate(waiting))
            if seen + total:
                starts = range(0, len(model.values), CHUNK_WEIGHTS)
                parts = (model.values[start : start + CHUNK_WEIGHTS].tobytes() for start in starts)
                yield from emit(WEIGHT_SCHEMA, ((part, seen + total, own) for part, own in enumerate(parts)))

        learned = chosen.select("text").mapInArrow(learn, "part int, tokens long, weights binary")
        means = average_weights(learned)
        if means is not None:
            model = RecurrentModel(counts, vocabulary.outside_tokens, size, means)
    return model


def score_common_words(docs: DataFrame, vocabulary: Vocabulary, model: RecurrentModel) -> DataFrame:
    """Per row of ``docs``: the parts of its scores that common words settle, and its rare words."""
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, model = shared.value
        logs = np.append(np.log10(vocabulary.counts + START), 0.0)
        common = np.append(vocabulary.counts > 0, False)
        for batch in batches:
            if not len(batch):
                continue
            doc_ids, texts = batch.columns
            numbers, ends, rare, owners = vocabulary.encode(texts, len(vocabulary.words))
            starts = np.append(0, ends[:-1])
            outside, own_logs = numbers >= vocabulary.own, logs[numbers]
            columns = [
                doc_ids,
                ends - starts,
                np.add.reduceat(common[numbers], starts, dtype=np.int64),
                np.add.reduceat(outside, starts, dtype=np.int64),
                np.add.reduceat(own_logs, starts),
                np.add.reduceat(own_logs * outside, starts),
                model.score(np.split(numbers, ends[:-1])) / math.log(10),
                count_per_text(rare, owners, len(batch)),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], schema=SCORE_SCHEMA)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, SCORE_COLUMNS)


def count_per_text(words: pa.Array, owners: np.ndarray, texts: int) -> pa.Array:
    """For each text the distinct ones of its words and how often it has them; ``owners`` are the words' texts."""
    coded = words.dictionary_encode()
    listed = max(1, len(coded.dictionary))
    pairs, times = np.unique(owners * listed + coded.indices.to_numpy(), return_counts=True)
    found = [coded.dictionary.take(pa.array(pairs % listed)).cast(pa.binary()), pa.array(times)]
    borders = np.searchsorted(pairs // listed, np.arange(texts + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(borders, pa.StructArray.from_arrays(found, ["word", "times"]))


def score_texts(
    docs: DataFrame, learns: Column, own_words: int = 4_096, common_words: int = 300_000, **learning: float
) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): token counts and two log10 probabilities of the text.

    Rows where ``learns`` is true are the training texts.  Returns doc_id,
    n_tokens, n_known (tokens that occur in training texts), train_tokens,
    base_score (each token by its smoothed frequency) and score (the recurrent
    model).  Null and empty texts are one end.  Null and repeated ids keep
    their rows.  Without training texts no token is known and the model is
    untrained.  Other columns are read only by ``learns``.
    """
    spark = docs.sparkSession
    texts = docs.where(learns).select("text")
    counted = new_work_dir(spark, "word-counts")
    count_words(texts).write.parquet(counted)
    word_counts = spark.read.parquet(counted)
    vocabulary = Vocabulary.of(word_counts, own_words, common_words)
    model = learn_model(texts, vocabulary, **learning)

    scored = new_work_dir(spark, "text-scores")
    parts = score_common_words(docs, vocabulary, model)
    parts.withColumn("row", F.monotonically_increasing_id()).write.parquet(scored)
    found = spark.read.parquet(scored)
    rare = found.select("row", F.explode("rare").alias("own")).select("row", "own.word", "own.times")
    rare = rare.join(word_counts, "word", "left").groupBy("row").agg(
        F.sum(F.when(F.col("seen").isNotNull(), F.col("times"))).alias("rare_known"),
        F.sum(F.col("times") * F.log10(F.coalesce("seen", F.lit(0)) + START)).alias("rare_log"),
    )
    smoothed = lambda tokens, distinct: math.log10(tokens + START * (distinct + 1))
    by_count = smoothed(vocabulary.tokens, vocabulary.distinct)
    by_class = smoothed(vocabulary.outside_tokens, vocabulary.outside_distinct)
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    return found.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_common") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("common_log") + rare_log - F.col("n_tokens") * by_count).alias("base_score"),
        (F.col("model_log") + F.col("outside_log") + rare_log - F.col("n_outside") * by_class).alias("score"),
    )


def held_out() -> Column:
    """Documents kept apart from learning: a tenth of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))


def document_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probabilities of all documents under a model of those that are not held out."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    scored = score_texts(docs, ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), *scored.columns[1:])
