"""Pack tokenized documents into fixed-length training sequences.

Bounded-space online packing: every partition keeps a fixed number of open
windows, puts each document's remainder into the window it fits best and,
when it fits in none, fills the fullest window with the start of the
remainder and emits it.  At the end the open windows are merged.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.texts import emit, rows, slices

# How the vocabulary's tokenizer cuts a text before merging bytes.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END_OF_TEXT = "<|endoftext|>"
ID_BYTES = 4

PIECE_NUMBERS = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"]
PIECE_SCHEMA = pa.schema([*((name, pa.int64()) for name in PIECE_NUMBERS), ("ids", pa.binary())])
PIECE_DDL = ", ".join(f"{name} long" for name in PIECE_NUMBERS) + ", ids binary"
PIECES_PER_BATCH = 1024


def load_encoding(ranks_file: bytes) -> tiktoken.Encoding:
    """The byte-level vocabulary of a file of ranks, with the end marker after its last rank."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
    )


def encode(encoding: tiktoken.Encoding, text: str) -> bytes:
    """Token ids of the text as little-endian 32-bit integers.

    The split pattern always cuts before a space between two words, so long
    texts are encoded slice by slice.
    """
    return b"".join(
        encoding.encode_to_numpy(part, allowed_special="all").astype("<u4", copy=False).tobytes()
        for part in slices(text)
    )


class OpenWindows:
    """A fixed number of partly filled windows of token ids."""

    def __init__(self, length: int, limit: int):
        self.length = length
        self.limit = limit
        self.windows: list[tuple[int, list[tuple]]] = []

    def add(self, doc: tuple, start: int, ids: bytes) -> Iterator[list[tuple]]:
        """Place ``ids``, a run of the document's ids from ``start``; yield the windows this fills."""
        size = len(ids) // ID_BYTES
        while size:
            gaps = [self.length - filled for filled, _ in self.windows]
            fitting = [gap for gap in gaps if gap >= size]
            if fitting:
                chosen = gaps.index(min(fitting))
            elif len(self.windows) < self.limit:
                self.windows.append((0, []))
                gaps.append(self.length)
                chosen = len(gaps) - 1
            else:
                chosen = gaps.index(min(gaps))
            taken = min(gaps[chosen], size)
            filled, pieces = self.windows[chosen]
            pieces.append((doc, start, ids[: taken * ID_BYTES]))
            self.windows[chosen] = (filled + taken, pieces)
            if filled + taken == self.length:
                yield self.windows.pop(chosen)[1]
            start, size, ids = start + taken, size - taken, ids[taken * ID_BYTES :]

    def close(self) -> Iterator[list[tuple]]:
        """Merge the open windows into full ones; what remains goes to ever shorter powers of two."""
        left = sorted(self.windows, key=lambda window: -window[0])
        pieces = [piece for _, held in left for piece in held]
        size = sum(filled for filled, _ in left)
        target = self.length
        while size:
            while target > size:
                target = 1 << (target - 1).bit_length() - 1
            window, room = [], target
            while room:
                doc, start, ids = pieces.pop(0)
                taken = min(room, len(ids) // ID_BYTES)
                window.append((doc, start, ids[: taken * ID_BYTES]))
                if taken * ID_BYTES < len(ids):
                    pieces.insert(0, (doc, start + taken, ids[taken * ID_BYTES :]))
                room -= taken
            size -= target
            yield window
        self.windows = []


def pack_documents(
    docs: DataFrame,
    ranks_path: str,
    sequence_length: int = 2048,
    end_id: int = 1,
    open_windows: int = 64,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document in a sequence of at most ``sequence_length`` tokens.

    Columns: doc_id, start (ids of the document before the piece), length,
    ids_crc32 (of ``ids``), doc_tokens (with the closing ``end_id``),
    sequence_id, offset (of the piece in its sequence) and ids, the piece's
    token ids as little-endian 32-bit integers.  All sequences are full but for a few per
    partition, whose lengths are powers of two, so none needs padding when
    batched by length.

    A null or empty text is the closing id alone; null and repeated ids are
    packed row by row; an empty table gives no pieces; other columns of
    ``docs`` are not read.  The job has no shuffle, and a task that runs again
    packs its rows the same way.  ``ranks_path`` is read once on the driver and
    shipped to the tasks.
    """
    with open(ranks_path, "rb") as file:
        ranks_file = file.read()
    end = end_id.to_bytes(ID_BYTES, "little")
    full = sequence_length * ID_BYTES

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_file)
        opened = OpenWindows(sequence_length, open_windows)

        def windows() -> Iterator[list[tuple]]:
            for key, text in rows(batches):
                ids = encode(encoding, text or "") + end
                doc = (key, len(ids) // ID_BYTES)
                whole = len(ids) - len(ids) % full
                for at in range(0, whole, full):
                    yield [(doc, at // ID_BYTES, ids[at : at + full])]
                yield from opened.add(doc, whole // ID_BYTES, ids[whole:])
            yield from opened.close()

        def pieces() -> Iterator[tuple]:
            sequence = TaskContext.get().partitionId() << 36
            for window in windows():
                offset = 0
                for (key, total), start, ids in window:
                    size = len(ids) // ID_BYTES
                    yield key, start, size, total, sequence, offset, ids
                    offset += size
                sequence += 1

        yield from emit(PIECE_SCHEMA, pieces(), PIECES_PER_BATCH)

    packed = docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(pack, PIECE_DDL)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "ids"
    )


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document lies in sequences of 2,048 tokens, with a checksum of each piece's ids."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).drop("ids")
