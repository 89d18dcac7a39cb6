"""Byte-level BPE: encode texts to token ids and back with a sentencepiece model made from a rank file.

Each of the 256 bytes stands as one letter of its own, so the vocabulary's byte strings
become sentencepiece pieces.  A piece's score is its negative rank: the encoder then joins
the same pairs in the same order as the rank file asks for.  Nothing is normalised.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.llm.blocks import gather, slices, tidy

# The split pattern that the public rank files are made for.
PATTERN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
FIRST_LETTER = 0x100
LETTERS = [chr(FIRST_LETTER + b) for b in range(256)]
KNOWN_WORDS = 150_000


def read_ranks(path: str) -> list[bytes]:
    """Byte strings of a rank file (a base64 string and a rank on each line), in order of rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


def varint(n: int) -> bytes:
    out = b""
    while n > 127:
        out, n = out + bytes([n & 127 | 128]), n >> 7
    return out + bytes([n])


def field(number: int, value: int | float | bytes) -> bytes:
    """One field of a protocol-buffer message."""
    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3) + varint(value & (1 << 64) - 1)


def build_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model in which a token's id is its rank; the unknown piece comes last."""
    pieces = [field(1, field(1, letters(x).encode()) + field(2, float(-rank))) for rank, x in enumerate(tokens)]
    unknown = field(1, field(1, b"<unk>") + field(2, 0.0) + field(3, 2))
    # Trainer: BPE, vocabulary size, ids of unknown, begin, end and padding.  Normaliser: its name, and three switches off.
    trainer = field(3, 2) + field(4, len(tokens) + 1) + field(40, len(tokens)) + field(41, -1) + field(42, -1) + field(43, -1)
    normaliser = field(1, b"identity") + field(3, 0) + field(4, 0) + field(5, 0)
    return b"".join(pieces) + unknown + field(2, trainer) + field(3, normaliser)


def letters(data: bytes) -> str:
    return "".join(map(LETTERS.__getitem__, data))


class Encoder:
    """Encodes texts; remembers the ids of words seen before, up to a bound."""

    def __init__(self, pieces: sentencepiece.SentencePieceProcessor) -> None:
        self.pieces = pieces
        self.forget()

    def forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.ids, self.starts, self.sizes = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def learn(self, words: list[str]) -> None:
        if len(self.rows) > KNOWN_WORDS:
            self.forget()
        new = [x for x in dict.fromkeys(words) if x not in self.rows]
        if new:
            found = self.pieces.encode([letters(x.encode()) for x in new], num_threads=1)
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new)), strict=True))
            sizes = np.array([len(x) for x in found], np.int64)
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.ids = np.concatenate([self.ids, np.array([i for x in found for i in x], np.int32)])

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        words, ends = [], [0]
        for text in texts:
            words += PATTERN.findall(text or "")
            ends.append(len(words))
        self.learn(words)
        rows = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
        offsets = np.concatenate([[0], np.cumsum(self.sizes[rows])])[ends]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), gather(self.ids, self.starts[rows], self.sizes[rows]))


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def add_ids(pieces: sentencepiece.SentencePieceProcessor, batches: Iterable[pa.RecordBatch], text: str, ids: str) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(pieces)
    for batch in slices(batches, text):
        yield pa.RecordBatch.from_arrays([*batch.columns, encoder.encode(batch.column(text).to_pylist())], [*batch.schema.names, ids])


def add_bytes(pieces: sentencepiece.SentencePieceProcessor, batches: Iterable[pa.RecordBatch], ids: str, data: str) -> Iterator[pa.RecordBatch]:
    tokens = [bytes(ord(c) - FIRST_LETTER for c in pieces.id_to_piece(i)) for i in range(pieces.get_piece_size() - 1)]
    letter, sizes = np.frombuffer(b"".join(tokens), np.uint8), np.array([len(x) for x in tokens], np.int64)
    starts = np.cumsum(sizes) - sizes
    for whole in batches:
        for start in range(0, whole.num_rows, 1000):
            batch = whole.slice(start, 1000)
            column = batch.column(ids)
            rows = column.flatten().to_numpy()
            counts = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
            ends = np.concatenate([[0], np.cumsum(sizes[rows])])[np.concatenate([[0], np.cumsum(counts)])]
            text = gather(letter, starts[rows], sizes[rows])
            decoded = pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(text)])
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], [*batch.schema.names, data])


def encode(docs: DataFrame, ranks: str | None = None, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of the column ``text`` as the column ``ids``; a null text has none.

    Columns of the same name as ``ids`` are replaced, others pass through.  Special tokens'
    strings are ordinary text.
    """
    model = build_model(read_ranks(ranks or default_ranks()))
    docs = docs.drop(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from add_ids(sentencepiece.SentencePieceProcessor(model_proto=model), batches, text, ids)

    return docs.mapInArrow(tidy(run), T.StructType([*docs.schema, T.StructField(ids, T.ArrayType(T.IntegerType()))]))


def decode(docs: DataFrame, ranks: str | None = None, ids: str = "ids", data: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids stand for as the binary column ``data``; null ids give none."""
    model = build_model(read_ranks(ranks or default_ranks()))
    docs = docs.drop(data)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from add_bytes(sentencepiece.SentencePieceProcessor(model_proto=model), batches, ids, data)

    return docs.mapInArrow(tidy(run), T.StructType([*docs.schema, T.StructField(data, T.BinaryType())]))


def encode_and_decode(docs: DataFrame, ranks: str | None = None, text: str = "text", ids: str = "ids", data: str = "decoded") -> DataFrame:
    """What ``decode(encode(docs))`` gives, in one Python process for each task instead of two."""
    model = build_model(read_ranks(ranks or default_ranks()))
    docs = docs.drop(ids, data)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        yield from add_bytes(pieces, add_ids(pieces, batches, text, ids), ids, data)

    return docs.mapInArrow(tidy(run), T.StructType([*docs.schema, T.StructField(ids, T.ArrayType(T.IntegerType())), T.StructField(data, T.BinaryType())]))


def encoded_documents(spark, root: str) -> DataFrame:
    """Number of tokens of each document, with digests of its ids and of the text decoded from them."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return digests(encode_and_decode(docs))


def digests(encoded: DataFrame) -> DataFrame:
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
