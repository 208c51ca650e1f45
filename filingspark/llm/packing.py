"""Packing documents into training sequences in the order of a space-filling curve.

Each document's words are hashed into a vector, which a fixed random projection
reduces to a few dimensions. The Hilbert index of that point orders the corpus:
documents that use similar words lie near each other on the curve. Rows are
range-partitioned and sorted by it, and every task lays the token streams of its
documents end to end and cuts them into sequences, so neighbours share sequences.

A full sequence needs no padding. The last tokens of a task, fewer than a
sequence, are split into sequences whose lengths are powers of two, which are
stored without padding too.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from filingspark.llm.words import mix, split_words, text_blocks

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0
VECTOR_SIZE = 256
DIMENSIONS = 4
BITS = 15

# The splitting rule of the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_projection = np.random.default_rng(7).choice([-1.0, 1.0], (VECTOR_SIZE, DIMENSIONS))


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Index along the Hilbert curve of integer points, shape ``(n, dimensions)``, each below ``2**bits``."""
    x = points.astype(np.int64).T.copy()
    dims = len(x)
    for shift in range(bits - 1, 0, -1):
        bit, low = 1 << shift, (1 << shift) - 1
        for d in range(dims):
            flip = (x[d] & bit) != 0
            swapped = np.where(flip, 0, (x[0] ^ x[d]) & low)
            x[0] ^= np.where(flip, low, swapped)
            x[d] ^= swapped
    for d in range(1, dims):
        x[d] ^= x[d - 1]
    turn = np.zeros_like(x[0])
    for shift in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << shift), (1 << shift) - 1, 0)
    x ^= turn
    index = np.zeros_like(turn)
    for shift in range(bits - 1, -1, -1):
        for d in range(dims):
            index = (index << 1) | ((x[d] >> shift) & 1)
    return index


def curve_keys(texts: pa.Array) -> np.ndarray:
    """Hilbert key of each text's hashed word vector; texts without words lie at one point."""
    words = split_words(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    slot = (mix(words.hashes) >> np.uint64(56)).astype(np.int64)
    vectors = np.sqrt(np.bincount(owner * VECTOR_SIZE + slot, minlength=len(texts) * VECTOR_SIZE))
    vectors = vectors.reshape(len(texts), VECTOR_SIZE)
    length = np.sqrt((vectors**2).sum(axis=1, keepdims=True))
    place = (vectors / np.maximum(length, 1)) @ _projection
    cells = np.clip((place / 4 + 0.5) * (1 << BITS), 0, (1 << BITS) - 1)
    return hilbert_index(cells, BITS)


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a tokenizer file, with the file's added tokens as special tokens."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    vocabulary = content["model"]["vocab"]
    added = {token["content"]: token["id"] for token in content["added_tokens"]}
    # The file writes bytes as printable characters: those that are printable as
    # themselves, the others in order from U+0100 on.
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    byte_of = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in token): rank for token, rank in vocabulary.items()
             if token not in added}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def token_ids(text: str, vocabulary: str) -> list[int]:
    """Ids of a text under a tokenizer file; an added token that stands in the text is one id."""
    try:
        return load_encoding(vocabulary).encode(text, allowed_special="all")
    except ValueError:
        # The fast encoder's splitting rule gives up on a very long run of white space.
        return load_tokenizer(vocabulary).encode(text, add_special_tokens=False).ids


class _Sequences:
    """Lays token streams end to end and yields their pieces as sequences fill up."""

    def __init__(self, size: int, first_id: int):
        self.size, self.sequence, self.filled = size, first_id, 0
        self.open: list[tuple] = []

    def add(self, doc_id, ids: bytes) -> Iterator[tuple]:
        total, start = len(ids) // 4, 0
        while start < total:
            length = min(total - start, self.size - self.filled)
            self.open.append((doc_id, start, total, ids[4 * start:4 * (start + length)]))
            self.filled += length
            start += length
            if self.filled == self.size:
                yield from self._close(self.size)

    def _close(self, size: int) -> Iterator[tuple]:
        """Yield the first ``size`` open tokens as one sequence."""
        offset, rest = 0, []
        for doc_id, start, total, ids in self.open:
            length = min(len(ids) // 4, size - offset)
            if length:
                own = ids[:4 * length]
                yield doc_id, start, length, zlib.crc32(own), total, self.sequence, offset
            if 4 * length < len(ids):
                rest.append((doc_id, start + length, total, ids[4 * length:]))
            offset += length
        self.open, self.filled, self.sequence = rest, self.filled - size, self.sequence + 1

    def finish(self) -> Iterator[tuple]:
        while self.filled:
            yield from self._close(1 << (self.filled.bit_length() - 1))


PIECE_COLUMNS = ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def pack_documents(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text",
                   sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of documents in sequences: ``(id_column, start, length, ids_crc32, doc_tokens, sequence_id, offset)``.

    A document's tokens are its text's ids under the tokenizer file
    ``vocabulary`` and a closing id 0; a null or empty text has only that one.
    An added token of the file that stands in a text is one id.
    Every token lies in exactly one piece. ``start`` counts the document's
    tokens before the piece and ``offset`` the sequence's. Each row of ``docs``
    is packed, also rows that repeat an id or have none.
    """
    source = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), block.column("text"), pa.array(curve_keys(block.column("text")))],
                names=["id", "text", "key"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = _Sequences(sequence_tokens, TaskContext.get().partitionId() << 33)

        def table(rows: list[tuple], ids: pa.DataType) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * 7
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], ids), *[pa.array(c, pa.int64()) for c in columns[1:]]],
                names=["id", *PIECE_COLUMNS])

        kind = None
        for block in text_blocks(batches, "text"):
            kind = block.column("id").type
            pieces = []
            for doc_id, text in zip(block.column("id").to_pylist(), block.column("text").to_pylist()):
                ids = np.array([*token_ids(text, vocabulary), END_OF_DOCUMENT], "<u4")
                pieces += sequences.add(doc_id, ids.tobytes())
            yield table(pieces, kind)
        if kind is not None:
            yield table(list(sequences.finish()), kind)

    placed = source.mapInArrow(place, f"id {id_type}, text string, key long")
    # Copies share a key; the id splits them over tasks.
    ordered = placed.repartitionByRange("key", "id").sortWithinPartitions("key", "id")
    columns = ", ".join(f"{name} long" for name in PIECE_COLUMNS)
    return (ordered.select("id", "text").mapInArrow(pack, f"id {id_type}, {columns}")
            .withColumnRenamed("id", id_column))
