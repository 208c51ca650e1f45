"""Encoding texts into the pieces of a sentencepiece BPE model, and decoding them.

Merging pairs by score gives every text exactly one encoding. It is found here
without merging whole texts. An automaton over all pieces gives the longest piece
at each position, and pieces are laid from left to right, longest first. Two
neighbours are compatible if merging the characters of just these two gives the
same two pieces again, and a row of pieces in which all neighbours are compatible
is the encoding. Where no piece fits, the last one is taken back for a shorter one.
Each position that was given up is marked in a field, so it is tried only once and
the work stays in proportion to the text.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from filingspark.llm.words import text_blocks

SPACE = "▁"
# Encoded words and tested neighbours that a worker remembers, twice as many at most; longer words are not kept.
REMEMBERED = 300_000
REMEMBERED_CHARS = 48
_ID = np.dtype("<u4")

# Every byte that is not part of a character stands for one replacement character.
codecs.register_error("each-byte", lambda error: ("\N{REPLACEMENT CHARACTER}", error.start + 1))


class Pieces:
    """The pieces of a BPE model with byte pieces for characters it lacks.

    Models with user-defined symbols or without byte pieces are not covered.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        self.normalize = model.normalize
        self.begin, self.end = model.bos_id(), model.eos_id()
        every = range(model.get_piece_size())
        self.bytes = [i for i in every if model.is_byte(i)]
        if len(self.bytes) != 256 or any(map(model.is_unused, every)):
            raise ValueError(f"{path}: a model with byte pieces and without unused ones is needed")
        hidden = {i for i in every if model.is_control(i) or model.is_unknown(i)}
        own = [i for i in every if i not in hidden and not model.is_byte(i)]
        texts = [model.id_to_piece(i) for i in own]
        self.scores = dict(zip(texts, map(model.get_score, own)))
        self.packed = {text: np.array([i], _ID).tobytes() for text, i in zip(texts, own)}
        # A character that only longer pieces hold can be left over when pairs are merged.
        known = set("".join(texts))
        for char in known - self.scores.keys():
            self.packed[char] = self._as_bytes(char)
        self.automaton = ahocorasick.Automaton()
        for text in self.packed:
            self.automaton.add_word(text, len(text))
        self.automaton.make_automaton()
        self.shorter = {text: next((text[:n] for n in range(len(text) - 1, 0, -1) if text[:n] in self.packed), "")
                        for text in self.packed}
        # No piece runs over these borders, so the parts between them are encoded each for itself.
        letters = re.escape("".join(sorted(known - {SPACE})))
        inside = any(SPACE in text.lstrip(SPACE) for text in texts)
        self.parts = re.compile(f"[{letters}{SPACE}]+|[^{letters}{SPACE}]" if inside
                                else f"{SPACE}*[{letters}]+|{SPACE}+|[^{letters}{SPACE}]")
        self.seen: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        self.tested: dict[str, bool] = {}
        surface = {i: text.replace(SPACE, " ").encode() for i, text in zip(own, texts)}
        surface |= {i: bytes([value]) for value, i in enumerate(self.bytes)}
        surface |= {i: model.decode([i]).encode() if model.is_unknown(i) else b"" for i in hidden}
        self.surface = [surface[i] for i in every]
        prefixed = self.normalize("a").startswith(SPACE)
        self.spaced = {i for i, text in zip(own, texts) if prefixed and text.startswith(SPACE)}

    def _as_bytes(self, text: str) -> bytes:
        return np.array([self.bytes[b] for b in text.encode()], _ID).tobytes()

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text, by merging its best pair again and again, the first of equals."""
        parts = list(text)
        while True:
            scores = [self.scores.get(a + b, -np.inf) for a, b in pairwise(parts)]
            best = max(scores, default=-np.inf)
            if best == -np.inf:
                return parts
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging the two pieces' characters gives the two pieces again."""
        if len(self.tested) >= REMEMBERED:
            self.tested.clear()
        known = self.tested[f"{left}\0{right}"] = self.merged(left + right) == [left, right]
        return known

    def split(self, part: str) -> list[str]:
        """The pieces of a text whose characters all occur in pieces."""
        size = len(part)
        longest = [0] * size
        for last, length in self.automaton.iter(part):
            # Ends come in ascending order, so the longest piece of each start is written last.
            longest[last + 1 - length] = last + 1
        usable = bytearray(b"\x01") * (size + 1)
        row = [part[:longest[0]]]
        at = longest[0]
        shorter, tested, compatible = self.shorter, self.tested.get, self.compatible
        while at < size:
            piece = part[at:longest[at]]
            while True:
                # Without a piece that fits, the last one gives way to a shorter one.
                while not piece:
                    usable[at] = 0
                    piece = row.pop()
                    at -= len(piece)
                    piece = shorter[piece]
                end = at + len(piece)
                if usable[end]:
                    if not row:
                        break
                    fits = tested(f"{row[-1]}\0{piece}")
                    if fits or (fits is None and compatible(row[-1], piece)):
                        break
                piece = shorter[piece]
            row.append(piece)
            at = end
        return row

    def encode_part(self, part: str) -> bytes:
        """Ids of a text between two borders, which is remembered if it is short."""
        if part in self.earlier:
            ids = self.earlier[part]
        elif part in self.packed:
            ids = self.packed[part]
        elif len(part) == 1:
            ids = self._as_bytes(part)
        else:
            ids = b"".join([self.packed[piece] for piece in self.split(part)])
        if len(part) <= REMEMBERED_CHARS:
            if len(self.seen) >= REMEMBERED:
                # Words that come again move on from the earlier ones.
                self.earlier, self.seen = self.seen, {}
            self.seen[part] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit integers."""
        return b"".join([self.seen.get(part) or self.encode_part(part)
                         for part in self.parts.findall(self.normalize(text))])

    def decode(self, ids: bytes) -> str:
        """The text of ids; the space that encoding puts before a text is taken off again."""
        surface, own = self.surface, np.frombuffer(ids, _ID).tolist()
        text = b"".join([surface[i] for i in own])
        first = next((i for i in own if surface[i]), None)
        return text[first in self.spaced:].decode("utf-8", "each-byte")


@lru_cache(maxsize=2)
def load_pieces(path: str) -> Pieces:
    return Pieces(path)


def encode_texts(docs: DataFrame, model: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id_column, ids)`` for each row of ``docs``.

    ``ids`` holds the ids of the begin mark, of the text's pieces under the model
    file ``model`` and of the end mark, as little-endian 32-bit integers. A null
    or empty text has the two marks only.
    """
    source = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model)
        begin, end = np.array([pieces.begin], _ID).tobytes(), np.array([pieces.end], _ID).tobytes()
        for block in text_blocks(batches, "text"):
            ids = [begin + pieces.encode(text) + end for text in block.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(ids, pa.binary())], names=["id", "ids"])

    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(encode, f"id {id_type}, ids binary").withColumnRenamed("id", id_column)


def decode_texts(encoded: DataFrame, model: str, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """``(id_column, ids, text)`` for each row of ``encoded``, whose ids are those of :func:`encode_texts`.

    Marks have no text, null ids an empty one. Bytes that are not part of a
    character become replacement characters.
    """
    source = encoded.select(F.col(id_column).alias("id"), F.coalesce(F.col(ids_column), F.lit(b"")).alias("ids"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model)
        for block in text_blocks(batches, "ids"):
            texts = [pieces.decode(ids) for ids in block.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([block.column("id"), block.column("ids"), pa.array(texts, pa.string())],
                                             names=["id", "ids", "text"])

    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(decode, f"id {id_type}, ids binary, text string").withColumnRenamed("id", id_column)
