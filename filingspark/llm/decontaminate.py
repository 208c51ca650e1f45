"""Benchmark passages in training documents, by winnowed fingerprints.

Every window of ``WINDOW`` consecutive words has the smallest hash of its
``GRAM``-word runs as its fingerprint. Equal windows have equal fingerprints, so
joining the fingerprints of documents and benchmark items finds every shared
span of ``WINDOW`` words or more. Each hit is then extended to the whole window
and compared word by word, so a fingerprint shared by chance reports nothing.

The benchmark side is broadcast in blocks of at most ``BLOCK_WORDS`` words; each
block meets all documents. A block's result is one small row per document, so
documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingspark.llm.tables import stored
from filingspark.llm.words import run_hashes, run_starts, split_words, text_blocks

WINDOW = 10
GRAM = 5
# Words of benchmark text per broadcast: about 60 MB of window hashes.
BLOCK_WORDS = 2_000_000
_SIEVE_BITS = 22


class ItemWindows(NamedTuple):
    """The distinct windows of one length over a block of items.

    ``windows`` are sorted hashes; ``items[cuts[i]:cuts[i + 1]]`` are the items that hold window ``i``.
    """

    length: int
    fingerprints: np.ndarray
    windows: np.ndarray
    cuts: np.ndarray
    items: np.ndarray
    sieve: np.ndarray


def window_fingerprints(words: np.ndarray, length: int) -> np.ndarray:
    """Smallest run hash in each window of ``length`` words, by first word."""
    grams = run_hashes(words, min(GRAM, length))
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    least = grams[:n].copy()
    for i in range(1, length - min(GRAM, length) + 1):
        np.minimum(least, grams[i:i + n], out=least)
    return least


def index_items(texts: pa.Array) -> list[ItemWindows]:
    """Window index of item texts; an item of fewer than ``WINDOW`` words is one window of its own length."""
    words = split_words(texts)
    sizes = np.diff(words.bounds)
    index = []
    for length in np.unique(np.minimum(sizes[sizes > 0], WINDOW)).tolist():
        first, owner = run_starts(words.bounds, length)
        kept = (sizes[owner] == length) | (length == WINDOW)
        first, owner = first[kept], owner[kept]
        prints = np.unique(window_fingerprints(words.hashes, length)[first])
        windows, place = np.unique(run_hashes(words.hashes, length)[first], return_inverse=True)
        pairs = np.unique(place * len(texts) + owner)
        sieve = np.zeros(1 << _SIEVE_BITS, bool)
        sieve[prints >> np.uint64(64 - _SIEVE_BITS)] = True
        index.append(ItemWindows(length, prints, windows, np.searchsorted(pairs, np.arange(len(windows) + 1) * len(texts)),
                                 pairs % len(texts), sieve))
    return index


def _places(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value stands among sorted known ones, and whether it is there."""
    place = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return place, known[place] == wanted


def find_windows(hashes: np.ndarray, bounds: np.ndarray, index: list[ItemWindows]) -> Iterator[tuple]:
    """``(text, first word, window, part)``: where the windows of each part of the index occur in the texts."""
    for part in index:
        prints = window_fingerprints(hashes, part.length)
        near = np.flatnonzero(part.sieve[prints >> np.uint64(64 - _SIEVE_BITS)])
        near = near[_places(part.fingerprints, prints[near])[1]]
        text = np.searchsorted(bounds, near, side="right") - 1
        near = near[near + part.length <= bounds[text + 1]]
        # Extend the shared run to its window: all words of both must agree.
        runs = hashes[near[:, None] + np.arange(part.length)].reshape(-1)
        window, same = _places(part.windows, run_hashes(runs, part.length)[::part.length])
        first = near[same]
        yield np.searchsorted(bounds, first, side="right") - 1, first, window[same], part


def _item_blocks(items: DataFrame, block_words: int) -> Iterator[tuple[list[str], list[str]]]:
    names, texts, size = [], [], 0
    for row in items.toLocalIterator():
        names.append(row["item"])
        texts.append(row["text"])
        size += len(row["text"]) // 2 + 1
        if size >= block_words:
            yield names, texts
            names, texts, size = [], [], 0
    if names:
        yield names, texts


def benchmark_hits(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   item_id_column: str = "item_id", item_text_column: str = "text",
                   block_words: int = BLOCK_WORDS) -> DataFrame:
    """``(id_column, n_words, n_hit, items, spans)`` for each row of ``docs``.

    ``n_hit`` counts the words inside any occurrence of an item window,
    ``items`` lists the ids of items with occurring windows, sorted as strings,
    and ``spans`` the hit word ranges ``(start, end)``, end exclusive. Null texts
    have no words; items without an id or without words are left out. Rows
    that repeat an id or have none are searched each.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                         F.monotonically_increasing_id().alias("row"))
    id_type = source.schema["id"].dataType.simpleString()
    schema = f"row long, id {id_type}, n_words long, items array<string>, spans array<struct<start: long, end: long>>"
    listed = items.select(F.col(item_id_column).cast("string").alias("item"),
                          F.col(item_text_column).alias("text")).filter("item IS NOT NULL AND text IS NOT NULL")

    def search(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names, index = shared.value
            for block in text_blocks(batches, "text"):
                words = split_words(block.column("text"))
                found: dict[int, set[str]] = {}
                marks = np.zeros(len(words.hashes) + 1, np.int64)
                for text, first, window, part in find_windows(words.hashes, words.bounds, index):
                    np.add.at(marks, first, 1)
                    np.add.at(marks, first + part.length, -1)
                    rows, starts = np.unique(text, return_index=True)
                    for row, own in zip(rows.tolist(), np.split(window, starts[1:])):
                        held = [part.items[part.cuts[w]:part.cuts[w + 1]] for w in np.unique(own).tolist()]
                        found.setdefault(row, set()).update(names[i] for i in np.unique(np.concatenate(held)).tolist())
                hit = np.cumsum(marks) > 0
                spans: list[list] = [[]] * block.num_rows
                for row in found:
                    edges = np.diff(hit[words.bounds[row]:words.bounds[row + 1]].astype(np.int8), prepend=0, append=0)
                    own = np.flatnonzero(edges).tolist()
                    spans[row] = [{"start": a, "end": b} for a, b in zip(own[::2], own[1::2])]
                yield pa.RecordBatch.from_arrays(
                    [block.column("row"), block.column("id"), pa.array(np.diff(words.bounds)),
                     pa.array([sorted(found.get(row, ())) for row in range(block.num_rows)], pa.list_(pa.string())),
                     pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                    names=["row", "id", "n_words", "items", "spans"])
        return run

    blocks = [spark.sparkContext.broadcast((names, index_items(pa.array(texts, pa.string()))))
              for names, texts in _item_blocks(listed, block_words)]
    if len(blocks) > 1:
        # Written first, so that every block sees the same row numbers.
        source = stored(source, "numbered-documents")
    parts = [source.mapInArrow(search(block), schema) for block in blocks or [spark.sparkContext.broadcast(([], []))]]
    found = parts[0]
    if len(parts) > 1:
        for part in parts[1:]:
            found = found.unionByName(part)
        found = found.groupBy("row").agg(
            F.first("id").alias("id"),
            F.max("n_words").alias("n_words"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
            _merged(F.flatten(F.collect_list("spans"))).alias("spans"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(F.col("id").alias(id_column), "n_words", n_hit.alias("n_hit"), "items", "spans")


def _merged(spans):
    """Overlapping or touching word ranges joined."""
    empty = F.array().cast("array<struct<start: bigint, end: bigint>>")

    def add(done, span):
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return (F.when(F.size(done) == 0, F.array(span))
                .when(last["end"] >= span["start"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined)))
                .otherwise(F.concat(done, F.array(span))))

    return F.aggregate(F.array_sort(spans), empty, add)


def without_benchmark_passages(docs: DataFrame, items: DataFrame, id_column: str = "doc_id",
                               **columns: str) -> DataFrame:
    """``docs`` without those that hold a benchmark window; rows without an id stay."""
    hits = benchmark_hits(docs, items, id_column, **columns).filter("n_hit > 0").select(id_column).distinct()
    return docs.join(hits, id_column, "left_anti")
