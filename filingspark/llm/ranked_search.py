"""Ranked lexical search with inverted lists in blocks of similar documents.

One pass over the texts counts, per document, the terms that the queries use. The
documents are then searched in segments. In a segment, every term's posting list is
cut into blocks of documents that are alike, and a block's summary is the highest
weight of each term among its documents. A query's score against the summary is at
least its score of any document in the block, so a block is skipped only if that bound
is below the lowest score among the best documents found so far. All others are
scored exactly, in whole numbers.

Queries are searched in blocks of a bounded number of words; each block meets all
documents. What leaves a task is its best documents per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingspark.llm.tables import stored
from filingspark.llm.words import split_words, text_blocks

# Words of queries searched together, and term weights of a segment's documents held at a time.
BLOCK_WORDS = 10_000
SEGMENT_WEIGHTS = 4_000_000
# Documents of a segment that the others are grouped around.
CENTRES = 24


class Queries(NamedTuple):
    """A block of queries: their ids, the distinct term hashes, and how often each query holds each term."""

    names: list
    terms: np.ndarray
    counts: np.ndarray


def query_blocks(queries: DataFrame, block_words: int) -> Iterator[Queries]:
    """``queries(id, text)`` in blocks of about ``block_words`` words, one query at least; those without words are left out."""

    def block(names: list, hashes: list[np.ndarray]) -> Queries:
        terms, column = np.unique(np.concatenate(hashes), return_inverse=True)
        owner = np.repeat(np.arange(len(names)), [len(h) for h in hashes])
        counts = np.bincount(owner * len(terms) + column, minlength=len(names) * len(terms))
        return Queries(names, terms, counts.reshape(len(names), len(terms)))

    names, hashes, size = [], [], 0
    for row in queries.toLocalIterator():
        words = split_words(pa.array([row["text"] or ""])).hashes
        if not len(words):
            continue
        if names and size + len(words) > block_words:
            yield block(names, hashes)
            names, hashes, size = [], [], 0
        names.append(row["id"])
        hashes.append(words)
        size += len(words)
    if names:
        yield block(names, hashes)


def term_counts(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """``(id, words, terms, counts)`` per row of ``docs(id, text)``.

    ``words`` counts all words, ``terms`` lists the places in ``terms`` (sorted
    hashes) of those the text holds, ascending, and ``counts`` how often.
    """
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for block in text_blocks(batches, "text"):
            words = split_words(block.column("text"))
            sizes = np.diff(words.bounds)
            place = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
            held = known[place] == words.hashes
            owner = np.repeat(np.arange(len(sizes)), sizes)[held]
            pairs, counts = np.unique(owner * len(known) + place[held], return_counts=True)
            cuts = pa.array(np.searchsorted(pairs, np.arange(len(sizes) + 1) * len(known)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), pa.array(sizes),
                 pa.ListArray.from_arrays(cuts, pa.array((pairs % len(known)).astype(np.int32))),
                 pa.ListArray.from_arrays(cuts, pa.array(counts))], names=["id", "words", "terms", "counts"])

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(count, f"id {id_type}, words long, terms array<int>, counts array<long>")


class Segment:
    """Documents of one segment as rows of term weights, those alike next to each other."""

    def __init__(self, weights: np.ndarray):
        # Similar documents have the same nearest centre.
        length = np.sqrt((weights**2).sum(axis=1, keepdims=True))
        unit = weights / np.where(length > 0, length, 1)
        centres = unit[np.linspace(0, len(unit) - 1, min(CENTRES, len(unit))).astype(int)]
        group = np.argmax(unit @ centres.T, axis=1)
        self.order = np.argsort(group, kind="stable")
        self.weights, self.group = weights[self.order], group[self.order]

    def search(self, counts: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Scores ``(queries, documents)`` in the segment's order; 0 for those that no open block holds.

        ``least`` is the score that a document must reach to matter, per query.
        """
        scores = np.zeros((len(counts), len(self.weights)), self.weights.dtype)
        for term in np.flatnonzero(self.weights.any(axis=0)):
            rows = np.flatnonzero(self.weights[:, term])
            asking = np.flatnonzero(counts[:, term])
            used = np.flatnonzero(counts[asking].any(axis=0))
            postings = self.weights[np.ix_(rows, used)]
            factors = counts[np.ix_(asking, used)].astype(postings.dtype)
            starts = np.flatnonzero(np.diff(self.group[rows], prepend=-1))
            summaries = np.maximum.reduceat(postings, starts)
            open_blocks = (factors @ summaries.T >= least[asking, None]).any(axis=0)
            kept = np.repeat(open_blocks, np.diff(starts, append=len(rows)))
            if kept.any():
                scores[np.ix_(asking, rows[kept])] = factors @ postings[kept].T
        return scores


def best_documents(indexed: DataFrame, queries: Queries, k: int) -> DataFrame:
    """``(query, id, score)``: each task's ``k`` best rows of ``indexed`` for each query, by its place in the block."""
    totals = indexed.agg(F.count_if(F.col("words") > 0).alias("n"), F.sum("words").alias("length")).first()
    n, length = totals["n"], totals["length"] or 1
    held = np.zeros(len(queries.terms), np.int64)
    # One row per term of the block.
    for row in indexed.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[row["term"]] = row["count"]
    weight = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)
    shared = indexed.sparkSession.sparkContext.broadcast((queries.counts, weight))
    rows_at_once = max(1, SEGMENT_WEIGHTS // len(queries.terms))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, weight = shared.value
        # Doubles hold whole numbers up to 2**53; no weight is above a million times its term's.
        exact = int((counts @ weight).max()) * 10**6 < 1 << 53
        best_score = np.full((len(counts), k), 0, np.int64)
        best_id = np.full((len(counts), k), None, object)
        kind = None
        for batch in batches:
            kind = batch.column("id").type
            for first in range(0, batch.num_rows, rows_at_once):
                part = batch.slice(first, rows_at_once)
                tf = part.column("counts").flatten().to_numpy()
                owner = np.repeat(np.arange(part.num_rows), np.diff(part.column("terms").offsets.to_numpy()))
                term = part.column("terms").flatten().to_numpy()
                norm = 25 + 75 * part.column("words").to_numpy() * n // length
                weights = np.zeros((part.num_rows, len(weight)), np.float64 if exact else np.int64)
                weights[owner, term] = weight[term] * (10**9 * tf // (1000 * tf + 8 * norm[owner]))
                segment = Segment(weights)
                least = np.maximum(best_score[:, -1], 1)
                scores = segment.search(counts, least).astype(np.int64)
                ids = np.array([*part.column("id").to_pylist(), None], object)[segment.order]
                for query in np.flatnonzero((scores >= least[:, None]).any(axis=1)).tolist():
                    found = np.flatnonzero(scores[query] >= least[query])
                    pairs = [*zip((-best_score[query]).tolist(), best_id[query].tolist()),
                             *zip((-scores[query, found]).tolist(), ids[found].tolist())]
                    pairs = sorted((p for p in pairs if p[0]), key=lambda p: (p[0], p[1] is not None, p[1]))[:k]
                    best_score[query, :len(pairs)] = [-score for score, _ in pairs]
                    best_id[query, :len(pairs)] = [own for _, own in pairs]
        query, place = np.nonzero(best_score)
        if len(query):
            yield pa.RecordBatch.from_arrays(
                [pa.array(query.astype(np.int32)), pa.array(best_id[query, place].tolist(), kind),
                 pa.array(best_score[query, place])], names=["query", "id", "score"])

    id_type = indexed.schema["id"].dataType.simpleString()
    return indexed.mapInArrow(search, f"query int, id {id_type}, score long")


def ranked_documents(docs: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "doc_id",
                     text_column: str = "text", query_id_column: str = "item_id", query_text_column: str = "text",
                     block_words: int = BLOCK_WORDS) -> DataFrame:
    """``(query_id_column, rank, id_column, score)``: the ``k`` best documents for each row of ``queries``.

    A term is a run of letters, digits and non-ASCII characters, in lower case
    as far as ASCII goes, and is told apart by a 64-bit hash. Documents score by
    the terms they share with the query, rare ones more, and less the longer they
    are; equal scores rank by ascending id, rows without an id first. Null and
    empty texts have no terms, documents without a shared term no score, and
    queries without terms no rows. Rows that repeat an id are ranked each.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    asked = queries.select(F.col(query_id_column).alias("id"), F.col(query_text_column).alias("text"))
    name_type = asked.schema["id"].dataType.simpleString()
    found = None
    for block in query_blocks(asked, block_words):
        indexed = stored(term_counts(source, block.terms), "term-counts")
        names = docs.sparkSession.createDataFrame(list(enumerate(block.names)), f"query int, name {name_type}")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        own = (best_documents(indexed, block, k).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
               .join(F.broadcast(names), "query"))
        found = own if found is None else found.unionByName(own)
    if found is None:
        id_type = source.schema["id"].dataType.simpleString()
        found = docs.sparkSession.createDataFrame([], f"name {name_type}, rank int, id {id_type}, score long")
    return found.select(F.col("name").alias(query_id_column), "rank", F.col("id").alias(id_column), "score")
