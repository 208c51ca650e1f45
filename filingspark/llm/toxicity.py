"""Toxicity of documents and their sentences, learned from document labels alone.

Multiple-instance learning: a document is toxic if any of its sentences is. A
logistic model over hashed words and word beginnings gives each sentence a
probability, noisy-or combines them into the document's score
``1 - prod(1 - p)``, and the gradient of the document's likelihood trains the
sentence model. In a long document only the most suspicious stretch of sentences
counts, since the little that every clean sentence adds would add up without end. So the model finds the offending sentences although no sentence
was ever labelled.

Training reads a bounded sample; scoring is one pass over all whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingspark.llm.words import FOLD, span_hashes, split_words, text_blocks, text_bytes

# Labelled documents to learn from, per class, and the longest text among them.
SAMPLE_PER_CLASS = 5000
SAMPLE_CHARS = 20_000
THRESHOLD = 0.7

# Sentences in a row that are judged together.
STRETCH = 100

# A feature counts if so many toxic documents hold it, so many standard deviations above chance.
MIN_DOCUMENTS = 3
MIN_SCORE = 4.0

FEATURE_BITS = 20
PREFIXES = (4, 6)
_BREAKS = np.zeros(256, bool)
_BREAKS[list(b".!?\n")] = True


class Sentences(NamedTuple):
    """Words of several texts grouped into sentences.

    ``features`` has one row of hashed features per word, ``sentence`` its
    sentence; ``text``, ``start`` and ``end`` give each sentence's text and the
    byte range of its words in that text.
    """

    features: np.ndarray
    sentence: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


class Model(NamedTuple):
    weights: np.ndarray
    bias: float


def split_sentences(texts: pa.Array) -> Sentences:
    data, bounds = text_bytes(texts)
    words = split_words(texts)
    folded = FOLD[data]
    hashes = [words.hashes]
    for i, size in enumerate(PREFIXES, 1):
        short = span_hashes(folded, words.starts, np.minimum(words.ends, words.starts + size))
        hashes.append(short * np.uint64(2 * i + 1))
    features = (np.stack(hashes, axis=1) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    stops = np.searchsorted(np.flatnonzero(_BREAKS[data]), words.starts)
    new = np.ones(len(owner), bool)
    new[1:] = (stops[1:] != stops[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(owner)) - 1 if len(first) else first
    text = owner[first]
    # A word repeated in a row counts once, or repetition alone would add up to a verdict.
    fresh = new.copy()
    fresh[1:] |= words.hashes[1:] != words.hashes[:-1]
    return Sentences(features[fresh], (np.cumsum(new) - 1)[fresh], text, words.starts[first] - bounds[text],
                     words.ends[last] - bounds[text])


def sentence_logits(sentences: Sentences, model: Model) -> np.ndarray:
    word = model.weights[sentences.features].sum(axis=1)
    return np.bincount(sentences.sentence, word, len(sentences.text)) + model.bias


def document_scores(sentences: Sentences, logits: np.ndarray, texts: int) -> np.ndarray:
    """Noisy-or over each text's most suspicious ``STRETCH`` sentences in a row; 0 without sentences."""
    total = np.concatenate(([0], np.cumsum(np.logaddexp(0, logits))))
    first = np.arange(len(logits))
    ends = np.searchsorted(sentences.text, np.arange(texts), side="right")
    odds = np.zeros(texts)
    np.maximum.at(odds, sentences.text, total[np.minimum(first + STRETCH, ends[sentences.text])] - total[first])
    return 1 - np.exp(-odds)


def telling_features(blocks: list[pa.RecordBatch], toxic: np.ndarray) -> np.ndarray:
    """Which features more toxic documents hold than their share explains, by ``MIN_SCORE`` deviations, as flags."""
    holds = np.zeros((2, 1 << FEATURE_BITS))
    first = 0
    for block in blocks:
        s = split_sentences(block.column("text"))
        pairs = np.unique((s.text[s.sentence][:, None] << FEATURE_BITS) | s.features)
        feature = pairs & ((1 << FEATURE_BITS) - 1)
        holds[0] += np.bincount(feature, minlength=1 << FEATURE_BITS)
        holds[1] += np.bincount(feature, toxic[first + (pairs >> FEATURE_BITS)], 1 << FEATURE_BITS)
        first += block.num_rows
    share = toxic.mean()
    deviation = np.sqrt(np.maximum(holds[0] * share * (1 - share), 1e-9))
    return (holds[1] >= MIN_DOCUMENTS) & ((holds[1] - share * holds[0]) / deviation >= MIN_SCORE)


def train(texts: pa.Array, toxic: np.ndarray, weight: np.ndarray, rounds: int = 200,
          rate: float = 0.1, decay: float = 1e-4) -> Model:
    """Fit the sentence model to document labels by Adam on the whole sample.

    ``weight`` corrects each document for how its class was sampled. Only
    features that tell toxic documents apart get a weight, so that rare words of
    single documents are not learned by heart. Texts are split block by block,
    and only the telling features stay in memory.
    """
    blocks = list(text_blocks(iter([pa.RecordBatch.from_arrays([texts], names=["text"])]), "text"))
    telling = telling_features(blocks, toxic)
    used = np.flatnonzero(telling)
    columns, sentences, owners = [], [], []
    n_texts = n_sentences = 0
    for block in blocks:
        s = split_sentences(block.column("text"))
        word, place = np.nonzero(telling[s.features])
        columns.append(np.searchsorted(used, s.features[word, place]))
        sentences.append(s.sentence[word] + n_sentences)
        owners.append(s.text + n_texts)
        n_texts, n_sentences = n_texts + block.num_rows, n_sentences + len(s.text)
    column, sentence, owner = np.concatenate(columns), np.concatenate(sentences), np.concatenate(owners)
    weight = weight / weight.sum()
    share = float(np.clip((weight * toxic).sum(), 1e-3, 1 - 1e-3))
    params = np.zeros(len(used) + 1)
    params[-1] = np.log(share) - np.log(max(n_sentences / n_texts, 1.0)) - 2
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, rounds + 1):
        z = np.bincount(sentence, params[column], n_sentences) + params[-1]
        odds = np.logaddexp(0, z)
        clean = np.exp(-np.bincount(owner, odds, n_texts))
        pull = np.where(toxic, -clean / np.maximum(1 - clean, 1e-6), 1.0) * weight
        slope = pull[owner] * np.exp(z - odds)
        gradient = np.append(np.bincount(column, slope[sentence], len(used)) + decay * params[:-1], slope.sum())
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient**2 - square)
        params -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    weights[used] = params[:-1]
    return Model(weights, float(params[-1]))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS,
                    max_chars: int = SAMPLE_CHARS) -> pa.Table:
    """At most ``per_class`` documents of each label, ``(text, toxic, weight)``, chosen by a hash of their id.

    Labels that are null or of an id without text are ignored; of repeated labels the highest counts.
    """
    known = labels.groupBy("id").agg(F.max("toxic").alias("toxic")).filter("id IS NOT NULL AND toxic IS NOT NULL")
    sizes = {bool(r["toxic"]): r["count"] for r in known.groupBy("toxic").count().collect()}
    parts = [known.filter(F.col("toxic") == value).orderBy(F.xxhash64("id"), "id").limit(per_class)
             .withColumn("weight", F.lit(max(size / per_class, 1.0))) for value, size in sizes.items()]
    if not parts:
        return pa.table({"text": pa.array([], pa.string()), "toxic": pa.array([], pa.bool_()),
                         "weight": pa.array([], pa.float64())})
    chosen = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    # Bounded by the sample size, a few hundred kilobytes.
    return (docs.join(F.broadcast(chosen), "id").filter(F.length("text") <= max_chars)
            .select("text", "toxic", "weight").toArrow())


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    label_column: str = "toxic", per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """``(id_column, score, sentences)`` for each row of ``docs``.

    ``score`` is the probability that a label would call the document toxic,
    ``sentences`` the offending ones, of probability 0.5 or more, as
    ``(start, end, score)`` in UTF-8 bytes, end exclusive. A text without words,
    or null, scores 0. Without any labels every score is 0.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sample = labelled_sample(source, labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("boolean").alias("toxic")), per_class)
    model = Model(np.zeros(1 << FEATURE_BITS, np.float32), -np.inf)
    if sample.num_rows:
        model = train(sample.column("text").combine_chunks(), sample.column("toxic").to_numpy(),
                      sample.column("weight").to_numpy())
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            s = split_sentences(block.column("text"))
            z = sentence_logits(s, shared.value)
            found = np.flatnonzero(z >= 0)
            spans = pa.StructArray.from_arrays(
                [pa.array(s.start[found]), pa.array(s.end[found]), pa.array(1 / (1 + np.exp(-z[found])))],
                fields=list(span))
            cuts = np.searchsorted(s.text[found], np.arange(block.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), pa.array(document_scores(s, z, block.num_rows)), pa.ListArray.from_arrays(pa.array(cuts), spans)],
                names=["id", "score", "sentences"])

    id_type = source.schema["id"].dataType.simpleString()
    found = source.mapInArrow(
        score, f"id {id_type}, score double, sentences array<struct<start: long, end: long, score: double>>")
    return found.withColumnRenamed("id", id_column)


def without_toxic(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more; rows without an id stay."""
    scores = toxicity_scores(docs, labels, id_column, text_column)
    toxic = scores.filter(F.col("score") >= threshold).select(id_column).distinct()
    return docs.join(toxic, id_column, "left_anti")
