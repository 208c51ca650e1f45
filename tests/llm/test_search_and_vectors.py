"""Piece encoding, ranked search and whitening against plain recounts.

All texts and vectors are made up for the tests.
"""

import math
import os
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from filingspark.llm import ranked_search
from filingspark.llm.ranked_search import ranked_documents
from filingspark.llm.sentence_pieces import decode_texts, encode_texts, load_pieces
from filingspark.llm.whitening import refined_eigenvectors, whitened_embeddings

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def odd_texts():
    rng = random.Random(4)
    texts = ["", " ", "  two  spaces ", " " * 4001 + "word", "a" * 3000, "\n\t\r\n", "▁▁ marks", "nul\x00nul", "😀 𝔸 的是 한국어",
             "<s> </s> <0x0A>", "=-" * 700, "héllo wörld. " * 300]
    alphabets = ["ab c", "▁ \na.", "0123 ab", "éàü ñ", "thein gsor ", "的是 一a😀"]
    return texts + ["".join(rng.choices(rng.choice(alphabets), k=rng.randrange(1, 60))) for _ in range(400)]


def test_piece_ids_and_decoded_texts_equal_the_library(spark, model):
    library = SentencePieceProcessor(model_file=model)
    texts = [None, *odd_texts()]
    docs = spark.createDataFrame([(i, t, b"x") for i, t in enumerate(texts)], "doc_id long, text string, ids binary")
    found = decode_texts(encode_texts(docs, model), model).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = library.encode(texts[row["doc_id"]] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["text"] == library.decode(ids)


def test_ids_that_no_text_has_decode_as_the_library_does(model):
    library, pieces, rng = SentencePieceProcessor(model_file=model), load_pieces(model), random.Random(5)
    for _ in range(3000):
        ids = [rng.choice((rng.randrange(3, 32000), rng.randrange(3, 270))) for _ in range(6)]
        assert pieces.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids)


def test_a_text_four_times_as_long_is_no_harder_per_character(model):
    pieces = load_pieces(model)
    calls = []

    class Counted(dict):
        def get(self, *key):
            calls.append(1)
            return dict.get(self, *key)

    tested, pieces.tested = pieces.tested, Counted()
    try:
        counts = []
        for times in (500, 2000):
            calls.clear()
            pieces.split("abcabcabd" * times)
            counts.append(len(calls))
    finally:
        pieces.tested = tested
    assert counts[1] < 5 * counts[0]


def plain_ranking(docs, items, k):
    """Every document scored for every item."""
    def terms(text):
        return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))

    held = [(i, Counter(terms(text))) for i, text in docs]
    held = [(i, own, own.total()) for i, own in held if own]
    n, length = len(held), sum(size for _, _, size in held)
    df = Counter(term for _, own, _ in held for term in own)
    out = []
    for item, text in items:
        scores = []
        for doc, own, size in held:
            m = 25 + 75 * size * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * m))
                        for t in terms(text) if t in own)
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_ranking_equals_scoring_every_document(spark, monkeypatch):
    rng = random.Random(9)
    words = [f"w{int(rng.paretovariate(0.7)) % 300}" for _ in range(4000)]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(0, 80)))) for i in range(600)]
    docs += [(1000 + i, docs[i % 7][1]) for i in range(200)] + [(2000, None), (2001, ""), (2002, "Été W1 w1, W1-w2")]
    items = [(f"q{i}", " ".join(rng.choices(words, k=12))) for i in range(30)]
    items += [("none", None), ("empty", "..."), ("strange", "zzz"), ("again", "w1 W1 w1 été")]
    # Small segments and query blocks, so that bounds are used and blocks are joined.
    monkeypatch.setattr(ranked_search, "SEGMENT_WEIGHTS", 6000)
    frame = spark.createDataFrame([(i, t, 0.5) for i, t in docs], "doc_id long, text string, score double").repartition(3)
    found = ranked_documents(frame, spark.createDataFrame(items, "item_id string, text string"), k=10, block_words=150)
    assert sorted(map(tuple, found.collect())) == plain_ranking(docs, items, 10)


def test_blocks_below_the_best_scores_are_skipped():
    weights = np.zeros((6, 2))
    weights[:3, 0], weights[3:, 0], weights[3:, 1] = 5, 1, 9
    segment = ranked_search.Segment(weights)
    scores = segment.search(np.array([[1, 0]]), np.array([4]))
    assert sorted(scores[0].tolist()) == [0, 0, 0, 5, 5, 5]


def test_ranking_of_no_documents_is_empty(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([("a", "some words")], "item_id string, text string")
    assert ranked_documents(none, items).count() == 0
    assert ranked_documents(none, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


def test_eigenvectors_of_clustered_values_are_exact():
    rng = np.random.default_rng(3)
    q = np.linalg.qr(rng.normal(size=(24, 24)))[0].astype(np.longdouble)
    for _ in range(3):
        q = q @ (1.5 * np.eye(24) - 0.5 * q.T @ q)
    values = np.array([9, 9 - 1e-5, 9 - 2e-5, 4, 4, *np.linspace(3, 1e-3, 19)], np.longdouble)
    found, vectors = refined_eigenvectors((q * values) @ q.T)
    assert np.abs(found - values).max() < 1e-17 * 1000
    assert np.abs(vectors.T @ vectors - np.eye(24)).max() < 1e-16
    # The two equal values have no directions of their own.
    apart = [0, 1, 2, *range(5, 24)]
    signs = np.sign((vectors * q).sum(axis=0))
    assert np.abs(vectors * signs - q)[:, apart].max() < 1e-12


def test_whitening_equals_exact_sums(spark):
    rng = np.random.default_rng(8)
    vectors = (rng.normal(size=(300, 6)) * [3, 2, 1, 0.5, 0.2, 0.1]).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(1000 + i, vectors[0].tolist(), "copy") for i in range(200)]
    rows += [(2000, None, ""), (2001, [1.0, None, 0.0, 0.0, 0.0, 0.0], ""), (2002, [float("nan")] * 6, ""), (2003, [float("inf")] * 6, "")]
    found = whitened_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string")).collect()
    kept = [r for r in rows if r[0] < 2000]
    assert len(found) == 4 * len(kept)
    x = {i: [math.floor(256 * c) for c in v] for i, v, _ in kept}
    fit = sorted(set(map(tuple, x.values())))
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    mean = [Fraction(s, n) for s in sums]
    covariance = np.array([[float(sum((v[i] - mean[i]) * (v[j] - mean[j]) for v in fit) / n) for j in range(6)] for i in range(6)])
    values, axes = (a[..., ::-1] for a in np.linalg.eigh(covariance))
    white = {}
    for row in found:
        own, c = x[row["vec_id"]], row["component"] - 1
        assert row["n"] == n and row["deviation"] == sum((n * a - s)**2 for a, s in zip(own, sums))
        assert row["explained"] == pytest.approx(values[c] / values.sum(), rel=1e-9)
        assert row["identity_error"] < 1e-9
        expected = float(np.dot([float(a - m) for a, m in zip(own, mean)], axes[:, c])) / math.sqrt(values[c])
        white.setdefault(c, []).append((row["whitened"], expected))
    for pairs in white.values():
        got, expected = np.array(pairs).T
        assert min(np.abs(got - expected).max(), np.abs(got + expected).max()) < 1e-9


def test_whitening_without_variance_has_no_rows(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(5)], "vec_id long, embedding array<float>")
    assert whitened_embeddings(same).count() == 0
    assert whitened_embeddings(same.limit(0)).columns[:2] == ["vec_id", "component"]
