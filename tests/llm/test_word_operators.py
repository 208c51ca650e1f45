"""Word hashing, near duplicates, benchmark passages, toxicity and packing against plain recounts.

All texts are made up for the tests.
"""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from filingspark.llm.bag_minhash import shingle_counts, signatures
from filingspark.llm import near_duplicates
from filingspark.llm.decontaminate import benchmark_hits, without_benchmark_passages
from filingspark.llm.near_duplicates import near_duplicate_classes, without_near_duplicates
from filingspark.llm.packing import hilbert_index, pack_documents
from filingspark.llm.toxicity import toxicity_scores
from filingspark.llm.words import split_words

SCHEMA = "doc_id long, text string, spans string, id long"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def frame(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 7) for i, t in texts], SCHEMA)


def prose(seed, n):
    rng = random.Random(seed)
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def test_words_hash_alike_wherever_they_stand():
    texts = ["The cat, the CAT!", None, "", "été 12x été", "cat"]
    words = split_words(pa.array(texts))
    seen = {}
    for i, text in enumerate(texts):
        own = words.hashes[words.bounds[i]:words.bounds[i + 1]].tolist()
        assert len(own) == len(words_of(text))
        for word, value in zip(words_of(text), own):
            assert seen.setdefault(word, value) == value
    assert len(set(seen.values())) == len(seen)


def test_signatures_estimate_weighted_similarity():
    a, b = prose(1, 400), prose(1, 400)[:300] + prose(2, 100)
    texts = pa.array([" ".join(a + a[:50] * 3), " ".join(b + b[:50])])
    words = split_words(texts)
    owner, shingles, counts = shingle_counts(words.hashes, words.bounds, 5)
    left, right = (Counter(dict(zip(shingles[owner == i].tolist(), counts[owner == i].tolist()))) for i in (0, 1))
    exact = sum((left & right).values()) / sum((left | right).values())
    signature = signatures(owner, shingles, counts, 2, 4000)
    assert abs((signature[0] == signature[1]).mean() - exact) < 0.04


def test_near_duplicates(spark):
    base = prose(3, 200)
    near, far = base.copy(), base.copy()
    near[100] = "changed"
    for i in range(0, 200, 8):
        far[i] = "other"
    texts = [(5, " ".join(base)), (6, " ".join(base).upper()), (7, " ".join(near)), (8, " ".join(far)), (9, None),
             (10, ""), (11, "short text"), (12, "short text"), (13, " ".join(prose(4, 30000))), (None, "no id"), (14, "...")]
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(frame(spark, texts)).collect()}
    assert classes == {5: 5, 6: 5, 7: 5, 8: 8, 9: 9, 10: 9, 11: 11, 12: 11, 13: 13, 14: 14}
    kept = without_near_duplicates(frame(spark, texts))
    assert kept.count() == 7 and set(kept.columns) == {"doc_id", "text", "spans", "id"}
    assert near_duplicate_classes(frame(spark, [])).count() == 0


def test_near_duplicates_in_a_family_of_one_template(spark):
    # Any two texts share the template, about 0.7 of their shingles; each third text has a near copy,
    # and a group of texts are all near copies of each other.
    template, texts = prose(10, 330), []
    for i in range(150):
        own = template + prose(1000 + i, 70)
        texts.append((2 * i, " ".join(own)))
        if i % 3 == 0:
            texts.append((2 * i + 1, " ".join(own[:-10] + prose(5000 + i, 10))))
    texts += [(5000 + i, " ".join(prose(11, 400) + [f"last{i}"])) for i in range(100)]
    shingles = {i: {tuple(w[k:k + 5]) for k in range(len(w) - 4)} for i, t in texts for w in [t.split()]}
    expected = {}
    for i, own in shingles.items():
        near = [j for j, other in shingles.items() if j != i and len(own & other) >= 0.8 * len(own | other)]
        expected[i] = min([i, *near])
    assert len(set(expected.values())) == 150 + 1
    found = near_duplicate_classes(frame(spark, texts)).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == expected


def test_pairs_compared_grow_with_a_family_and_not_with_its_square(spark, monkeypatch):
    # Edited copies of one text, some of them alike enough and some not.
    rows = []
    verify = near_duplicates.verified_links
    monkeypatch.setattr(near_duplicates, "verified_links", lambda pairs, *more: (rows.append(pairs.count()), verify(pairs, *more))[1])
    compared = []
    for size in (150, 300):
        rng, base, texts = random.Random(1), prose(21, 300), [(0, " ".join(prose(21, 300)))]
        for i in range(1, size):
            own = base.copy()
            for _ in range(rng.randrange(1, 12)):
                own[rng.randrange(300)] = f"edit{rng.random()}"
            texts.append((i, " ".join(own)))
        rows.clear()
        near_duplicate_classes(frame(spark, texts)).count()
        compared.append(sum(rows))
    assert compared[1] < 3 * compared[0]


@pytest.mark.parametrize("block_words", [2_000_000, 5])
def test_benchmark_passages(spark, block_words):
    item, short = prose(5, 30), ["tiny", "item"]
    texts = [(1, " ".join(prose(6, 50) + item[5:20] + prose(7, 5))), (2, " ".join(item[5:14])), (3, "A Tiny ITEM, tiny"),
             (4, None), (5, ""), (6, " ".join(prose(8, 20000) + item))]
    items = spark.createDataFrame([("b", " ".join(item)), ("a", " ".join(short)), ("c", None), ("d", "..."), (None, "x")],
                                  "item_id string, text string")
    hits = {r["doc_id"]: r for r in benchmark_hits(frame(spark, texts), items, block_words=block_words).collect()}
    found = {i: (r["n_words"], r["n_hit"], r["items"]) for i, r in hits.items()}
    assert found == {1: (70, 15, ["b"]), 2: (9, 0, []), 3: (4, 2, ["a"]), 4: (0, 0, []), 5: (0, 0, []),
                     6: (20030, 30, ["b"])}
    assert hits[1]["spans"][0].asDict() == {"start": 50, "end": 65}
    assert {r["doc_id"] for r in without_benchmark_passages(frame(spark, texts), items).collect()} == {2, 4, 5}
    assert benchmark_hits(frame(spark, texts), items.limit(0)).filter("n_hit > 0").count() == 0


@pytest.mark.parametrize("block_words", [2_000_000, 5])
def test_benchmark_passages_keep_every_row(spark, block_words):
    first, second = " ".join(prose(5, 30)), " ".join(prose(6, 30))
    items = spark.createDataFrame([("a", first), ("b", second)], "item_id string, text string")
    texts = [(1, first), (1, second), (1, "other"), (None, second), (None, "other")]
    hits = benchmark_hits(frame(spark, texts), items, block_words=block_words).collect()
    assert sorted((r["doc_id"] or 0, r["items"]) for r in hits) == [(0, []), (0, ["b"]), (1, []), (1, ["a"]), (1, ["b"])]


def test_toxicity_is_learned_from_documents_and_found_in_sentences(spark):
    rng = random.Random(9)
    texts, labels = [], []
    for i in range(600):
        toxic = i % 5 == 0
        sentences = [" ".join(prose(rng.random(), 6)) for _ in range(5)]
        if toxic:
            sentences[2] += rng.choice([" vilething", " vilestuff"])
        texts.append((i, ". ".join(sentences)))
        labels.append((i, int(toxic)))
    labels += [(0, None), (None, 1)]
    known = spark.createDataFrame([x for x in labels if x[0] is None or x[0] % 3], "doc_id long, toxic int")
    scores = {r["doc_id"]: r for r in toxicity_scores(frame(spark, texts + [(900, None), (901, ""), (902, "a " * 50000)]), known).collect()}
    held_out = [i for i in range(600) if i % 3 == 0]
    assert np.mean([(scores[i]["score"] >= 0.7) == (i % 5 == 0) for i in held_out]) > 0.97
    start, end, _ = scores[15]["sentences"][0]
    assert "vile" in texts[15][1][start:end] and end - start < 50
    assert scores[900]["score"] == scores[901]["score"] == 0 and scores[902]["score"] < 0.7
    assert toxicity_scores(frame(spark, texts[:3]), known.limit(0)).filter("score > 0").count() == 0


def test_hilbert_neighbours_are_adjacent():
    points = np.array([(x, y, z) for x in range(4) for y in range(4) for z in range(4)])
    order = points[np.argsort(hilbert_index(points, 2))]
    assert (np.abs(np.diff(order, axis=0)).sum(axis=1) == 1).all()


def test_packing_keeps_every_token(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [(1, " ".join(prose(1, 900))), (2, None), (3, ""), (4, "  odd \n\n spacing\t"), (5, "<|endoftext|>"), (5, "again and again"),
             (None, "no id"), (6, "é" * 3000), (7, "one  <|endoftext|> two<|endoftext|><|endoftext|")]
    pieces = pack_documents(frame(spark, texts), vocabulary).collect()
    tokenizer = Tokenizer.from_file(vocabulary)
    expected = Counter()
    for doc_id, text in texts:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted((p for p in pieces if p["doc_id"] == doc_id and p["doc_tokens"] == len(ids)), key=lambda p: p["start"])
        assert sum(p["length"] for p in own) == len(ids)
        for p in own:
            assert p["ids_crc32"] == zlib.crc32(ids[p["start"]:p["start"] + p["length"]].tobytes())
            expected[p["sequence_id"]] += p["length"]
    assert all(n == 1024 or n & (n - 1) == 0 for n in expected.values())
    for sequence in expected:
        own = sorted((p["offset"], p["length"]) for p in pieces if p["sequence_id"] == sequence)
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
    assert pack_documents(frame(spark, []), vocabulary).count() == 0
