"""Very long texts and passages that many texts share. All texts are made up for the tests."""

import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from filingspark.llm.decontaminate import find_windows, index_items
from filingspark.llm.html_text import main_text
from filingspark.llm.packing import token_ids
from filingspark.llm.pii import find_personal_data
from filingspark.llm.secret_scan import mask_secrets
from filingspark.llm.toxicity import THRESHOLD, document_scores, sentence_logits, split_sentences, train
from filingspark.llm.words import split_words


@pytest.mark.parametrize("char", [" ", "\t", "\n"])
def test_very_long_white_space_has_the_ids_of_the_tokenizer(char):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = f"before{char * 1_200_000}after"
    assert token_ids(text, vocabulary) == Tokenizer.from_file(vocabulary).encode(text, add_special_tokens=False).ids


def test_many_clean_documents_in_one_are_clean_and_one_toxic_sentence_is_found():
    rng = random.Random(2)
    words = [f"word{i}" for i in range(400)]

    def sentence(*more):
        return " ".join(rng.choices(words, k=9) + list(more)) + "."

    clean = [" ".join(sentence() for _ in range(12)) for _ in range(600)]
    # Now and then a clean text holds one of the words that toxic sentences are made of.
    clean = [text + " " + sentence("vile") if i % 40 == 0 else text for i, text in enumerate(clean)]
    toxic = [" ".join([*(sentence() for _ in range(6)), sentence("vile", "scum", "vermin")]) for _ in range(200)]
    model = train(pa.array(clean + toxic), np.arange(800) >= 600, np.ones(800))

    def score(text):
        sentences = split_sentences(pa.array([text]))
        return document_scores(sentences, sentence_logits(sentences, model), 1)[0]

    joined = " ".join(clean + clean)
    assert score(joined) < THRESHOLD <= score(joined + toxic[0])
    assert score("") == 0


def test_windows_of_a_passage_in_all_items_are_found_once_per_place():
    passage = " ".join(f"shared{i}" for i in range(14))
    items = pa.array([f"{passage} own{i} {' '.join(f'item{i}x{j}' for j in range(9))}" for i in range(500)])
    index = index_items(items)
    words = split_words(pa.array([f"start {passage} end"] * 50))
    found = list(find_windows(words.hashes, words.bounds, index))
    assert sum(len(first) for _, first, _, _ in found) == 50 * 5
    _, _, window, part = found[0]
    assert {tuple(part.items[part.cuts[w]:part.cuts[w + 1]]) for w in window.tolist()} == {tuple(range(500))}


def seconds(work):
    started = time.perf_counter()
    work()
    return time.perf_counter() - started


def test_contact_lists_take_time_in_proportion():
    line = "Ann, ann{0}@mail.example, call 555-010-{0:04d}\n"
    short, long = ("".join(line.format(i % 10000) for i in range(n)) for n in (4000, 16000))
    assert seconds(lambda: find_personal_data(long)) < 8 * seconds(lambda: find_personal_data(short)) + 0.5


def test_masking_a_long_list_keeps_all_that_is_between_the_secrets(spark):
    rng = random.Random(3)
    texts = ["é😀 " * 5000 + "\n".join(f"{i} {rng.randbytes(16).hex()} end" for i in range(n)) for n in (10, 3000)]
    texts += ["x" * 4096 + "token=abcdef1234567890abcdef1234567890" + "y" * 10, "token: abcdefgh", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in mask_secrets(docs).collect()}
    for i in (0, 1):
        assert found[i] == re.sub("[0-9a-f]{24,}", "[secret]", texts[i])
    assert found[2] == "x" * 4096 + "[secret]" and found[3] == "[secret]" and found[4] == ""


BODY = "<p>" + "Long article text. " * 20 + "</p>"
TEXT = " ".join(["Long article text."] * 20)


@pytest.mark.parametrize("page, expected", [
    (f"<article><section id='search-methods'>{BODY}</section></article>", TEXT),
    (f"<article>{BODY}<h2 id='related-work'>Earlier</h2><p class='share-price'>Price</p></article>", f"{TEXT} Earlier Price"),
    (f"<body><form id='page'><div>{BODY}</div></form></body>", TEXT),
    (f"<main>{BODY}<article class='card'>Card</article></main>", f"{TEXT} Card"),
    (f"<article><p title=it's>one</p><p>two isn't three</p></article>", "one two isn't three"),
    (f"<article>{BODY}<div class='comment-list'>bad</div><div class='share-buttons'>bad</div><form><p>bad</p></form></article>", TEXT),
    ("<div>" * 100_000 + "deep", "deep"),
])
def test_the_whole_article_is_kept(page, expected):
    assert main_text(page) == expected
