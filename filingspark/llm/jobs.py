"""Jobs over the corpus tables of a data folder: ``job(spark, data_dir)`` returns one result table.

``documents`` (doc_id, text), ``pages`` (page_id, url, html), ``benchmark``
(item_id, text), ``labels`` (doc_id, toxic) and ``embeddings`` (vec_id, embedding)
are read as ``{name}.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingspark.llm.decontaminate import benchmark_hits
from filingspark.llm.fingerprints import edited_fingerprints, fingerprint_text
from filingspark.llm.html_text import page_texts
from filingspark.llm.licenses import licence_notices
from filingspark.llm.near_duplicates import near_duplicate_classes
from filingspark.llm.packing import pack_documents
from filingspark.llm.pii import BASE_KINDS, personal_data
from filingspark.llm.ranked_search import ranked_documents
from filingspark.llm.secret_scan import BASE_PATTERNS, secret_spans
from filingspark.llm.sentence_pieces import decode_texts, encode_texts
from filingspark.llm.toxicity import THRESHOLD, toxicity_scores
from filingspark.llm.url_filter import url_verdicts
from filingspark.llm.whitening import whitened_embeddings
from filingspark.sources.tables import read_table

URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/"))


def default_vocabulary() -> str:
    """The byte-level vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def default_pieces() -> str:
    """The sentencepiece model file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items, and those items."""
    hits = benchmark_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "spans")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents in training sequences of at most 1024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), default_vocabulary())


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kind(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of the fixed kinds, a digest of their spans, and all spans."""
    found = personal_data(read_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *[_of_kind(k).alias(f"n_{k}") for k in BASE_KINDS],
                        F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels, by checksum of the id, is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scores = toxicity_scores(read_table(spark, data_dir, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "sentences")


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the base patterns, a digest of their spans, and all spans."""
    found = secret_spans(read_table(spark, data_dir, "documents"))
    kinds = [p.kind for p in BASE_PATTERNS]
    base = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *[_of_kind(k).alias(f"n_{k}") for k in kinds],
                        F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    return url_verdicts(read_table(spark, data_dir, "pages"), URL_RULES)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_texts(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    found = edited_fingerprints(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_chars", "edited_sha256", fingerprint_text(F.col("vector")).alias("fingerprint"),
                        fingerprint_text(F.col("edited_vector")).alias("edited_fingerprint"), "near_edited", "near_next")


def licences_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document and the families they name."""
    found = licence_notices(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.array_distinct(F.transform("notices", lambda n: n["family"])).alias("families"), "notices")


def encoded_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentencepiece ids of every document, counted and digested, and a digest of the text decoded from them."""
    model = default_pieces()
    decoded = decode_texts(encode_texts(read_table(spark, data_dir, "documents"), model), model)
    return decoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item's words."""
    return ranked_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    return whitened_embeddings(read_table(spark, data_dir, "embeddings"))
