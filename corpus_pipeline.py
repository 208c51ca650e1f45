"""From raw documents to training sequences, as a chain of stored stages.

Every stage takes the documents that the one before kept, with the columns of the
``documents`` table, and its result is written as Parquet before the next stage
reads it. So a failed run can resume from the last stage that was written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingspark.llm.decontaminate import without_benchmark_passages
from filingspark.llm.jobs import default_vocabulary
from filingspark.llm.near_duplicates import without_near_duplicates
from filingspark.llm.packing import pack_documents
from filingspark.llm.secret_scan import mask_secrets
from filingspark.llm.tables import stored
from filingspark.llm.toxicity import without_toxic
from filingspark.sources.tables import read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the model trained on ``labels`` finds toxic."""
    return without_toxic(docs, read_table(spark, sf_dir, "labels")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return without_near_duplicates(docs).select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a ``benchmark`` item."""
    return without_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark")).select(*docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark and keep every document."""
    masked = mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack_documents(docs, default_vocabulary())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", reject_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_passages", drop_benchmark_passages),
    ("secrets", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
