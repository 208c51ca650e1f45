"""Shared building blocks of the jobs: typed and warehouse forms of the filing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filingspark.operators.holdings import effective_holdings
from filingspark.operators.normalize import normalize_table
from filingspark.operators.warehouse import by_accession, warehouse_form
from filingspark.schemas import table as lookup_table
from filingspark.sources.tables import read_raw


def typed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Normalized rows of one raw filing table, repeats included."""
    return normalize_table(read_raw(spark, data_dir, name), lookup_table(name))


def typed_by_accession(raw: DataFrame, name: str) -> DataFrame:
    """Normalized rows, hash-partitioned by their stripped accession number *before* they are parsed.

    Key de-duplication needs that shuffle anyway, and doing it first spreads the
    parsing over every task whatever the input file layout.
    """
    return normalize_table(by_accession(raw), lookup_table(name))


def typed_in_parallel(raw: DataFrame, name: str) -> DataFrame:
    """Normalized rows in no particular partitioning, for jobs that shuffle them later.

    Typed rows take less room in a shuffle than raw text, so rows are parsed where
    they are read, unless the files are too few to keep every core busy.
    """
    if raw.rdd.getNumPartitions() < raw.sparkSession.sparkContext.defaultParallelism:
        return typed_by_accession(raw, name)
    return normalize_table(raw, lookup_table(name))


def warehouse(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Warehouse form (one row per key, first delivery wins) of one filing table."""
    return warehouse_form(typed_by_accession(read_raw(spark, data_dir, name), name), name)


def effective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdings after amendment rules, with cik, period and dollar value."""
    return effective_holdings(
        warehouse(spark, data_dir, "infotable"),
        warehouse(spark, data_dir, "submission"),
        warehouse(spark, data_dir, "coverpage"),
    )
