"""Shared steps of the corpus operators: reading inputs and storing intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingspark.session import new_run_dir

# Bits of the filter that keeps rows of other ids out of a shuffle; 64 of them make a row of a broadcast table.
FILTER_BITS = 1 << 24


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under ``spark.checkpoint.dir`` and read back.

    Later steps read the files instead of computing ``df`` again, also after an
    executor is lost. Every call takes a new folder.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _possible_ids(rows: DataFrame, ids: DataFrame, column: str) -> tuple[DataFrame, Column]:
    """``rows`` joined to a filter of ``ids(column)``, and whether a row may have one of these ids."""

    def slot(of: DataFrame) -> Column:
        return F.pmod(F.xxhash64(of[column].cast("long")), F.lit(FILTER_BITS))

    bits = ids.select(slot(ids).alias("slot")).groupBy(F.floor(F.col("slot") / 64).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, CAST(slot % 64 AS INT)))").alias("bits"))
    # At most FILTER_BITS / 64 rows, however many ids there are.
    joined = rows.join(F.broadcast(bits), F.floor(slot(rows) / 64) == bits["word"], "left")
    return joined, F.coalesce(F.getbit(bits["bits"], (slot(rows) % 64).cast("int")) == 1, F.lit(False))


def rows_with_ids(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """The ``rows`` whose ``column`` is among ``ids(column)``.

    A filter of fixed size first drops most other rows where they are read, so wide
    rows such as texts are not shuffled only to be dropped. With more than some ten
    million ids it lets most rows pass; the join behind it stays exact.
    """
    joined, possible = _possible_ids(rows, ids, column)
    return joined.filter(possible).select(*[rows[c] for c in rows.columns]).join(ids, column, "left_semi")


def rows_without_ids(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """The ``rows`` whose ``column`` is null or not among ``ids(column)``; most do not move (see ``rows_with_ids``)."""
    joined, possible = _possible_ids(rows, ids, column)
    columns = [rows[c] for c in rows.columns]
    return joined.filter(~possible).select(*columns).union(
        joined.filter(possible).select(*columns).join(ids, column, "left_anti").select(*rows.columns))
