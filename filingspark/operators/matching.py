"""Matching the managers that filings name to the managers who file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingspark.functions.parsing import STRIP_CHARS


def file_number_key(number: Column) -> Column:
    """A file number without the leading zeros of its parts: ``028-01234`` is ``28-1234``."""
    return F.regexp_replace(number, "(^|-)0+(?=[^-])", "$1")


def name_key(name: Column) -> Column:
    """A name in upper case with single spaces between words."""
    return F.upper(F.regexp_replace(name, f"[{STRIP_CHARS}]+", " "))


def only_filer(covers: DataFrame, key: Column, name: str) -> DataFrame:
    """``(key, name)``: the manager of each key that no other manager's cover page has."""
    return (covers.select(key.alias("key"), "cik").filter("key IS NOT NULL AND cik IS NOT NULL")
            .groupBy("key").agg(F.min("cik").alias(name), F.max("cik").alias("other"))
            .filter(F.col(name) == F.col("other")).drop("other"))


def identify_other_managers(named: dict[str, DataFrame], filings: DataFrame, covers: DataFrame) -> DataFrame:
    """The filing manager behind each manager that filings name, by the first rule with one answer.

    The rules are the row's own cik, its file number, and its name. A number or
    name that several managers file under identifies nobody. ``named`` maps a
    table's name to its rows with the second part of their key as ``key2``.
    """
    rows = None
    for table, own in named.items():
        part = own.select(F.lit(table).alias("table_name"), "accession_number", F.col("key2").cast("bigint").alias("key2"),
                          "name", "cik", file_number_key(F.col("form13ffilenumber")).alias("number_key"),
                          name_key(F.col("name")).alias("name_key"))
        rows = part if rows is None else rows.unionByName(part)
    filed = covers.join(filings.select("accession_number", "cik"), "accession_number")
    by_number = only_filer(filed, file_number_key(F.col("form13ffilenumber")), "number_cik").withColumnRenamed("key", "number_key")
    by_name = only_filer(filed, name_key(F.col("filingmanager_name")), "name_cik").withColumnRenamed("key", "name_key")
    found = rows.join(by_number, "number_key", "left").join(by_name, "name_key", "left")
    rule = (F.when(F.col("cik").isNotNull(), "cik").when(F.col("number_cik").isNotNull(), "file_number")
            .when(F.col("name_cik").isNotNull(), "name"))
    return found.select("table_name", "accession_number", "key2", "name",
                        F.coalesce("cik", "number_cik", "name_cik").alias("filer_cik"), rule.alias("matched_by"))
