"""Jobs for the holdings queries, the unit rule and amendment handling."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingspark.operators import holdings as H
from filingspark.operators import queries as Q
from filingspark.operators.warehouse import warehouse_form
from filingspark.plans.common import effective, typed, warehouse

# Parameters of the example runs: a busy manager, zero-padded as filed, and the
# security that carries the largest share of all holdings.
EXAMPLE_CIK = "0003000000"
EXAMPLE_SINCE = dt.date(2023, 1, 1)
EXAMPLE_CUSIP = "Q3X77R104"


def manager_holdings(spark: SparkSession, data_dir: str, cik: int | str = EXAMPLE_CIK,
                     since: dt.date = EXAMPLE_SINCE) -> DataFrame:
    """One manager's summed shares and value per issuer and security since a date.

    Selective end to end. Filings: only accession numbers with some delivered row
    carrying that cik are de-duplicated (the filings key is the accession number,
    so each such key keeps all its rows and its winner is exact). Holdings: the
    manager's accession numbers are semi-joined into the raw holdings before the
    key de-duplication, which is partitioned by accession number, so the result
    is the same and only that manager's holdings are ever shuffled.
    """
    raw_filings = typed(spark, data_dir, "submission")
    candidates = raw_filings.filter(F.col("cik") == F.lit(Q.parse_cik(cik))).select("accession_number").distinct()
    filings = warehouse_form(raw_filings.join(candidates, "accession_number", "left_semi"), "submission")
    accessions = Q.manager_filings(filings, cik, since)
    rows = typed(spark, data_dir, "infotable").join(accessions, "accession_number", "left_semi")
    return Q.manager_holdings(warehouse_form(rows, "infotable"), filings, cik, since)


def filings_with_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.filings_with_cover(warehouse(spark, data_dir, "submission"), warehouse(spark, data_dir, "coverpage"))


def security_totals(spark: SparkSession, data_dir: str, cusip: str = EXAMPLE_CUSIP) -> DataFrame:
    """Total value of one security per issuer spelling.

    Only keys with some delivered row naming the security can have it in their
    winning row, so only the rows of those keys are de-duplicated (exact: each kept
    key keeps all its rows).
    """
    rows = typed(spark, data_dir, "infotable")
    keys = rows.filter(F.col("cusip") == F.lit(cusip.strip().upper())).select("accession_number", "infotable_sk").distinct()
    rows = rows.join(keys, ["accession_number", "infotable_sk"], "left_semi")
    return Q.security_totals(warehouse_form(rows, "infotable"), cusip)


def null_counts(spark: SparkSession, data_dir: str, cols: list[str] | None = None) -> DataFrame:
    holdings = warehouse(spark, data_dir, "infotable")
    return Q.null_counts(holdings, cols)


def filing_detail(spark: SparkSession, data_dir: str, accession: str | None = None) -> DataFrame:
    return Q.filing_detail(
        warehouse(spark, data_dir, "infotable"),
        warehouse(spark, data_dir, "submission"),
        warehouse(spark, data_dir, "coverpage"),
        warehouse(spark, data_dir, "summarypage"),
        accession,
    )


def values_in_usd(spark: SparkSession, data_dir: str, cutover: dt.date = H.USD_CUTOVER) -> DataFrame:
    return H.values_in_usd(warehouse(spark, data_dir, "infotable"), warehouse(spark, data_dir, "submission"), cutover)


def effective_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    return effective(spark, data_dir)


def amendment_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.amendment_chains(warehouse(spark, data_dir, "submission"), warehouse(spark, data_dir, "coverpage"))
