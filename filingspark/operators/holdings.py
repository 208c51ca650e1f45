"""Holdings rules: unit correction, amendment chains and effective holdings.

Chains are computed on the filings table, which is small next to the holdings,
and the holdings are then joined to the surviving filings on accession number.
No window ever runs over the holdings themselves, so a manager or security that
carries a large share of all rows never lands in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingspark.functions.parsing import strip_text

# Values filed before this date were reported in thousands of dollars.
USD_CUTOVER = dt.date(2023, 1, 3)

USD = "decimal(38,0)"


def in_usd(value: Column, filing_date: Column, cutover: dt.date = USD_CUTOVER) -> Column:
    """Dollar value: x1000 before the cutover filing date; null without a value or a date."""
    v = value.cast(USD)
    return (
        F.when(value.isNull() | filing_date.isNull(), F.lit(None).cast(USD))
        .when(filing_date < F.lit(cutover), (v * F.lit(1000)).cast(USD))
        .otherwise(v)
    )


def values_in_usd(holdings: DataFrame, filings: DataFrame, cutover: dt.date = USD_CUTOVER) -> DataFrame:
    """One row per holding with its filing's date and the value in US dollars."""
    dates = filings.select("accession_number", "filing_date")
    return holdings.join(dates, "accession_number", "left").select(
        "accession_number",
        "infotable_sk",
        "filing_date",
        "value",
        in_usd(F.col("value"), F.col("filing_date"), cutover).alias("value_usd"),
    )


def is_new_holdings(amendmenttype: Column) -> Column:
    return F.coalesce(F.upper(strip_text(amendmenttype)) == "NEW HOLDINGS", F.lit(False))


def chain_filings(filings: DataFrame, covers: DataFrame) -> DataFrame:
    """Holdings-report filings with their chain position and whether amendment rules keep them.

    A chain is the 13F-HR filings (any amendment suffix) of one ``(cik,
    periodofreport)``. Order: filing date (nulls first), amendment number (null as 0),
    accession number. The last filing that is not a new-holdings amendment and
    every filing after it are kept; if all are new holdings, all are kept.
    """
    hr = filings.filter(
        F.upper(F.col("submissiontype")).startswith("13F-HR")
        & F.col("cik").isNotNull()
        & F.col("periodofreport").isNotNull()
    )
    cover = covers.select("accession_number", "amendmentno", "amendmenttype")
    chain = Window.partitionBy("cik", "periodofreport")
    ordered = chain.orderBy(
        F.col("filing_date").asc_nulls_first(),
        F.coalesce(F.col("amendmentno"), F.lit(0)),
        F.col("accession_number"),
    )
    with_pos = (
        hr.join(cover, "accession_number", "left")
        .withColumn("new_holdings", is_new_holdings(F.col("amendmenttype")))
        .withColumn("chain_pos", F.row_number().over(ordered))
    )
    last_base = F.max(F.when(~F.col("new_holdings"), F.col("chain_pos"))).over(chain)
    return with_pos.withColumn("kept", last_base.isNull() | (F.col("chain_pos") >= last_base))


def effective_holdings(holdings: DataFrame, filings: DataFrame, covers: DataFrame,
                       cutover: dt.date = USD_CUTOVER) -> DataFrame:
    """Holdings of the filings that survive amendment rules, with cik, period and dollar value."""
    kept = chain_filings(filings, covers).filter("kept").select(
        "accession_number", "cik", "periodofreport", "filing_date"
    )
    return reported_holdings(holdings, kept, cutover)


def reported_holdings(holdings: DataFrame, filings: DataFrame, cutover: dt.date = USD_CUTOVER, *more: str) -> DataFrame:
    """Holdings of ``filings``, with cik, period, dollar value and the filings' columns ``more``."""
    joined = holdings.join(filings, "accession_number")
    return joined.select(
        "accession_number",
        "infotable_sk",
        "cik",
        "periodofreport",
        "cusip",
        "nameofissuer",
        "sshprnamt",
        "sshprnamttype",
        "putcall",
        "value",
        in_usd(F.col("value"), F.col("filing_date"), cutover).alias("value_usd"),
        *more,
    )


def amendment_chains(filings: DataFrame, covers: DataFrame) -> DataFrame:
    """One row per chain: filing counts by kind, how many survive, the last filing and date span."""
    chained = chain_filings(filings, covers)
    last = F.max_by(F.col("accession_number"), F.col("chain_pos"))
    return chained.groupBy("cik", "periodofreport").agg(
        F.count(F.lit(1)).alias("filings"),
        F.count_if(~F.upper(F.col("submissiontype")).endswith("/A")).alias("originals"),
        F.count_if(F.coalesce(F.upper(strip_text(F.col("amendmenttype"))) == "RESTATEMENT", F.lit(False))).alias("restatements"),
        F.count_if(F.col("new_holdings")).alias("new_holdings"),
        F.count_if(F.col("kept")).alias("kept"),
        last.alias("last_accession"),
        F.min("filing_date").alias("first_filed"),
        F.max("filing_date").alias("last_filed"),
    )


def equity_condition() -> Column:
    """A share position: ``SH`` (any case), no put or call, and a security id."""
    return (F.upper(F.col("sshprnamttype")) == "SH") & F.col("putcall").isNull() & F.col("cusip").isNotNull()


def equity_only(df: DataFrame) -> DataFrame:
    """The share positions among ``df``."""
    return df.filter(equity_condition())
