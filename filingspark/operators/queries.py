"""The four holdings queries and the denormalized filing detail."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


DEFAULT_SINCE = dt.date(2023, 1, 1)


def parse_cik(cik: int | str) -> int:
    """A manager id given as a number or as zero-padded text."""
    return int(str(cik).strip())


def manager_filings(filings: DataFrame, cik: int | str, since: dt.date = DEFAULT_SINCE) -> DataFrame:
    """Accession numbers of one manager's filings for periods on or after ``since``."""
    return filings.filter(
        (F.col("cik") == F.lit(parse_cik(cik))) & (F.col("periodofreport") >= F.lit(since))
    ).select("accession_number")


def manager_holdings(holdings: DataFrame, filings: DataFrame, cik: int | str,
                     since: dt.date = DEFAULT_SINCE) -> DataFrame:
    """One manager's summed shares and value per issuer and security, as filed.

    Issuer names group without regard to case; the smallest spelling is shown.
    """
    accessions = manager_filings(filings, cik, since)
    rows = holdings.join(accessions, "accession_number", "left_semi")
    return rows.groupBy(F.upper("nameofissuer").alias("_issuer"), "cusip").agg(
        F.min("nameofissuer").alias("nameofissuer"),
        F.sum("sshprnamt").alias("shares"),
        F.sum("value").alias("value"),
    ).select("nameofissuer", "cusip", "shares", "value")


def filings_with_cover(filings: DataFrame, covers: DataFrame) -> DataFrame:
    """Inner join of filings and cover pages; the key appears once, lineage is dropped."""
    f = filings.drop("archive", "line_no")
    c = covers.drop("archive", "line_no")
    return f.join(c, "accession_number", "inner")


def security_totals(holdings: DataFrame, cusip: str) -> DataFrame:
    """Total non-null value of one security per issuer spelling (case-blind), largest first."""
    wanted = cusip.strip().upper()
    rows = holdings.filter((F.col("cusip") == F.lit(wanted)) & F.col("value").isNotNull())
    return (
        rows.groupBy(F.upper("nameofissuer").alias("_issuer"))
        .agg(F.min("nameofissuer").alias("nameofissuer"), F.sum("value").alias("total_value"))
        .select("nameofissuer", F.lit(wanted).alias("cusip"), "total_value")
        .orderBy(F.col("total_value").desc(), F.col("nameofissuer").asc())
    )


def null_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Nulls per column in one pass: ``(column_name, nulls, rows)``."""
    names = cols or [c for c in df.columns]
    aggs = [F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(names)]
    counted = df.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls")) for i, c in enumerate(names)
    ]))
    return counted.select(stack.alias("s"), "rows").select("s.column_name", "s.nulls", "rows")


def filing_detail(holdings: DataFrame, filings: DataFrame, covers: DataFrame, summaries: DataFrame,
                  accession: str | None = None) -> DataFrame:
    """One row per holding with its filing, cover-page and summary-page columns repeated."""
    h = holdings
    f = filings.select("accession_number", "filing_date", "submissiontype", "cik", "periodofreport")
    c = covers.select(
        "accession_number", "reportcalendarorquarter", "isamendment", "amendmentno",
        "amendmenttype", "filingmanager_name", "reporttype",
    )
    s = summaries.select("accession_number", "other_included_managers", "table_entry_total", "table_value_total")
    if accession is not None:
        key = F.col("accession_number") == F.lit(accession.strip())
        h, f, c, s = h.filter(key), f.filter(key), c.filter(key), s.filter(key)
    joined = h.join(f, "accession_number").join(c, "accession_number").join(s, "accession_number", "left")
    return joined.select(
        "accession_number", "infotable_sk", "filing_date", "submissiontype", "cik", "periodofreport",
        "reportcalendarorquarter", "isamendment", "amendmentno", "amendmenttype", "filingmanager_name",
        "reporttype", "other_included_managers", "table_entry_total", "table_value_total",
        "nameofissuer", "titleofclass", "cusip", "figi", "value", "sshprnamt", "sshprnamttype", "putcall",
        "investmentdiscretion", "othermanagers", "votingauth_sole", "votingauth_shared", "votingauth_none",
    )
