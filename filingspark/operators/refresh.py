"""Keeping stored effective holdings current as archives arrive.

An archive can only change the portfolios of the managers and periods whose filings
it delivers. Those are found on the filings, which are few next to the holdings, and
amendment rules are applied again to their holdings alone.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingspark.functions.archives import archive_window_start
from filingspark.functions.parsing import strip_text
from filingspark.operators.holdings import effective_holdings
from filingspark.operators.warehouse import warehouse_form
from filingspark.session import checkpointed
from filingspark.sources.portfolios import PORTFOLIO

TABLES = ("submission", "coverpage", "infotable")


class Refresh(NamedTuple):
    """Portfolios that an archive may change, with their effective holdings without and with it."""

    portfolios: DataFrame
    before: DataFrame
    after: DataFrame


def latest_archive(submissions: DataFrame) -> str | None:
    """The last archive, by filing window, that delivers a holdings report."""
    reports = submissions.filter(F.upper(strip_text(F.col("submissiontype"))).startswith("13F-HR"))
    last = reports.select("archive").distinct().orderBy(
        archive_window_start("archive").desc_nulls_first(), F.col("archive").desc()).first()
    return last and last["archive"]


def archive_effect(typed: dict[str, DataFrame], archive: str) -> Refresh:
    """What ``archive`` changes, from the normalized rows of the three tables in ``TABLES``."""
    others: Column = ~F.col("archive").eqNullSafe(F.lit(archive))
    filings, covers, holdings = (typed[name] for name in TABLES)
    delivered = [typed[name].filter(~others).select("accession_number") for name in TABLES]
    touched = delivered[0].union(delivered[1]).union(delivered[2]).distinct()
    now, then = (warehouse_form(rows, "submission") for rows in (filings, filings.filter(others)))
    either = checkpointed(now.select("accession_number", *PORTFOLIO).union(then.select("accession_number", *PORTFOLIO))
                          .filter("cik IS NOT NULL AND periodofreport IS NOT NULL").distinct())
    portfolios = checkpointed(either.join(touched, "accession_number", "left_semi").select(*PORTFOLIO).distinct())
    concerned = either.join(portfolios, PORTFOLIO, "left_semi").select("accession_number").distinct()
    own = checkpointed(holdings.join(concerned, "accession_number", "left_semi"))

    def effective(kept: Column, forms: DataFrame) -> DataFrame:
        found = effective_holdings(warehouse_form(own.filter(kept), "infotable"), forms,
                                   warehouse_form(covers.filter(kept), "coverpage"))
        return found.join(portfolios, PORTFOLIO, "left_semi").select(*found.columns)

    return Refresh(portfolios, effective(others, then), effective(F.lit(True), now))


def changed_portfolios(refresh: Refresh) -> DataFrame:
    """Holdings added and removed per changed portfolio, and how many it has now."""
    key = [*PORTFOLIO, "accession_number", "infotable_sk"]
    sides = refresh.before.select(*key, F.lit(1).alias("then"), F.lit(0).alias("now")).unionByName(
        refresh.after.select(*key, F.lit(0).alias("then"), F.lit(1).alias("now")))
    holdings = sides.groupBy(*key).agg(F.max("then").alias("then"), F.max("now").alias("now"))
    return holdings.groupBy(*PORTFOLIO).agg(
        F.count_if(F.col("now") > F.col("then")).alias("added"), F.count_if(F.col("then") > F.col("now")).alias("removed"),
        F.sum("now").alias("holdings")).filter("added + removed > 0")
