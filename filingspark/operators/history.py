"""Holdings over time: when they were the latest known, and how long positions last."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingspark.operators.holdings import USD_CUTOVER, chain_filings, equity_condition, reported_holdings
from filingspark.session import checkpointed


def holdings_timeline(holdings: DataFrame, filings: DataFrame, covers: DataFrame,
                      cutover: dt.date = USD_CUTOVER) -> DataFrame:
    """Holdings with the days from ``valid_from`` to before ``valid_to`` on which they were the latest known.

    A filing is replaced by the first later one of its manager and period that is
    not a new-holdings amendment. On any day, the valid rows are the effective
    holdings of the filings made until then. Filings without a date never become
    valid, and one replaced on its own day has no rows. The dates are worked out on
    filings, so the holdings are only joined to them.
    """
    later = (Window.partitionBy("cik", "periodofreport").orderBy("chain_pos")
             .rowsBetween(1, Window.unboundedFollowing))
    replaced = F.first(F.when(~F.col("new_holdings"), F.col("filing_date")), ignorenulls=True).over(later)
    dated = (chain_filings(filings.filter(F.col("filing_date").isNotNull()), covers)
             .withColumns({"valid_from": F.col("filing_date"), "valid_to": replaced})
             .filter(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
             .select("accession_number", "cik", "periodofreport", "filing_date", "valid_from", "valid_to"))
    return reported_holdings(holdings, dated, cutover, "valid_from", "valid_to")


def holding_spells(eff: DataFrame) -> DataFrame:
    """Unbroken runs of a manager's reports in which it holds a security, from effective holdings.

    Quarters that the manager did not report neither break nor lengthen a run.
    ``gone_period`` is its first report after the run, null if the run reaches its
    latest one. Windows run over one manager's periods or one position's, never
    over a security's holders.
    """
    positions = checkpointed(eff.groupBy("cik", "cusip", "periodofreport").agg(
        F.sum(F.when(equity_condition(), F.col("sshprnamt"))).alias("shares")))
    calendar = Window.partitionBy("cik").orderBy("periodofreport")
    reports = positions.select("cik", "periodofreport").distinct().select(
        "cik", "periodofreport", F.row_number().over(calendar).alias("report"),
        F.lead("periodofreport").over(calendar).alias("next_period"))
    own = Window.partitionBy("cik", "cusip").orderBy("periodofreport")
    held = positions.filter("shares > 0").join(reports, ["cik", "periodofreport"]).withColumn(
        # Equal along a run, since both numbers rise by one with each of its reports.
        "run", F.col("report") - F.row_number().over(own))
    return held.groupBy("cik", "cusip", "run").agg(
        F.min("periodofreport").alias("first_period"), F.max("periodofreport").alias("last_period"),
        F.count(F.lit(1)).alias("reports"), F.max_by("next_period", "periodofreport").alias("gone_period"),
    ).drop("run")
