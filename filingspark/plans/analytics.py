"""Jobs for the holdings analytics over effective holdings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingspark.operators import analytics as A
from filingspark.operators import history, prices
from filingspark.operators.graph import component_sizes, connected_components
from filingspark.operators.overlap import portfolio_overlap as overlap
from filingspark.plans.common import effective, warehouse

# Period of the example overlap run: a quarter end with many reporting managers.
EXAMPLE_PERIOD = dt.date(2020, 9, 30)


def position_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.position_changes(effective(spark, data_dir))


def new_and_closed_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.new_and_closed_positions(A.position_changes(effective(spark, data_dir)))


def security_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.security_flows(A.position_changes(effective(spark, data_dir)))


def top_holders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return A.top_holders(effective(spark, data_dir), k)


def security_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.security_ownership(effective(spark, data_dir))


def manager_portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.manager_portfolio_summary(effective(spark, data_dir))


def period_market_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.period_market_totals(effective(spark, data_dir))


def options_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.options_exposure(effective(spark, data_dir))


def latest_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.latest_portfolios(effective(spark, data_dir))


def approx_holder_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_holder_counts(effective(spark, data_dir))


def approx_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_value_percentiles(effective(spark, data_dir))


def portfolio_overlap(spark: SparkSession, data_dir: str, period: dt.date = EXAMPLE_PERIOD,
                      threshold: float = 0.5) -> DataFrame:
    return overlap(effective(spark, data_dir), period, threshold)


def co_filer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Managers connected through filings naming other managers, as connected components."""
    filers = warehouse(spark, data_dir, "submission").select("accession_number", F.col("cik").alias("src"))
    named = warehouse(spark, data_dir, "othermanager").select("accession_number", F.col("cik").alias("dst")).unionByName(
        warehouse(spark, data_dir, "othermanager2").select("accession_number", F.col("cik").alias("dst"))
    )
    edges = filers.join(named, "accession_number").select("src", "dst")
    groups = component_sizes(connected_components(edges))
    return groups.select(
        F.col("vertex").alias("cik"), F.col("component").alias("group_id"), F.col("size").alias("group_size")
    )


def ownership_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.ownership_concentration(effective(spark, data_dir))


def manager_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.manager_turnover(effective(spark, data_dir))


def portfolio_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.portfolio_growth(effective(spark, data_dir))


def share_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.share_splits(effective(spark, data_dir))


def holding_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.holding_spells(effective(spark, data_dir))


def holdings_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.holdings_timeline(*[warehouse(spark, data_dir, t) for t in ("infotable", "submission", "coverpage")])
