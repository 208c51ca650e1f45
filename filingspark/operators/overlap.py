"""Exact Jaccard set-similarity join of manager portfolios by prefix filtering.

Pairing managers through every shared security would emit all pairs of the
holders of a popular security, quadratic in its holders. Prefix filtering
(Chaudhuri et al., ICDE 2006; Vernica et al., SIGMOD 2010) avoids that and stays
exact: order securities from rarest to most common; two sets with Jaccard at
least ``t`` must share a security among the first ``|s| - ceil(t * |s|) + 1`` of
each. Candidates come only from those prefixes, so a security held by almost
everyone sits at the end of every order and pairs nobody unless their sets are
tiny. Candidates are then verified exactly by counting their shared securities.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingspark.operators.holdings import equity_only

# Slack on ceil(t * n) so floating-point error can only lengthen a prefix (safe).
_EPS = 1e-9


def manager_security_sets(eff: DataFrame, period: dt.date) -> DataFrame:
    """Distinct ``(cik, cusip)`` of equity holdings in one period."""
    return (
        equity_only(eff).filter(F.col("periodofreport") == F.lit(period)).select("cik", "cusip").distinct()
    )


def jaccard_pairs(sets: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Pairs ``cik_a < cik_b`` of ``(cik, cusip)`` sets with Jaccard >= threshold (threshold > 0)."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]; a zero threshold asks for every pair")
    freq = sets.groupBy("cusip").agg(F.count(F.lit(1)).alias("_freq"))
    by_manager = Window.partitionBy("cik")
    ordered = by_manager.orderBy(F.col("_freq").asc(), F.col("cusip").asc())
    tokens = (
        sets.join(freq, "cusip")
        .withColumn("_n", F.count(F.lit(1)).over(by_manager))
        .withColumn("_pos", F.row_number().over(ordered))
    )
    prefix_len = F.col("_n") - F.ceil(F.col("_n") * F.lit(threshold) - F.lit(_EPS)) + 1
    prefix = tokens.filter(F.col("_pos") <= prefix_len).select("cik", "cusip", "_n")
    a = prefix.select(F.col("cik").alias("cik_a"), "cusip", F.col("_n").alias("n_a"))
    b = prefix.select(F.col("cik").alias("cik_b"), "cusip", F.col("_n").alias("n_b"))
    t = F.lit(threshold)
    candidates = (
        a.join(b, "cusip")
        .filter(
            (F.col("cik_a") < F.col("cik_b"))
            & (F.col("n_b") >= F.col("n_a") * t - _EPS)
            & (F.col("n_a") >= F.col("n_b") * t - _EPS)
        )
        .select("cik_a", "cik_b", "n_a", "n_b")
        .distinct()
    )
    set_a = sets.select(F.col("cik").alias("cik_a"), "cusip")
    set_b = sets.select(F.col("cik").alias("cik_b"), "cusip")
    common = (
        candidates.join(set_a, "cik_a")
        .join(set_b, ["cik_b", "cusip"])
        .groupBy("cik_a", "cik_b", "n_a", "n_b")
        .agg(F.count(F.lit(1)).alias("common"))
    )
    union_size = F.col("n_a") + F.col("n_b") - F.col("common")
    scored = common.select(
        "cik_a", "cik_b", "common", union_size.alias("union_size"),
        (F.col("common") / union_size).alias("jaccard"),
    )
    return scored.filter(F.col("jaccard") >= t)


def portfolio_overlap(eff: DataFrame, period: dt.date, threshold: float = 0.5) -> DataFrame:
    """Manager pairs whose equity security sets in ``period`` overlap by Jaccard >= threshold."""
    return jaccard_pairs(manager_security_sets(eff, period), threshold)
