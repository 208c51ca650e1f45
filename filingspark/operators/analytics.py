"""Holdings analytics over effective holdings.

Distinct counts are written as nested group-bys rather than ``countDistinct``:
an accession number belongs to exactly one manager, so grouping first by
``(..., cik, accession_number)`` and counting rows at the next level gives exact
distinct counts with partial aggregation at every level and no ``Expand``. That
keeps the security holding a tenth of all rows from ever becoming one big group
in a single task: each level is combined map-side before its shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingspark.functions.parsing import strip_text
from filingspark.operators.holdings import USD, equity_condition, equity_only
from filingspark.session import checkpointed


def zero_usd() -> Column:
    return F.lit(0).cast(USD)


def previous_quarter_end(p: Column) -> Column:
    """Last day of the calendar quarter before the one containing ``p``."""
    return F.date_sub(F.trunc(p, "quarter"), 1)


def position_changes(eff: DataFrame) -> DataFrame:
    """Quarter-over-quarter share change per manager and security (see ``compared_positions``)."""
    return compared_positions(eff).withColumn("change", F.col("shares") - F.col("prev_shares"))


def compared_positions(eff: DataFrame, with_values: bool = False) -> DataFrame:
    """Shares, and dollar values if asked for, of each position in a period and in the quarter before.

    Only periods where the manager reported both the period and the quarter
    before it are compared; a security held in either gives a row. Holdings are
    read once: everything below works on their stored sums per manager, security
    and period, where every position counts for its own period and for the one after.
    """
    equity = equity_condition()
    measures = {"shares": ("sshprnamt", F.lit(0).cast("bigint"))} | ({"value_usd": ("value_usd", zero_usd())} if with_values else {})
    positions = checkpointed(eff.filter(F.col("cik").isNotNull()).groupBy("cik", "cusip", "periodofreport").agg(
        *[F.coalesce(F.sum(F.when(equity, F.col(source))), none).cast(eff.schema[source].dataType).alias(name)
          for name, (source, none) in measures.items()],
        F.count_if(equity).alias("equity_rows"),
    ))
    reported = positions.select("cik", "periodofreport").distinct()
    pairs = reported.withColumn("prev_period", previous_quarter_end(F.col("periodofreport"))).join(
        reported.withColumnRenamed("periodofreport", "prev_period"), ["cik", "prev_period"])
    compared = pairs.select("cik", "periodofreport", F.explode(F.array(
        F.struct(F.col("periodofreport").alias("held_in"), F.lit(True).alias("current")),
        F.struct(F.col("prev_period").alias("held_in"), F.lit(False).alias("current")),
    )).alias("_side")).select("cik", "periodofreport", "_side.*")
    held = positions.filter("equity_rows > 0").withColumnRenamed("periodofreport", "held_in").drop("equity_rows")
    return held.join(compared, ["cik", "held_in"]).groupBy("cik", "cusip", "periodofreport").agg(*[
        F.sum(F.when(F.col("current") == current, F.col(name)).otherwise(none)).cast(held.schema[name].dataType)
        .alias(name if current else f"prev_{name}")
        for name, (_, none) in measures.items() for current in (True, False)])


def new_and_closed_positions(changes: DataFrame) -> DataFrame:
    s, p = F.col("shares"), F.col("prev_shares")
    return changes.groupBy("cik", "periodofreport").agg(
        F.count_if((s > 0) & (p == 0)).alias("opened"),
        F.count_if((p > 0) & (s == 0)).alias("closed"),
        F.count_if(s > 0).alias("held"),
        F.count_if((s > 0) & (p > 0)).alias("carried"),
    )


def security_flows(changes: DataFrame) -> DataFrame:
    s, p, c = F.col("shares"), F.col("prev_shares"), F.col("change")
    return changes.groupBy("cusip", "periodofreport").agg(
        F.count_if(c > 0).alias("buyers"),
        F.count_if(c < 0).alias("sellers"),
        F.count_if((p == 0) & (s > 0)).alias("openers"),
        F.count_if((p > 0) & (s == 0)).alias("exits"),
        F.sum(c).alias("net_change"),
    )


def _no_options(eff: DataFrame) -> DataFrame:
    return eff.filter(F.col("putcall").isNull() & F.col("cusip").isNotNull())


def top_holders(eff: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest holders by dollar value per security and period (ties by cik)."""
    per_manager = (
        _no_options(eff)
        .groupBy("cusip", "periodofreport", "cik")
        .agg(F.sum("value_usd").alias("value_usd"), F.sum("sshprnamt").alias("shares"))
        .filter(F.col("value_usd").isNotNull())
    )
    w = Window.partitionBy("cusip", "periodofreport").orderBy(F.col("value_usd").desc(), F.col("cik").asc())
    ranked = per_manager.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("cusip", "periodofreport", "rank", "cik", "value_usd", "shares")


def security_ownership(eff: DataFrame) -> DataFrame:
    """Holders, filings, shares and dollar value per security and period (equity rows)."""
    per_filing = equity_only(eff).groupBy("cusip", "periodofreport", "cik", "accession_number").agg(
        F.sum("sshprnamt").alias("shares"), F.sum("value_usd").alias("value_usd")
    )
    per_manager = per_filing.groupBy("cusip", "periodofreport", "cik").agg(
        F.count(F.lit(1)).alias("filings"), F.sum("shares").alias("shares"), F.sum("value_usd").alias("value_usd")
    )
    return per_manager.groupBy("cusip", "periodofreport").agg(
        F.count(F.lit(1)).alias("holders"),
        F.sum("filings").alias("filings"),
        F.sum("shares").alias("shares"),
        F.sum("value_usd").cast(USD).alias("value_usd"),
    )


def approx_holder_counts(eff: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct managers per security and period (equity rows).

    A sketch holds no more than its few managers until there are many, and has a
    fixed size from then on, so neither many small securities nor the hottest one
    need much memory. The estimate is kept within [1, holdings].
    """
    # The standard error of 2^k registers is 1.04 / sqrt(2^k).
    registers = math.ceil(2 * math.log2(1.04 / rsd))
    per_manager = equity_only(eff).groupBy("cusip", "periodofreport", "cik").agg(F.count(F.lit(1)).alias("_rows"))
    agg = per_manager.groupBy("cusip", "periodofreport").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("cik", registers)).alias("_approx"), F.sum("_rows").alias("_rows")
    )
    bounded = F.least(F.greatest(F.col("_approx"), F.lit(1)), F.col("_rows"))
    return agg.select("cusip", "periodofreport", bounded.cast("bigint").alias("approx_holders"))


def approx_value_percentiles(eff: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of holding dollar values per period.

    ``percentile_approx`` keeps a bounded quantile sketch per group and returns
    values that occur in the data, with rank error at most ``n / accuracy``.
    """
    rows = eff.filter(F.col("value_usd").isNotNull())
    q = F.percentile_approx("value_usd", [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("periodofreport").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(
        "periodofreport", "n",
        *[F.col("_q").getItem(i).cast(USD).alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def manager_portfolio_summary(eff: DataFrame) -> DataFrame:
    """Positions, dollar total, largest position and top-ten weight per manager and period."""
    positions = _no_options(eff).groupBy("cik", "periodofreport", "cusip").agg(F.sum("value_usd").alias("v"))
    w = Window.partitionBy("cik", "periodofreport").orderBy(F.col("v").desc_nulls_last(), F.col("cusip").asc())
    ranked = positions.withColumn("_rn", F.row_number().over(w))
    agg = ranked.groupBy("cik", "periodofreport").agg(
        F.count(F.lit(1)).alias("positions"),
        F.sum("v").cast(USD).alias("total_usd"),
        F.max(F.when((F.col("_rn") == 1) & F.col("v").isNotNull(), F.col("cusip"))).alias("largest_cusip"),
        F.sum(F.when(F.col("_rn") <= 10, F.col("v"))).alias("_top10"),
    )
    weight = F.when(
        F.col("total_usd").isNotNull() & (F.col("total_usd") != 0),
        F.col("_top10").cast("double") / F.col("total_usd").cast("double"),
    )
    return agg.select("cik", "periodofreport", "positions", "total_usd", "largest_cusip", weight.alias("top10_weight"))


def period_market_totals(eff: DataFrame) -> DataFrame:
    """Managers, filings, holdings and dollar value per reporting period."""
    per_filing = eff.groupBy("periodofreport", "cik", "accession_number").agg(
        F.count(F.lit(1)).alias("holdings"),
        F.sum("value_usd").alias("value_usd"),
        F.count_if(F.col("value_usd").isNull()).alias("null_values"),
    )
    per_manager = per_filing.groupBy("periodofreport", "cik").agg(
        F.count(F.lit(1)).alias("filings"),
        F.sum("holdings").alias("holdings"),
        F.sum("value_usd").alias("value_usd"),
        F.sum("null_values").alias("null_values"),
    )
    return per_manager.groupBy("periodofreport").agg(
        F.count(F.lit(1)).alias("managers"),
        F.sum("filings").alias("filings"),
        F.sum("holdings").alias("holdings"),
        F.sum("value_usd").cast(USD).alias("value_usd"),
        F.sum("null_values").alias("null_values"),
    )


def options_exposure(eff: DataFrame) -> DataFrame:
    """Put and call dollar value and holders per security and period, and their ratio."""
    kind = F.upper(strip_text(F.col("putcall")))
    options = eff.withColumn("_kind", kind).filter(F.col("_kind").isin("PUT", "CALL") & F.col("cusip").isNotNull())
    per_manager = options.groupBy("cusip", "periodofreport", "cik", "_kind").agg(F.sum("value_usd").alias("v"))
    is_put, is_call = F.col("_kind") == "PUT", F.col("_kind") == "CALL"
    agg = per_manager.groupBy("cusip", "periodofreport").agg(
        F.coalesce(F.sum(F.when(is_put, F.col("v"))), zero_usd()).cast(USD).alias("put_usd"),
        F.coalesce(F.sum(F.when(is_call, F.col("v"))), zero_usd()).cast(USD).alias("call_usd"),
        F.count_if(is_put).alias("put_holders"),
        F.count_if(is_call).alias("call_holders"),
    )
    ratio = F.when(F.col("call_usd") != 0, F.col("put_usd").cast("double") / F.col("call_usd").cast("double"))
    return agg.withColumn("put_call_ratio", ratio)


def latest_portfolios(eff: DataFrame) -> DataFrame:
    """Each manager's positions in its latest period with equity holdings."""
    per_period = equity_only(eff).groupBy("cik", "periodofreport", "cusip").agg(
        F.min("nameofissuer").alias("nameofissuer"),
        F.coalesce(F.sum("sshprnamt"), F.lit(0).cast("bigint")).alias("shares"),
        F.sum("value_usd").alias("value_usd"),
    )
    latest = F.max("periodofreport").over(Window.partitionBy("cik"))
    held = per_period.filter(F.col("cik").isNotNull()).withColumn("_latest", latest)
    return held.filter(F.col("periodofreport") == F.col("_latest")).select(
        "cik", "cusip", "periodofreport", "nameofissuer", "shares", F.col("value_usd").cast(USD).alias("value_usd")
    )


def ownership_concentration(eff: DataFrame) -> DataFrame:
    """How concentrated each security's ownership is per period (equity rows).

    Per manager the dollar value is summed (managers whose sum is null are left
    out). ``hhi`` is the Herfindahl-Hirschman index of the holders' dollar shares,
    sum((v / V)^2): 1.0 for a single holder, near 0 for widely held. ``top_share``
    is the largest holder's share. Two partial aggregations, no window, so the
    security held by almost everyone costs one combined row per task.
    """
    per_manager = equity_only(eff).groupBy("cusip", "periodofreport", "cik").agg(F.sum("value_usd").alias("v"))
    held = per_manager.filter(F.col("v").isNotNull())
    agg = held.groupBy("cusip", "periodofreport").agg(
        F.count(F.lit(1)).alias("holders"),
        F.sum("v").cast(USD).alias("total_usd"),
        F.max("v").alias("_top"),
        F.sum(F.col("v").cast("double") * F.col("v").cast("double")).alias("_sq"),
    ).filter(F.col("total_usd") > 0)
    total = F.col("total_usd").cast("double")
    return agg.select(
        "cusip", "periodofreport", "holders", "total_usd",
        (F.col("_top").cast("double") / total).alias("top_share"),
        (F.col("_sq") / (total * total)).alias("hhi"),
    )
