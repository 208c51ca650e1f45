"""Who reports whose holdings: coverage per quarter, and the assets each manager decides over.

A manager may report its holdings itself, or file a notice that names the managers
who report them. A report in turn lists the managers it includes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingspark.operators.holdings import USD, USD_CUTOVER, chain_filings, reported_holdings
from filingspark.operators.quality import manager_numbers
from filingspark.session import checkpointed


def quarter_end(day: Column) -> Column:
    """Last day of the calendar quarter containing ``day``."""
    return F.last_day(F.add_months(F.trunc(day, "quarter"), 2))


def reporting_coverage(filings: DataFrame, identified: DataFrame) -> DataFrame:
    """Per manager and quarter, whether its holdings are in its own report, in another manager's, or missing.

    ``identified(accession_number, filer_cik)`` holds the managers that notices name.
    Quarters between a manager's first and last filing are listed even without one.
    """
    kind = F.upper("submissiontype")
    used = filings.filter(F.col("cik").isNotNull() & F.col("periodofreport").isNotNull()
                          & (kind.startswith("13F-HR") | kind.startswith("13F-NT"))).select(
        "accession_number", "cik", quarter_end(F.col("periodofreport")).alias("quarter_end"),
        kind.startswith("13F-HR").alias("holdings"))
    filed = checkpointed(used.groupBy("cik", "quarter_end").agg(F.max("holdings").alias("holdings")))
    starts = F.sequence(F.trunc(F.min("quarter_end"), "quarter"), F.trunc(F.max("quarter_end"), "quarter"), F.expr("INTERVAL 3 MONTHS"))
    calendar = filed.groupBy("cik").agg(starts.alias("starts")).select("cik", F.explode("starts").alias("start")).select(
        "cik", quarter_end(F.col("start")).alias("quarter_end"))
    status = F.when(F.col("holdings"), "holdings").when(~F.col("holdings"), "notice").otherwise("missing")

    notices = used.join(filed.filter("NOT holdings").select("cik", "quarter_end"), ["cik", "quarter_end"], "left_semi")
    reporters = notices.join(identified.select("accession_number", "filer_cik"), "accession_number").filter(
        "filer_cik != cik").select("cik", "quarter_end", "filer_cik").distinct()
    reports = filed.filter("holdings").select(F.col("cik").alias("filer_cik"), "quarter_end", F.lit(True).alias("found"))
    reporters = reporters.join(reports, ["filer_cik", "quarter_end"], "left").groupBy("cik", "quarter_end").agg(
        F.sort_array(F.collect_set("filer_cik")).alias("reported_by"), F.count("found").alias("reports"))

    return calendar.join(filed, ["cik", "quarter_end"], "left").join(reporters, ["cik", "quarter_end"], "left").select(
        "cik", "quarter_end", status.alias("status"),
        F.coalesce("reported_by", F.array().cast("array<bigint>")).alias("reported_by"),
        (F.coalesce("holdings", F.lit(False)) | (F.coalesce("reports", F.lit(0)) > 0)).alias("available"))


def managed_assets(holdings: DataFrame, filings: DataFrame, covers: DataFrame, identified: DataFrame) -> DataFrame:
    """Dollar value per manager and period in its own reports and in those of managers that include it.

    ``identified(accession_number, key2, filer_cik)`` tells the manager behind each
    included-manager number of a filing. A holding that names several managers
    counts in full for each of them. Only the sums per filing and list of numbers
    are spread over managers, never the holdings themselves.
    """
    kept = chain_filings(filings, covers).filter("kept").select("accession_number", "cik", "periodofreport", "filing_date")
    effective = reported_holdings(holdings, kept, USD_CUTOVER, "othermanagers")
    sums = checkpointed(effective.groupBy("accession_number", "cik", "periodofreport", "othermanagers").agg(
        F.count(F.lit(1)).alias("holdings"), F.sum("value_usd").alias("usd")))
    own = sums.groupBy("cik", "periodofreport").agg(F.sum("holdings").alias("own_holdings"), F.sum("usd").alias("own_usd"))

    numbers = identified.select("accession_number", F.col("key2").alias("number"), "filer_cik")
    included = sums.withColumn("number", F.explode(manager_numbers(F.col("othermanagers")))).join(
        numbers, ["accession_number", "number"]).filter("filer_cik != cik").drop("number").distinct()
    per_reporter = included.groupBy("filer_cik", "periodofreport", "cik").agg(
        F.sum("holdings").alias("holdings"), F.sum("usd").alias("usd"))
    others = per_reporter.groupBy(F.col("filer_cik").alias("cik"), "periodofreport").agg(
        F.sum("holdings").alias("included_holdings"), F.sum("usd").alias("included_usd"), F.count(F.lit(1)).alias("reporters"))

    def or_zero(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast(USD if name.endswith("usd") else "bigint").alias(name)

    return own.join(others, ["cik", "periodofreport"], "full").select("cik", "periodofreport", *[
        or_zero(c) for c in ("own_holdings", "own_usd", "included_holdings", "included_usd", "reporters")])
