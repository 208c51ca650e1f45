"""Jobs for the data-quality audits and identifier lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingspark.operators import coverage, matching, prices
from filingspark.operators import quality as Qa
from filingspark.operators.normalize import normalize_table
from filingspark.operators.warehouse import by_accession, key_not_null
from filingspark.plans.common import typed, warehouse
from filingspark.schemas import CHILD_TABLES, LOAD_ORDER
from filingspark.session import new_run_dir
from filingspark.sources.tables import read_raw


def find_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    children = {name: typed(spark, data_dir, name) for name in CHILD_TABLES}
    return Qa.find_orphans(typed(spark, data_dir, "submission"), children)


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys delivered more than once; rows are partitioned by accession before parsing (see ``by_accession``)."""
    reports = [
        Qa.duplicate_key_report(normalize_table(by_accession(read_raw(spark, data_dir, name)), name), name)
        for name in LOAD_ORDER
    ]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def filing_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return Qa.filing_index(warehouse(spark, data_dir, "submission"))


def validate_infotable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of the holdings; rows with a null key part are quarantined in a rejects table."""
    rows = typed(spark, data_dir, "infotable")
    quarantine = f"{new_run_dir(spark, 'validate-infotable')}/null_key_rows"
    rows.filter(~key_not_null(["accession_number", "infotable_sk"])).write.mode("overwrite").parquet(quarantine)
    return Qa.audit_table(read_raw(spark, data_dir, "infotable"), "infotable")


def validate_filing_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same audit for the six other filing tables, with a table_name column."""
    parts = [
        Qa.audit_table(read_raw(spark, data_dir, name), name).select(F.lit(name).alias("table_name"), "*")
        for name in LOAD_ORDER if name != "infotable"
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def issuer_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return Qa.issuer_name_variants(warehouse(spark, data_dir, "infotable"))


def manager_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return Qa.manager_name_history(warehouse(spark, data_dir, "submission"), warehouse(spark, data_dir, "coverpage"))


def cusip_figi_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return Qa.cusip_figi_map(warehouse(spark, data_dir, "infotable"))


def filing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return Qa.filing_lag(warehouse(spark, data_dir, "submission"))


def archive_period_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return Qa.archive_period_spread(typed(spark, data_dir, "submission"))


def manager_directory(spark: SparkSession, data_dir: str, existing_path: str | None = None) -> DataFrame:
    """Latest name and address per manager, upserted by cik into the directory at ``existing_path`` if given.

    The merged directory is written to a new folder; the existing one is only read.
    """
    fresh = Qa.manager_directory(warehouse(spark, data_dir, "submission"), warehouse(spark, data_dir, "coverpage"))
    path = f"{new_run_dir(spark, 'manager-directory')}/directory"
    existing = spark.read.schema(fresh.schema).parquet(existing_path) if existing_path else fresh.limit(0)
    Qa.upsert_directory(existing, fresh).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def reconcile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return Qa.reconcile_summary(
        warehouse(spark, data_dir, "summarypage"),
        warehouse(spark, data_dir, "infotable"),
        typed(spark, data_dir, "othermanager2"),
    )


def check_voting_authority(spark: SparkSession, data_dir: str, tolerance: int = 0) -> DataFrame:
    return Qa.check_voting_authority(warehouse(spark, data_dir, "infotable"), tolerance)


def resolve_other_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    return Qa.resolve_other_managers(warehouse(spark, data_dir, "infotable"), warehouse(spark, data_dir, "othermanager2"))


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per filing table plus a total row, also written as JSON."""
    report = Qa.run_report({name: typed(spark, data_dir, name) for name in LOAD_ORDER})
    path = f"{new_run_dir(spark, 'run-report')}/report.json"
    report.coalesce(1).write.mode("overwrite").json(path)
    return spark.read.schema(report.schema).json(path)


def value_unit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.value_unit_check(warehouse(spark, data_dir, "infotable"), warehouse(spark, data_dir, "submission"))


def identify_other_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    named = {"othermanager": warehouse(spark, data_dir, "othermanager").withColumnRenamed("othermanager_sk", "key2"),
             "othermanager2": warehouse(spark, data_dir, "othermanager2").withColumnRenamed("sequencenumber", "key2")}
    return matching.identify_other_managers(named, warehouse(spark, data_dir, "submission"), warehouse(spark, data_dir, "coverpage"))


def reporting_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    filings = warehouse(spark, data_dir, "submission")
    named = {"othermanager": warehouse(spark, data_dir, "othermanager").withColumnRenamed("othermanager_sk", "key2")}
    return coverage.reporting_coverage(
        filings, matching.identify_other_managers(named, filings, warehouse(spark, data_dir, "coverpage")))


def managed_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    filings, covers = warehouse(spark, data_dir, "submission"), warehouse(spark, data_dir, "coverpage")
    named = {"othermanager2": warehouse(spark, data_dir, "othermanager2").withColumnRenamed("sequencenumber", "key2")}
    return coverage.managed_assets(warehouse(spark, data_dir, "infotable"), filings, covers,
                                   matching.identify_other_managers(named, filings, covers))
