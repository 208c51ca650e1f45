"""Jobs for link discovery, archive unpacking and member reading, and the chained run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingspark.operators import links as Lk
from filingspark.operators import load as L
from filingspark.operators.normalize import normalize_table
from filingspark.schemas import LOAD_ORDER, table as lookup_table
from filingspark.session import checkpointed, new_run_dir
from filingspark.sources import archives as Ar
from filingspark.sources import members as M
from filingspark.sources.manifests import read_manifest, write_manifest
from filingspark.sources.tables import read_table

EXAMPLE_AT = dt.datetime(2025, 6, 30, 0, 0, 0, tzinfo=dt.timezone.utc)


def extract_links(spark: SparkSession, data_dir: str, file_type: str = ".zip") -> DataFrame:
    return Lk.extract_links(read_table(spark, data_dir, "crawl_pages"), file_type)


def harvest_links(spark: SparkSession, data_dir: str, file_type: str = ".zip") -> DataFrame:
    return Lk.harvest_links(read_table(spark, data_dir, "crawl_pages"), file_type)


def match_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    return Lk.match_elements(read_table(spark, data_dir, "crawl_specs"), read_table(spark, data_dir, "crawl_pages"))


def harvest_download_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl report for every page spec, also written as a JSON manifest."""
    report = Lk.crawl_report(read_table(spark, data_dir, "crawl_specs"), read_table(spark, data_dir, "crawl_pages"))
    path = f"{new_run_dir(spark, 'crawl-report')}/crawl_report.json"
    write_manifest(report, path)
    return read_manifest(spark, path, "crawl_report")


def plan_downloads(spark: SparkSession, data_dir: str, name_filter: str | None = None) -> DataFrame:
    report = Lk.crawl_report(read_table(spark, data_dir, "crawl_specs"), read_table(spark, data_dir, "crawl_pages"))
    return Lk.plan_downloads(report, read_table(spark, data_dir, "archive_files"), name_filter)


def _unpacked(spark: SparkSession, data_dir: str, name: str) -> tuple[DataFrame, str]:
    out_dir = f"{new_run_dir(spark, name)}/members"
    manifest = Ar.unpack_archives(read_table(spark, data_dir, "archive_files"), out_dir)
    return manifest, out_dir


def unpack_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member manifest of the landed archives; members and a JSON manifest are written to a run folder."""
    manifest, out_dir = _unpacked(spark, data_dir, "unpack")
    write_manifest(manifest, f"{out_dir}/../extraction_manifest.json")
    return manifest.select(*Ar.MANIFEST_COLUMNS)


def read_member_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    manifest, out_dir = _unpacked(spark, data_dir, "read-members")
    return M.read_member_tables(spark, manifest, out_dir)


def check_field_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    manifest, out_dir = _unpacked(spark, data_dir, "field-counts")
    return M.check_field_counts(spark, manifest, out_dir)


def member_table(rows: DataFrame, table: str) -> DataFrame:
    """Typed rows of one table from member lines: fields bound by header name, then normalized."""
    spec = lookup_table(table)
    mine = rows.filter(F.col("table_type") == spec.name)
    upper = F.transform_keys("fields", lambda k, _: F.upper(F.trim(k)))
    flat = mine.select(
        "archive", "line_no",
        *[F.element_at(upper, F.lit(c.raw.upper())).alias(c.raw) for c in spec.columns],
    )
    return normalize_table(flat, spec)


def run_all_stages(spark: SparkSession, data_dir: str, start: str = "crawl", run_dir: str | None = None,
                   table: str | None = None, force: bool = False) -> DataFrame:
    """Crawl report -> download plan -> unpack -> normalize -> keyed load, resumable at any stage.

    Each stage writes its JSON manifest into ``run_dir``; starting at a later stage
    reads the earlier manifest instead of recomputing it. ``table`` and ``force`` act
    on the load as in ``load_tables``. Returns the load report.
    """
    stages = ("crawl", "plan", "unpack", "load")
    if start not in stages:
        raise ValueError(f"start must be one of {stages}")
    run = run_dir or new_run_dir(spark, "pipeline")
    archives = read_table(spark, data_dir, "archive_files")
    if stages.index(start) <= stages.index("crawl"):
        report = Lk.crawl_report(read_table(spark, data_dir, "crawl_specs"), read_table(spark, data_dir, "crawl_pages"))
        write_manifest(report, f"{run}/crawl_report.json")
    if stages.index(start) <= stages.index("plan"):
        report = read_manifest(spark, f"{run}/crawl_report.json", "crawl_report")
        write_manifest(Lk.plan_downloads(report, archives), f"{run}/download_plan.json")
    if stages.index(start) <= stages.index("unpack"):
        manifest = Ar.unpack_archives(archives, f"{run}/members")
        write_manifest(manifest, f"{run}/extraction_manifest.json")
    manifest = read_manifest(spark, f"{run}/extraction_manifest.json", "extraction")
    rows = checkpointed(M.read_member_tables(spark, manifest, f"{run}/members"))
    typed_tables = {name: member_table(rows, name) for name in LOAD_ORDER}
    ledger_path = f"{run}/import_ledger"
    if L.path_exists(spark, ledger_path):
        ledger = spark.read.schema(L.LEDGER_SCHEMA).parquet(ledger_path)
    else:
        ledger = read_table(spark, data_dir, "import_ledger").select("archive", "table_name", "imported_at")
    results = L.load_tables(spark, typed_tables, ledger, f"{run}/warehouse", ledger_path, EXAMPLE_AT, table, force)
    return L.load_report(spark, results)


def stage_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the crawl, plan and extraction manifests, read them back, and list them with row counts."""
    run = new_run_dir(spark, "manifests")
    run_all_stages(spark, data_dir, "crawl", run)
    kinds = [("crawl_report", "crawl_report.json"), ("download_plan", "download_plan.json"),
             ("extraction", "extraction_manifest.json")]
    parts = [
        read_manifest(spark, f"{run}/{file}", kind).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(kind).alias("stage"), F.lit(f"{run}/{file}").alias("path"), "rows")
        for kind, file in kinds
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
