"""JSON manifests that link the stages, so a run can resume at any stage.

A manifest is a folder of JSON-lines files written by Spark; it is read back with
an explicit schema for its kind, never inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "crawl_report": (
        "spec_id bigint, name string, url string, file_type string, status string, "
        "file_urls array<string>, file_count int, error string"
    ),
    "download_plan": "url string, filename string, source_page bigint, needed boolean",
    "extraction": (
        "archive string, member string, size bigint, path string, stored_path string, error string, "
        "table_type string, collides boolean"
    ),
    "load_report": (
        "table_name string, archives int, rows_read bigint, null_keys bigint, rows_inserted bigint, "
        "duplicates bigint, errors array<string>"
    ),
}


def write_manifest(df: DataFrame, path: str) -> None:
    """Write a manifest: one row per spec, URL, member or table."""
    df.write.mode("overwrite").json(path)


def read_manifest(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read a manifest of the given kind with its fixed schema."""
    return spark.read.schema(SCHEMAS[kind]).json(path)
