"""Reading the raw input tables and writing warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table (``{data_dir}/{name}.parquet``); Parquet prunes columns and pushes filters."""
    return spark.read.parquet(table_path(data_dir, name))


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A raw filing table by warehouse name, e.g. ``read_raw(spark, d, "infotable")``."""
    return read_table(spark, data_dir, f"raw_{table.lower().removeprefix('raw_')}")


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match a glob pattern on its own file system, in order."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(str(status.getPath().toString()) for status in found or [])


def write_partitioned(df: DataFrame, path: str, mode: str = "overwrite",
                      observation: Observation | None = None) -> None:
    """Write a warehouse table as Parquet partitioned by archive.

    Rows are rebalanced by archive first: adaptive execution joins small archives
    into one task and splits an archive that holds a large share of the rows, and
    each task writes few files. Files are sorted by accession number, so Parquet
    min/max statistics skip row groups for accession lookups. An ``observation``
    (row count ``n``) counts the rows written.
    """
    balanced = df.hint("rebalance", "archive")
    if observation is not None:
        # After the shuffle: adaptive execution removes an empty one together with what lies below it.
        balanced = balanced.observe(observation, F.count(F.lit(1)).alias("n"))
    (balanced.sortWithinPartitions("archive", "accession_number")
       .write.mode(mode).partitionBy("archive").parquet(path))


def write_ranged(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write rows already range-partitioned on ``(archive, accession_number)``, sorted within files."""
    (df.sortWithinPartitions("archive", "accession_number")
       .write.mode(mode).partitionBy("archive").parquet(path))
