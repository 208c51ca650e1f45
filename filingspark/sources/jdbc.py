"""Bulk export of warehouse tables to a relational database over JDBC.

Keys the database already holds are skipped, as the warehouse load does: the
target's key columns are read (in parallel when a numeric partition column is
given), anti-joined away, and the rest is appended in batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_jdbc(df: DataFrame, url: str, table: str, keys: list[str], properties: dict[str, str] | None = None,
               batch_size: int = 10_000, partition_column: str | None = None, lower_bound: int | None = None,
               upper_bound: int | None = None, num_partitions: int | None = None) -> int:
    """Append the rows of ``df`` whose key is not yet in ``table``; returns the number appended."""
    spark = df.sparkSession
    props = dict(properties or {})
    key_query = f"(SELECT {', '.join(keys)} FROM {table}) existing_keys"
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", key_query)
    for k, v in props.items():
        reader = reader.option(k, v)
    if partition_column and num_partitions:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    existing = reader.load()
    fresh = df.join(existing, keys, "left_anti").persist()
    try:
        n = fresh.count()
        fresh.write.jdbc(url, table, mode="append", properties={**props, "batchsize": str(batch_size)})
        return n
    finally:
        fresh.unpersist()
