"""Global 1-based row positions without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead rows are range-partitioned and sorted by the order keys, each partition
counts its rows, and a partition's offset is the sum of the counts before it.
Only one count per partition ever meets in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingspark.session import checkpointed

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def row_positions(df: DataFrame, order: list[str], name: str = "position") -> DataFrame:
    """Add ``name``: the row's 1-based position when ordered by ``order`` (ascending)."""
    sorted_rows = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = checkpointed(sorted_rows.withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    with_part = tagged.withColumn("_part", part).withColumn("_local", local)
    counts = with_part.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", "_offset")
    out = with_part.join(offsets, "_part")
    return out.withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("bigint")).drop(
        "_mid", "_part", "_local", "_offset"
    )
