"""Warehouse form: one row per key, the first delivered row winning.

"First" means the earliest archive by filing window, then the smallest line
number. Rows are hash-partitioned by accession number once, which satisfies both
the key window here and the accession joins most queries do next, so those joins
do not shuffle the holdings again. An accession number is one filing, so no
partition is hot even when one security or one archive carries a large share of
all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingspark.functions.archives import archive_order
from filingspark.functions.parsing import strip_text
from filingspark.schemas import Table, table as lookup_table


def _spec(table: Table | str) -> Table:
    return lookup_table(table) if isinstance(table, str) else table


def delivery_rank(df: DataFrame, key: list[str]) -> DataFrame:
    """Add ``delivery_rank``: 1 for each key's first delivered row."""
    w = Window.partitionBy(*key).orderBy(*archive_order("archive"), F.col("line_no").asc_nulls_last())
    return df.withColumn("delivery_rank", F.row_number().over(w))


def key_not_null(key: list[str] | tuple[str, ...]):
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(k).isNotNull()
    return cond


def by_accession(raw: DataFrame) -> DataFrame:
    """Hash-partition raw rows by their stripped accession number (the warehouse key's first part).

    Normalization keeps the partitioning (the stripped value is the normalized
    column), so the key window and later accession joins need no other shuffle.
    """
    field = next(c for c in raw.columns if c.lower() == "accession_number")
    return raw.repartition(strip_text(F.col(f"`{field}`")))


def warehouse_form(typed: DataFrame, table: Table | str) -> DataFrame:
    """Keep each key's first delivered row; rows with a null key part are left out.

    The key window shuffles by key unless the input is already partitioned by
    accession number (see ``by_accession``).
    """
    spec = _spec(table)
    key = list(spec.key)
    ranked = delivery_rank(typed.filter(key_not_null(key)), key)
    return ranked.filter(F.col("delivery_rank") == 1).drop("delivery_rank")


def delivery_roles(typed: DataFrame, table: Table | str, loaded: DataFrame | None = None) -> DataFrame:
    """Label every delivered row with ``_role`` in one keyed pass.

    ``winner``: its key's first delivery; ``copy``: a later delivery identical to
    the winner outside lineage; ``duplicate_key``: a later delivery with other
    content; ``null_key``: a key part is null. The ranking and the comparison with
    the winner share one shuffle and one sort.

    A key among the ``loaded`` warehouse rows has no winner: its first delivery is a
    ``copy`` of the loaded row or a ``duplicate_key``. The loaded rows take part in
    the same pass, as a digest of their content, and are not returned.
    """
    spec = _spec(table)
    key = list(spec.key)
    content = F.struct(*[F.col(c) for c in spec.column_names if c not in key])
    rows, same_key = typed.filter(key_not_null(key)), Window.partitionBy(*key)
    first = F.col("delivery_rank") == 1
    if loaded is None:
        ranked, first_role = delivery_rank(rows, key), F.lit("winner")
    else:
        digest = F.unhex(F.sha2(F.to_json(content), 256))
        both = rows.withColumn("_loaded", F.lit(None).cast("binary")).unionByName(
            loaded.select(*key, digest.alias("_loaded")), allowMissingColumns=True)
        ranked = delivery_rank(both.repartition("accession_number"), [*key, "_loaded"])
        first = first & F.col("_loaded").isNull()
        kept = F.max("_loaded").over(same_key)
        first_role = (F.when(kept.isNull(), F.lit("winner")).when(kept == digest, F.lit("copy"))
                      .otherwise(F.lit("duplicate_key")))
    winner = F.first(F.when(first, content), ignorenulls=True).over(same_key)
    role = F.when(first, first_role).when(winner.eqNullSafe(content), F.lit("copy")).otherwise(F.lit("duplicate_key"))
    keyed = ranked.withColumn("_role", role).drop("delivery_rank")
    if loaded is not None:
        keyed = keyed.filter(F.col("_loaded").isNull()).drop("_loaded")
    return keyed.unionByName(typed.filter(~key_not_null(key)).withColumn("_role", F.lit("null_key")))


def key_conflicts(typed: DataFrame, table: Table | str) -> DataFrame:
    """Rows that are not their key's winner and differ from it outside lineage, plus null-key rows.

    Adds ``reason``: ``null_key`` or ``duplicate_key``. Exact copies of the winner are
    not conflicts. Together with the winners these rows cover every distinct
    content of a key.
    """
    roles = delivery_roles(typed, table)
    return roles.filter(F.col("_role").isin("null_key", "duplicate_key")).withColumnRenamed("_role", "reason")
