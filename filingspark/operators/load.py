"""Keyed, incremental loading of the warehouse and its import ledger.

The warehouse is seven Parquet tables partitioned by archive. A load reads only
pending ``(archive, table)`` pairs, keeps each key's first delivered row, skips
keys the warehouse already holds (existing rows win), appends the rest, and only
then records the pairs in the ledger. A crash between the data write and the
ledger write leaves the pairs pending; the rerun finds their keys already present
and inserts nothing, so no key is ever loaded twice.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingspark.operators.warehouse import delivery_roles, warehouse_form
from filingspark.schemas import CHILD_TABLES, LOAD_ORDER, TABLES, table as lookup_table
from filingspark.sources.tables import matching_paths, write_partitioned
from filingspark.session import checkpointed
from filingspark.sources.staging import named_files, named_lines, typed_lines

LEDGER_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("imported_at", T.TimestampType()),
])


def delivered_pairs(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """``(archive, table_name, rows)`` for every raw table and archive with rows."""
    parts = [df.select("archive", F.lit(name).alias("table_name")) for name, df in raw_tables.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("archive", "table_name").agg(F.count(F.lit(1)).alias("rows"))


def covered_pairs(ledger: DataFrame, tables: tuple[str, ...] = LOAD_ORDER) -> DataFrame:
    """Ledger entries as ``(archive, table_name)``; a null table name covers every table."""
    names = F.array(*[F.lit(t) for t in tables])
    table_names = F.when(F.col("table_name").isNull(), names).otherwise(F.array(F.lower("table_name")))
    return ledger.select("archive", F.explode(table_names).alias("table_name")).distinct()


def pending_archives(raw_tables: dict[str, DataFrame], ledger: DataFrame, force: bool = False) -> DataFrame:
    """Delivered ``(archive, table_name)`` pairs the ledger does not cover, with their row counts."""
    pairs = delivered_pairs(raw_tables)
    if force:
        return pairs
    covered = F.broadcast(covered_pairs(ledger))  # one row per archive and table: bounded by the ledger
    return pairs.join(covered, ["archive", "table_name"], "left_anti")


def in_archives(archives: list[str | None]) -> Column:
    """Rows of the listed archives, where a null lists the rows without one."""
    listed = F.col("archive").isin([a for a in archives if a is not None])
    return listed | F.col("archive").isNull() if None in archives else listed


def only_pending(raw_tables: dict[str, DataFrame], ledger: DataFrame, force: bool = False) -> dict[str, DataFrame]:
    """The raw tables cut to their pending archives, by a filter that the file scan can use.

    The pending archives are listed on the driver: one row per archive and table.
    """
    names: dict[str, list[str | None]] = {table: [] for table in raw_tables}
    for pair in pending_archives(raw_tables, ledger, force).collect():
        names[pair["table_name"]].append(pair["archive"])
    return {table: raw.filter(in_archives(names[table])) for table, raw in raw_tables.items()}


def mark_imported(ledger: DataFrame, pending: DataFrame, at: dt.datetime) -> DataFrame:
    """Ledger with one row per ``(archive, lower(table_name))``; a repeat import refreshes the time."""
    fresh = pending.select("archive", "table_name", F.lit(at).cast("timestamp").alias("imported_at"))
    rows = ledger.select("archive", "table_name", "imported_at").unionByName(fresh)
    return rows.groupBy("archive", F.lower("table_name").alias("table_name")).agg(
        F.max("imported_at").alias("imported_at")
    )


def list_imported(ledger: DataFrame) -> DataFrame:
    """Imported archives newest first, with their recorded tables."""
    return ledger.groupBy("archive").agg(
        F.max("imported_at").alias("imported_at"),
        F.sort_array(F.collect_set(F.lower("table_name"))).alias("tables"),
        F.bool_or(F.col("table_name").isNull()).alias("whole_archive"),
    ).orderBy(F.col("imported_at").desc(), F.col("archive").asc())


def clear_imported(spark: SparkSession, ledger_path: str, report_path: str) -> DataFrame:
    """Empty the ledger at ``ledger_path``; returns ``removed`` (rows before clearing, repeats included).

    The count is written before the ledger is emptied, so the returned frame does
    not depend on re-reading the cleared ledger. Warehouse tables are untouched.
    """
    spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path).agg(
        F.count(F.lit(1)).alias("removed")
    ).write.mode("overwrite").parquet(report_path)
    spark.createDataFrame([], LEDGER_SCHEMA).write.mode("overwrite").parquet(ledger_path)
    return spark.read.parquet(report_path)


def _pending_rows(typed: DataFrame, table: str, covered: DataFrame) -> DataFrame:
    mine = covered.filter(F.col("table_name") == table).select("archive")
    return typed.join(F.broadcast(mine), "archive", "left_anti")


def insert_ignore(target: DataFrame | None, batch: DataFrame, table: str) -> DataFrame:
    """Rows of ``batch`` to append to ``target``: each key's first delivery, keys ``target`` lacks.

    Existing rows win; within the batch the earliest archive window, then line
    number, wins; rows with a null key part are never inserted. Appending the
    result twice is impossible to tell from appending it once, because the second
    call finds every key present.
    """
    spec = lookup_table(table)
    key = list(spec.key)
    winners = warehouse_form(batch, spec)
    keys = _existing_keys(target, batch, key)
    return winners if keys is None else winners.join(keys, key, "left_anti")


def _existing_keys(existing: DataFrame | None, batch: DataFrame, key: list[str]) -> DataFrame | None:
    if existing is None:
        return None
    accessions = batch.select("accession_number").distinct()
    return existing.select(*key).join(accessions, "accession_number", "left_semi")


@dataclass
class TableLoad:
    table_name: str
    archives: int = 0
    rows_read: int = 0
    null_keys: int = 0
    rows_inserted: int = 0
    errors: list[str] = field(default_factory=list)

    @property
    def duplicates(self) -> int:
        return self.rows_read - self.null_keys - self.rows_inserted


@dataclass
class LabelledRows:
    """Pending rows of one table with their ``_role``, cached, and what was counted on the way."""

    rows: DataFrame
    stats: TableLoad
    pairs: DataFrame


def _loaded_rows(spark: SparkSession, target: str, table: str, pending: DataFrame) -> DataFrame | None:
    """Rows of the warehouse table that ``pending`` can meet, or None where there is no table yet.

    Filings are told apart by a hash of 18 bits, so that the list of those pending
    stays small enough to broadcast; a few other filings come along.
    """
    finish_replacements(spark, target)
    if not path_exists(spark, target):
        return None
    bucket = F.pmod(F.hash("accession_number"), F.lit(1 << 18)).alias("_bucket")
    wanted = F.broadcast(pending.select(bucket).distinct())
    loaded = spark.read.schema(lookup_table(table).schema).parquet(target)
    return loaded.select("*", bucket).join(wanted, "_bucket", "left_semi").drop("_bucket")


def label_pending(spark: SparkSession, typed: DataFrame, table: str, covered: DataFrame,
                  warehouse_dir: str) -> LabelledRows:
    """Label every pending row (winner, copy, conflicting duplicate, null key) in one keyed pass and cache it.

    Rows already in the warehouse are met in the same pass, and win.
    """
    spec = lookup_table(table)
    pending = _pending_rows(typed, spec.name, covered)
    loaded = _loaded_rows(spark, f"{warehouse_dir}/{spec.name}", spec.name, pending)
    if loaded is None:
        pending = pending.repartition("accession_number")
    roles = delivery_roles(pending, spec, loaded).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = roles.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_role") == "null_key").alias("null_keys"),
            F.collect_set("archive").alias("names"),
        ).first()
    except Exception:
        roles.unpersist()
        raise
    names = counts["names"]
    pairs = spark.createDataFrame([(a, spec.name) for a in names], "archive string, table_name string")
    return LabelledRows(roles, TableLoad(spec.name, len(names), counts["rows"], counts["null_keys"]), pairs)


def write_labelled(spark: SparkSession, labelled: LabelledRows, warehouse_dir: str, rejects_dir: str) -> None:
    """Append the winners, keep conflicting rows as rejects, release the cache.

    The inserted count is observed while the rows are written.
    """
    stats, roles = labelled.stats, labelled.rows
    spec = lookup_table(stats.table_name)
    try:
        if stats.rows_read == 0:
            return
        winners = roles.filter(F.col("_role") == "winner").drop("_role")
        conflicts = roles.filter(F.col("_role").isin("null_key", "duplicate_key")).withColumnRenamed("_role", "reason")
        # Rejects first, by archive: a run repeated after a failure writes the same partitions again.
        (conflicts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("archive").parquet(f"{rejects_dir}/{spec.name}"))
        inserted = Observation(f"inserted_{spec.name}")
        write_partitioned(winners, f"{warehouse_dir}/{spec.name}", mode="append", observation=inserted)
        stats.rows_inserted = inserted.get["n"]
    finally:
        roles.unpersist()


def load_table(spark: SparkSession, typed: DataFrame, table: str, covered: DataFrame,
               warehouse_dir: str, rejects_dir: str) -> tuple[TableLoad, DataFrame]:
    """Load one table's pending rows; returns its counts and its ledger pairs."""
    labelled = label_pending(spark, typed, table, covered, warehouse_dir)
    write_labelled(spark, labelled, warehouse_dir, rejects_dir)
    return labelled.stats, labelled.pairs


def load_tables(spark: SparkSession, typed_tables: dict[str, DataFrame], ledger: DataFrame,
                warehouse_dir: str, ledger_path: str, at: dt.datetime,
                table: str | None = None, force: bool = False) -> list[TableLoad]:
    """Load every pending table, parent first and holdings last, then write the ledger.

    A table that fails is reported with its error and the others continue; its
    pairs stay pending. The new ledger is written only after all data writes.
    ``table`` loads that table alone; ``force`` also reads archives that the ledger
    covers (keys already loaded stay as they are).
    """
    covered = checkpointed(covered_pairs(ledger).filter(F.lit(not force)))
    wanted = [n for n in LOAD_ORDER if n in typed_tables and (not table or table.lower() == n)]
    if not wanted:
        return []

    def write(name: str, labelling: Future) -> tuple[TableLoad, DataFrame | None]:
        try:
            labelled = labelling.result()
            write_labelled(spark, labelled, warehouse_dir, f"{warehouse_dir}/_rejects")
            return labelled.stats, labelled.pairs
        except Exception as exc:  # a failed table is recorded; the rest continue
            return TableLoad(name, errors=[f"{name}: {type(exc).__name__}: {exc}"]), None

    # Labelling changes nothing, so all tables are labelled side by side. Writes keep
    # the order: the parent, then the tables that do not depend on each other, then holdings.
    stages = [[n for n in wanted if n == LOAD_ORDER[0]],
              [n for n in wanted if n not in (LOAD_ORDER[0], LOAD_ORDER[-1])],
              [n for n in wanted if n == LOAD_ORDER[-1]]]
    outcome = {}
    with ThreadPoolExecutor(len(wanted)) as labellers, ThreadPoolExecutor(len(wanted)) as writers:
        labelling = {n: labellers.submit(label_pending, spark, typed_tables[n], n, covered, warehouse_dir) for n in wanted}
        for stage in stages:
            outcome.update(zip(stage, writers.map(write, stage, [labelling[n] for n in stage])))
    results = [outcome[n][0] for n in wanted]
    loaded_pairs = [outcome[n][1] for n in wanted if outcome[n][1] is not None]
    if loaded_pairs:
        done = loaded_pairs[0]
        for p in loaded_pairs[1:]:
            done = done.unionByName(p)
        # Materialized first: the new ledger may overwrite the path it was read from.
        checkpointed(mark_imported(ledger, done, at)).write.mode("overwrite").parquet(ledger_path)
    return results


def _rows_by_archive(spark: SparkSession, warehouse_dir: str, table: str) -> dict[str | None, int]:
    path = f"{warehouse_dir}/{table}"
    if not path_exists(spark, path):
        return {}
    counts = spark.read.schema(lookup_table(table).schema).parquet(path).groupBy("archive").count().collect()
    return {row["archive"]: row["count"] for row in counts}


def load_staging_folder(spark: SparkSession, folder: str, ledger: DataFrame, warehouse_dir: str, ledger_path: str,
                        at: dt.datetime, table: str | None = None) -> DataFrame:
    """Load files named ``ARCHIVE__TABLE_normalized.tsv`` into the warehouse, those of ``table`` or all.

    Returns ``(archive, table_name, status, rows_read, rows_inserted)`` per file.
    ``imported`` files are in the ledger already, ``rejected`` ones begin with a line
    of the wrong number of fields, and the others are ``loaded`` as by :func:`load_tables`.
    """
    files = [f for f in named_files(spark, folder) if not table or f[2] == table.lower()]
    schema = "archive string, table_name string, status string, rows_read bigint, rows_inserted bigint"
    if not files:
        return spark.createDataFrame([], schema)
    known = {(r["archive"], r["table_name"]) for r in covered_pairs(ledger).collect()}
    status = {file[1:]: "imported" for file in files if file[1:] in known}
    read: dict[tuple[str, str], int] = {}
    typed: dict[str, DataFrame] = {}
    fresh = [file for file in files if file[1:] not in known]
    if fresh:
        # Each table has lines of its own, so loading one does not read the files of the others.
        lines = {name: named_lines(spark, [file for file in fresh if file[2] == name]) for name in {file[2] for file in fresh}}
        counts = [own.groupBy("archive", "table_name").agg(
            F.min_by(F.size("fields"), "line_no").alias("width"), F.count(F.lit(1)).alias("n")) for own in lines.values()]
        # One row per file.
        for row in reduce(DataFrame.unionByName, counts).collect():
            pair = row["archive"], row["table_name"]
            read[pair] = row["n"]
            if row["width"] != len(lookup_table(pair[1]).columns):
                status[pair] = "rejected"
        for name, own in lines.items():
            archives = [archive for _, archive, table_name in fresh if table_name == name and (archive, name) not in status]
            typed[name] = typed_lines(own.filter(in_archives(archives)), name)
    before = {name: _rows_by_archive(spark, warehouse_dir, name) for name in typed}
    failed = {r.table_name for r in load_tables(spark, typed, ledger, warehouse_dir, ledger_path, at) if r.errors}
    after = {name: _rows_by_archive(spark, warehouse_dir, name) for name in typed}
    rows = []
    for _, archive, name in files:
        state = status.get((archive, name), "failed" if name in failed else "loaded")
        inserted = after[name].get(archive, 0) - before[name].get(archive, 0) if state == "loaded" else 0
        rows.append((archive, name, state, read.get((archive, name), 0) if state == "loaded" else 0, inserted))
    return spark.createDataFrame(rows, schema)


def load_report(spark: SparkSession, results: list[TableLoad]) -> DataFrame:
    schema = (
        "table_name string, archives int, rows_read bigint, null_keys bigint, "
        "rows_inserted bigint, duplicates bigint, errors array<string>"
    )
    rows = [(r.table_name, r.archives, r.rows_read, r.null_keys, r.rows_inserted, r.duplicates, r.errors) for r in results]
    return spark.createDataFrame(rows, schema)


def delete_filings(spark: SparkSession, warehouse_dir: str, accessions: DataFrame,
                   cascade: bool = True) -> DataFrame:
    """Remove filings (and, with ``cascade``, their rows in all six child tables).

    Only archive partitions holding a listed filing are rewritten, from a stored
    copy of their surviving rows (see :func:`replace_archives`); a partition left
    with no rows is removed. Returns ``(table_name, removed,
    remaining)`` per table; a repeated call removes nothing.
    """
    listed = accessions.select(F.trim("accession_number").alias("accession_number")).distinct()
    out = []
    for name in (LOAD_ORDER if cascade else ("submission",)):
        spec = TABLES[name]
        path = f"{warehouse_dir}/{name}"
        finish_replacements(spark, path)
        current = spark.read.schema(spec.schema).parquet(path)
        hit = current.join(listed, "accession_number", "left_semi").groupBy("archive").agg(
            F.count(F.lit(1)).alias("n")
        ).collect()  # one row per affected archive
        removed = sum(r["n"] for r in hit)
        affected = [r["archive"] for r in hit]
        if affected:
            kept = (
                current.filter(in_archives(affected))
                .join(listed, "accession_number", "left_anti")
            )
            replace_archives(spark, path, kept, affected)
        remaining = spark.read.schema(spec.schema).parquet(path).count()
        out.append((name, removed, remaining))
    return spark.createDataFrame(out, "table_name string, removed bigint, remaining bigint")


def replace_archives(spark: SparkSession, table_path: str, rows: DataFrame, archives: list[str | None]) -> None:
    """Make ``rows`` the whole content of the listed archives; ``rows`` may be read from the table itself.

    The rows are first written beside the table, and only then are its partitions
    overwritten. A run that stops in between is completed by
    :func:`finish_replacements`, so no row is lost.
    """
    finish_replacements(spark, table_path)
    note = f"{_notes(table_path)}/{uuid.uuid4().hex}"
    rows.write.parquet(f"{note}/rows")
    # Written last: with this list the replacement is decided.
    spark.createDataFrame([(a,) for a in archives], "archive string").write.parquet(f"{note}/archives")
    _apply_replacement(spark, table_path, note)


def finish_replacements(spark: SparkSession, table_path: str) -> None:
    """Complete a replacement of archives that was decided but stopped; every change to a table starts with this."""
    decided, done = ({path.removesuffix(f"/{part}/_SUCCESS") for path in
                      matching_paths(spark, f"{_notes(table_path)}/*/{part}/_SUCCESS")} for part in ("archives", "done"))
    for note in sorted(decided - done):
        _apply_replacement(spark, table_path, note)


def _notes(table_path: str) -> str:
    folder, _, table = table_path.rstrip("/").rpartition("/")
    return f"{folder}/_replacements/{table}"


def _apply_replacement(spark: SparkSession, table_path: str, note: str) -> None:
    rows = spark.read.parquet(f"{note}/rows")
    archives = spark.read.parquet(f"{note}/archives")
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("archive").parquet(table_path))
    filled = {r["archive"] for r in rows.select("archive").distinct().collect()}
    _remove_partitions(spark, table_path, [r["archive"] for r in archives.collect() if r["archive"] not in filled])
    archives.write.parquet(f"{note}/done")


def _remove_partitions(spark: SparkSession, table_path: str, archives: list[str | None]) -> None:
    """Drop ``archive=`` partitions whose rows were all deleted (the partition is the table's own)."""
    if not archives:
        return
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path_cls = jvm.org.apache.hadoop.fs.Path
    fs = path_cls(table_path).getFileSystem(conf)
    escape = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    for archive in archives:
        name = "__HIVE_DEFAULT_PARTITION__" if archive is None else escape(archive)
        part = path_cls(f"{table_path}/archive={name}")
        if fs.exists(part):
            fs.delete(part, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def truncate_table(spark: SparkSession, warehouse_dir: str, table: str) -> None:
    """Empty one warehouse table; other tables are left alone (no cascade)."""
    spec = lookup_table(table)
    spark.createDataFrame([], spec.schema).write.mode("overwrite").partitionBy("archive").parquet(
        f"{warehouse_dir}/{spec.name}"
    )


__all__ = [
    "CHILD_TABLES", "LEDGER_SCHEMA", "TableLoad", "clear_imported", "covered_pairs", "delete_filings",
    "delivered_pairs", "finish_replacements", "insert_ignore", "list_imported", "load_report", "load_staging_folder", "load_table", "load_tables", "mark_imported",
    "only_pending", "pending_archives", "truncate_table",
]
