"""Jobs for the import ledger, the incremental warehouse load and filing deletion."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingspark.operators import load as L
from filingspark.operators import refresh as R
from filingspark.operators.holdings import effective_holdings
from filingspark.operators.warehouse import warehouse_form
from filingspark.plans.common import typed_by_accession, typed_in_parallel, warehouse
from filingspark.schemas import LOAD_ORDER, table as lookup_table
from filingspark.session import new_run_dir
from filingspark.sources.portfolios import current_version, replace_portfolios
from filingspark.sources.tables import read_raw, read_table, write_partitioned

# Time stamped on ledger rows by the example runs.
EXAMPLE_AT = dt.datetime(2025, 6, 30, 0, 0, 0, tzinfo=dt.timezone.utc)
# Manager and cut-off of the example deletion: that manager's filings for periods before it.
EXAMPLE_DELETE_CIK = 3000000
EXAMPLE_DELETE_BEFORE = dt.date(2015, 1, 1)


def _raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_raw(spark, data_dir, name) for name in LOAD_ORDER}


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "import_ledger").select("archive", "table_name", "imported_at")


def pending_archives(spark: SparkSession, data_dir: str, force: bool = False) -> DataFrame:
    return L.pending_archives(_raw_tables(spark, data_dir), _ledger(spark, data_dir), force)


def mark_imported(spark: SparkSession, data_dir: str, at: dt.datetime = EXAMPLE_AT) -> DataFrame:
    """Ledger after recording the pending pairs, written as the new ledger of a run folder."""
    ledger = _ledger(spark, data_dir)
    pending = L.pending_archives(_raw_tables(spark, data_dir), ledger)
    path = f"{new_run_dir(spark, 'mark-imported')}/import_ledger"
    L.mark_imported(ledger, pending, at).write.mode("overwrite").parquet(path)
    return spark.read.schema(L.LEDGER_SCHEMA).parquet(path)


def list_imported(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.list_imported(_ledger(spark, data_dir))


def clear_imported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the ledger into a run folder and clear that copy; the input table is never modified."""
    run = new_run_dir(spark, "clear-imported")
    ledger_path = f"{run}/import_ledger"
    _ledger(spark, data_dir).write.mode("overwrite").parquet(ledger_path)
    return L.clear_imported(spark, ledger_path, f"{run}/cleared")


def load_warehouse(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None,
                   ledger_path: str | None = None, at: dt.datetime = EXAMPLE_AT,
                   table: str | None = None, force: bool = False) -> DataFrame:
    """Incremental keyed load of all seven tables, or of ``table``, into ``warehouse_dir`` (a fresh run folder by default).

    The ledger starts as the input ``import_ledger`` unless ``ledger_path`` already
    holds one; the updated ledger is written to ``ledger_path``. ``force`` reads
    archives again that the ledger already covers.
    """
    run = None
    if warehouse_dir is None or ledger_path is None:
        run = new_run_dir(spark, "load-warehouse")
    warehouse_dir = warehouse_dir or f"{run}/warehouse"
    ledger_path = ledger_path or f"{run}/import_ledger"
    if L.path_exists(spark, ledger_path):
        ledger = spark.read.schema(L.LEDGER_SCHEMA).parquet(ledger_path)
    else:
        ledger = _ledger(spark, data_dir)
    raw_tables = _raw_tables(spark, data_dir)
    if table:
        name = lookup_table(table).name
        raw_tables = {name: raw_tables[name]}
    pending = L.only_pending(raw_tables, ledger, force)
    typed_tables = {name: typed_in_parallel(raw, name) for name, raw in pending.items()}
    results = L.load_tables(spark, typed_tables, ledger, warehouse_dir, ledger_path, at, table, force)
    return L.load_report(spark, results)


def reload_warehouse(spark: SparkSession, data_dir: str, table: str | None = None, force: bool = True,
                     at: dt.datetime = EXAMPLE_AT) -> DataFrame:
    """Load ``table``, or all tables, again from every archive into a warehouse that one load has filled.

    Loaded rows stay; keys that are still missing, as those of archives that the
    ledger listed before the first load, gain their rows.
    """
    run = new_run_dir(spark, "reload-warehouse")
    where = {"warehouse_dir": f"{run}/warehouse", "ledger_path": f"{run}/import_ledger", "at": at}
    load_warehouse(spark, data_dir, **where)
    return load_warehouse(spark, data_dir, **where, table=table, force=force)


def refresh_effective_holdings(spark: SparkSession, data_dir: str, archive: str | None = None,
                               table_dir: str | None = None) -> DataFrame:
    """Bring the stored effective holdings up to date with ``archive``; returns the portfolios that it changed.

    Without an archive the last one with a holdings report is taken. ``table_dir``
    holds the table (see ``filingspark.sources.portfolios``); where it has none yet,
    it is first filled from all other archives. Only portfolios that the archive can
    change are written, and they change in one step, so a run that was stopped is
    simply repeated.
    """
    raw = {name: read_raw(spark, data_dir, name) for name in R.TABLES}
    archive = archive or R.latest_archive(raw["submission"])
    table_dir = table_dir or f"{new_run_dir(spark, 'effective-holdings')}/table"
    typed = {name: typed_by_accession(rows, name) for name, rows in raw.items()}
    if current_version(spark, table_dir) is None:
        earlier = {name: warehouse_form(rows.filter(~F.col("archive").eqNullSafe(F.lit(archive))), name)
                   for name, rows in typed.items()}
        held = effective_holdings(earlier["infotable"], earlier["submission"], earlier["coverpage"])
        replace_portfolios(spark, table_dir, held.select("cik", "periodofreport").limit(0), held)
    effect = R.archive_effect(typed, archive)
    replace_portfolios(spark, table_dir, effect.portfolios, effect.after)
    return R.changed_portfolios(effect)


def build_warehouse(spark: SparkSession, data_dir: str, warehouse_dir: str) -> None:
    """Write the warehouse forms of all seven tables, partitioned by archive."""
    for name in LOAD_ORDER:
        write_partitioned(warehouse(spark, data_dir, name), f"{warehouse_dir}/{name}")


def delete_filings(spark: SparkSession, data_dir: str, accessions: list[str] | DataFrame | None = None,
                   cascade: bool = True) -> DataFrame:
    """Build the warehouse in a run folder, then delete the given filings from it.

    Without ``accessions`` the example deletes one manager's filings for early
    periods, found with Spark on the submission table.
    """
    warehouse_dir = f"{new_run_dir(spark, 'delete-filings')}/warehouse"
    build_warehouse(spark, data_dir, warehouse_dir)
    if accessions is None:
        accessions = warehouse(spark, data_dir, "submission").filter(
            (F.col("cik") == EXAMPLE_DELETE_CIK) & (F.col("periodofreport") < F.lit(EXAMPLE_DELETE_BEFORE))
        ).select("accession_number")
    elif isinstance(accessions, list):
        accessions = spark.createDataFrame([(a,) for a in accessions], "accession_number string")
    return L.delete_filings(spark, warehouse_dir, accessions, cascade)
