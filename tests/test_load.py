"""Incremental loading: idempotence, crash recovery, failures, ledger handling and deletion."""

import datetime as dt
import shutil

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from filingspark.operators import load as L
from filingspark.operators.warehouse import delivery_roles
from filingspark.plans.common import typed
from filingspark.plans.loading import build_warehouse, load_warehouse
from filingspark.schemas import LOAD_ORDER, OTHERMANAGER2, SIGNATURE, table as lookup_table
from filingspark.session import new_run_dir

AT = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _report(df):
    return {r["table_name"]: r.asDict() for r in df.collect()}


def test_second_load_inserts_nothing(spark, small_dir):
    run = new_run_dir(spark, "test-load-twice")
    first = _report(load_warehouse(spark, small_dir, f"{run}/wh", f"{run}/ledger"))
    assert sum(r["rows_inserted"] for r in first.values()) > 0
    second = _report(load_warehouse(spark, small_dir, f"{run}/wh", f"{run}/ledger"))
    assert all(r["rows_read"] == 0 and r["rows_inserted"] == 0 for r in second.values())


def test_crash_between_data_and_ledger_adds_no_duplicates(spark, small_dir):
    run = new_run_dir(spark, "test-load-crash")
    ledger = spark.read.parquet(f"{small_dir}/import_ledger.parquet").select("archive", "table_name", "imported_at")
    covered = L.covered_pairs(ledger)
    # The data write of one table succeeds, then the job dies before the ledger is written.
    L.load_table(spark, typed(spark, small_dir, "infotable"), "infotable", covered, f"{run}/wh", f"{run}/rejects")
    before = spark.read.parquet(f"{run}/wh/infotable").count()
    report = _report(load_warehouse(spark, small_dir, f"{run}/wh", f"{run}/ledger"))
    assert report["infotable"]["rows_inserted"] == 0
    loaded = spark.read.parquet(f"{run}/wh/infotable")
    assert loaded.count() == before
    assert loaded.groupBy("accession_number", "infotable_sk").count().filter("count > 1").count() == 0


def test_failed_table_is_reported_and_others_continue(spark, small_dir):
    run = new_run_dir(spark, "test-load-fail")
    tables = {name: typed(spark, small_dir, name) for name in LOAD_ORDER}
    tables["signature"] = tables["signature"].withColumn("line_no", F.raise_error(F.lit("unreadable member")))
    ledger = spark.read.parquet(f"{small_dir}/import_ledger.parquet").select("archive", "table_name", "imported_at")
    results = {r.table_name: r for r in L.load_tables(spark, tables, ledger, f"{run}/wh", f"{run}/ledger", AT)}
    assert results["signature"].errors and results["signature"].rows_inserted == 0
    assert results["infotable"].rows_inserted > 0 and not results["infotable"].errors
    new_ledger = spark.read.parquet(f"{run}/ledger")
    assert new_ledger.filter(F.col("table_name") == "signature").filter(F.col("imported_at") == F.lit(AT)).count() == 0


def test_ledger_operations(spark):
    # Ledger entries and archive names made up for the test.
    rows = [("a.zip", "infotable", dt.datetime(2020, 1, 1)), ("a.zip", "INFOTABLE", dt.datetime(2021, 1, 1)),
            ("b.zip", None, dt.datetime(2019, 1, 1))]
    ledger = spark.createDataFrame(rows, L.LEDGER_SCHEMA)
    raw = {"infotable": spark.createDataFrame([("a.zip",), ("b.zip",), ("c.zip",), (None,)], "archive string"),
           "submission": spark.createDataFrame([("a.zip",), ("c.zip",)], "archive string")}
    pending = {(r["archive"], r["table_name"]) for r in L.pending_archives(raw, ledger).collect()}
    assert pending == {("c.zip", "infotable"), (None, "infotable"), ("a.zip", "submission"), ("c.zip", "submission")}
    marked = {(r["archive"], r["table_name"]): r["imported_at"] for r in L.mark_imported(ledger, L.pending_archives(raw, ledger), dt.datetime(2022, 1, 1)).collect()}
    assert marked[("a.zip", "infotable")] == dt.datetime(2021, 1, 1)
    assert marked[("c.zip", "submission")] == dt.datetime(2022, 1, 1)
    listed = L.list_imported(ledger).collect()
    assert [r["archive"] for r in listed] == ["a.zip", "b.zip"]
    assert listed[0]["tables"] == ["infotable"] and listed[1]["whole_archive"] is True


def test_clear_imported_empties_the_ledger(spark, small_dir):
    run = new_run_dir(spark, "test-clear")
    spark.read.parquet(f"{small_dir}/import_ledger.parquet").write.parquet(f"{run}/ledger")
    n = spark.read.parquet(f"{run}/ledger").count()
    assert L.clear_imported(spark, f"{run}/ledger", f"{run}/out").first()["removed"] == n
    assert spark.read.parquet(f"{run}/ledger").count() == 0


def test_delete_filings_cascades_and_repeats_remove_nothing(spark, small_dir):
    wh = f"{new_run_dir(spark, 'test-delete')}/wh"
    build_warehouse(spark, small_dir, wh)
    some = spark.read.parquet(f"{wh}/infotable").select("accession_number").distinct().limit(2)
    accs = [r[0] for r in some.collect()]
    listed = spark.createDataFrame([(f"  {a} ",) for a in accs] + [("not-a-filing",)], "accession_number string")
    first = {r["table_name"]: r for r in L.delete_filings(spark, wh, listed).collect()}
    assert first["infotable"]["removed"] > 0
    assert spark.read.parquet(f"{wh}/infotable").filter(F.col("accession_number").isin(accs)).count() == 0
    second = {r["table_name"]: r for r in L.delete_filings(spark, wh, listed).collect()}
    assert all(r["removed"] == 0 for r in second.values())
    assert second["infotable"]["remaining"] == first["infotable"]["remaining"]


def test_delete_without_cascade_touches_only_submission(spark, small_dir):
    wh = f"{new_run_dir(spark, 'test-delete-nc')}/wh"
    build_warehouse(spark, small_dir, wh)
    before = spark.read.parquet(f"{wh}/infotable").count()
    acc = spark.read.parquet(f"{wh}/submission").select("accession_number").first()[0]
    out = L.delete_filings(spark, wh, spark.createDataFrame([(acc,)], "accession_number string"), cascade=False).collect()
    assert [r["table_name"] for r in out] == ["submission"]
    assert spark.read.parquet(f"{wh}/infotable").count() == before
    L.truncate_table(spark, wh, "signature")
    assert spark.read.schema(SIGNATURE.schema).parquet(f"{wh}/signature").count() == 0
    assert spark.read.parquet(f"{wh}/coverpage").count() > 0


def test_insert_ignore_keeps_existing_rows(spark):
    from filingspark.schemas import SUBMISSION
    # Made-up filings: one key already present, one delivered twice in the batch, one with a null key.
    target = spark.createDataFrame([("2020q1_form13f.zip", 1, "A", None, "13F-HR", 1, None)], SUBMISSION.schema)
    batch = spark.createDataFrame([
        ("2020q2_form13f.zip", 1, "A", None, "13F-HR/A", 1, None),
        ("2020q3_form13f.zip", 5, "B", None, "late", 2, None),
        ("2020q2_form13f.zip", 9, "B", None, "early", 2, None),
        ("2020q2_form13f.zip", 10, None, None, "13F-HR", 3, None),
    ], SUBMISSION.schema)
    got = L.insert_ignore(target, batch, "submission").collect()
    assert [(r["accession_number"], r["submissiontype"]) for r in got] == [("B", "early")]


def test_changed_row_of_a_loaded_key_is_rejected_once(spark):
    run = new_run_dir(spark, "test-conflict")
    covered = spark.createDataFrame([], "archive string, table_name string")

    # Made-up deliveries: the later archive changes the name under a loaded key.
    def delivery(archive, *names):
        spec = OTHERMANAGER2
        rows = [{**dict.fromkeys(spec.schema.names), "accession_number": "0000000001-20-000001", "sequencenumber": i,
                 "name": name, "archive": archive, "line_no": i} for i, name in enumerate(names, 1)]
        return spark.createDataFrame([tuple(r[c] for c in spec.schema.names) for r in rows], spec.schema)

    def load(rows):
        L.load_table(spark, rows, "othermanager2", covered, f"{run}/wh", f"{run}/rejects")
        return [(r["archive"], r["name"], r["reason"]) for r in spark.read.parquet(f"{run}/rejects/othermanager2").collect()]

    first = delivery("2020q1_form13f.zip", "One", "Two")
    L.load_table(spark, first, "othermanager2", covered, f"{run}/wh", f"{run}/rejects")
    later = delivery("2020q2_form13f.zip", "One", "Changed", "Three")
    expected = [("2020q2_form13f.zip", "Changed", "duplicate_key")]
    assert load(later) == expected
    assert load(later) == expected
    assert {r["name"] for r in spark.read.parquet(f"{run}/wh/othermanager2").collect()} == {"One", "Two", "Three"}


def test_loaded_rows_are_met_in_the_labelling_shuffle(spark):
    # Made-up managers: one loaded unchanged, one loaded with another name, one new, one without a key.
    def managers(*rows):
        content = [{"archive": a, "line_no": n, "accession_number": "A", "sequencenumber": k, "name": name} for a, n, k, name in rows]
        return spark.createDataFrame([tuple(r.get(f.name) for f in OTHERMANAGER2.schema) for r in content], OTHERMANAGER2.schema)

    loaded = managers(("2020q1_form13f.zip", 1, 1, "SAME"), ("2020q1_form13f.zip", 2, 2, "OLD"), ("2020q1_form13f.zip", 3, 9, "APART"))
    again = managers(("2020q1_form13f.zip", 1, 1, "SAME"), ("2020q1_form13f.zip", 2, 2, "NEW"), ("2020q2_form13f.zip", 1, 3, "FIRST"),
                     ("2020q2_form13f.zip", 2, 3, "FIRST"), ("2020q2_form13f.zip", 3, 3, "OTHER"), ("2020q2_form13f.zip", 4, None, "NONE"))
    got = delivery_roles(again, OTHERMANAGER2, loaded)
    assert sorted((r["archive"][:6], r["line_no"], r["_role"]) for r in got.collect()) == [
        ("2020q1", 1, "copy"), ("2020q1", 2, "duplicate_key"), ("2020q2", 1, "winner"),
        ("2020q2", 2, "copy"), ("2020q2", 3, "duplicate_key"), ("2020q2", 4, "null_key")]
    plan = got._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert "Join" not in plan and plan.count("Exchange ") == 1


def test_forced_load_of_one_table_reads_again_and_inserts_nothing(spark, small_dir):
    run = new_run_dir(spark, "test-forced-load")
    paths = (f"{run}/warehouse", f"{run}/import_ledger")
    first = load_warehouse(spark, small_dir, *paths, table="submission").collect()
    again = load_warehouse(spark, small_dir, *paths, table="submission").collect()
    forced = load_warehouse(spark, small_dir, *paths, table="submission", force=True).collect()
    assert [r["table_name"] for r in first + again + forced] == ["submission"] * 3
    assert first[0]["rows_inserted"] > 0 and again[0]["rows_read"] == 0
    assert forced[0]["rows_read"] >= first[0]["rows_read"] and not forced[0]["errors"]


@pytest.mark.parametrize("stop_at", ["rows", "archives", "table", "done"])
def test_stopped_deletion_loses_no_row(spark, monkeypatch, stop_at):
    """The write after which the run dies is cut off; a repeated run must end with exactly the survivors."""
    schema = lookup_table("submission").schema
    # Made-up filings in two archives.
    filings = spark.createDataFrame([(f"2020q{i % 2 + 1}_form13f.zip", i, f"A{i}", None, "13F-HR", i, None) for i in range(8)], schema)
    wh = f"{new_run_dir(spark, 'test-stopped')}/wh"
    filings.write.partitionBy("archive").parquet(f"{wh}/submission")
    listed = spark.createDataFrame([(a,) for a in ("A0", "A1", "A3")], "accession_number string")
    write = DataFrameWriter.parquet

    def stopped(writer, path, *args, **kwargs):
        own = {"table": path.endswith("/submission")}.get(stop_at, path.endswith(f"/{stop_at}"))
        if own and stop_at == "table":
            # The partitions are gone, and nothing has taken their place.
            shutil.rmtree(f"{path.removeprefix('file:')}/archive=2020q1_form13f.zip")
            raise KeyboardInterrupt
        write(writer, path, *args, **kwargs)
        if own:
            raise KeyboardInterrupt

    monkeypatch.setattr(DataFrameWriter, "parquet", stopped)
    with pytest.raises(KeyboardInterrupt):
        L.delete_filings(spark, wh, listed, cascade=False)
    monkeypatch.undo()
    L.delete_filings(spark, wh, listed, cascade=False)
    left = spark.read.schema(schema).parquet(f"{wh}/submission").collect()
    assert sorted(r["accession_number"] for r in left) == ["A2", "A4", "A5", "A6", "A7"]
