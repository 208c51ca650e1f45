"""Plain folders of tab-delimited files. File contents are made up for the tests."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from filingspark.functions.parsing import STRIP_CHARS
from filingspark.operators import load
from filingspark.operators.load import LEDGER_SCHEMA, load_staging_folder
from filingspark.plans.common import typed
from filingspark.plans.loading import load_warehouse
from filingspark.schemas import TABLES
from filingspark.sources.folders import normalize_folder, write_table_files
from filingspark.sources.staging import named_lines, write_named_files
from filingspark.sources.tables import read_table

from helpers import rows as sorted_rows


def counted(rows):
    return Counter((r["table_type"], tuple(sorted(r["fields"].items()))) for r in rows)


def test_files_bind_by_their_own_headers(spark, tmp_path):
    folder = tmp_path / "in put"
    (folder / "deep" / "er").mkdir(parents=True)
    (folder / "deep" / "er" / "SUBMISSION.TSV").write_text(
        '\ufeffFiling_Date\tACCESSION_NUMBER\tNote\n31-MAY-2013\t A1 \t"two\nlines\tand ""quotes"""\n\t\\N\tNULL\n', encoding="utf-8")
    (folder / "submission+2.txt").write_text("ACCESSION_NUMBER\tCIK\r\nA2\t0007\r\n")
    (folder / "other.txt").write_text("B\tB\n 1 \t\n")
    (folder / "submission.csv").write_text("skipped\n")
    (folder / "submission-empty.tsv").write_text("")
    found = normalize_folder(spark, str(folder))
    assert counted(found.records.collect()) == counted([
        {"table_type": "submission", "fields": {"FILING_DATE": "2013-05-31", "ACCESSION_NUMBER": "A1", "NOTE": 'two\nlines\tand "quotes"'}},
        {"table_type": "submission", "fields": {"FILING_DATE": None, "ACCESSION_NUMBER": "\\N", "NOTE": "NULL"}},
        {"table_type": "submission", "fields": {"ACCESSION_NUMBER": "A2", "CIK": "7"}},
        {"table_type": "unknown", "fields": {"B": "1", "B_2": None}}])
    assert found.unread.count() == 0
    assert normalize_folder(spark, str(folder), "Submission").records.count() == 3


def test_every_value_of_a_table_comes_back_whole(spark, small_dir, tmp_path):
    raw = read_table(spark, small_dir, "raw_coverpage")
    odd = spark.createDataFrame([tuple([v] * len(raw.columns)) for v in ('"', '""x', 'a"b', "a\tb", "a\nb", "a\r\nb", "\\", "\\N", "a\\\"b")],
                                ", ".join(f"{c} string" for c in raw.columns))
    rows = raw.selectExpr(*[f"cast({c} as string) {c}" for c in raw.columns]).union(odd)
    write_table_files(rows, str(tmp_path / "in" / "plain"))
    found = normalize_folder(spark, str(tmp_path / "in"))
    expected = [{"table_type": "unknown", "fields": {c.upper(): (r[c] or "").strip(STRIP_CHARS) or None for c in rows.columns}}
                for r in rows.collect()]
    assert counted(found.records.collect()) == counted(expected)


def test_named_staging_files_load_as_the_raw_tables_do(spark, small_dir, tmp_path):
    at, folder = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc), tmp_path / "in"
    names = ("submission", "othermanager2")
    for name in names:
        write_named_files(typed(spark, small_dir, name), str(folder), name)
    (folder / "2019q9__SIGNATURE_normalized.tsv").write_text("\ntoo\tshort\n")
    (folder / "notes.tsv").write_text("skipped\n")
    ledger = read_table(spark, small_dir, "import_ledger").select(*LEDGER_SCHEMA.names)
    own, other = str(tmp_path / "own"), str(tmp_path / "other")
    first = load_staging_folder(spark, str(folder), ledger, f"{own}/wh", f"{own}/ledger", at).collect()
    assert {r["status"] for r in first if r["table_name"] == "signature"} == {"rejected"}
    assert {r["status"] for r in first} == {"rejected", "imported", "loaded"}
    for name in names:
        report = load_warehouse(spark, small_dir, f"{other}/wh", f"{other}/ledger-{name}", at, table=name).first()
        mine = [r for r in first if r["table_name"] == name]
        assert (sum(r["rows_read"] for r in mine), sum(r["rows_inserted"] for r in mine)) == (report["rows_read"], report["rows_inserted"])
        loaded, expected = (spark.read.parquet(f"{side}/wh/{name}").drop("line_no") for side in (own, other))
        assert sorted_rows(loaded.select(*expected.columns)) == sorted_rows(expected)
    again = load_staging_folder(spark, str(folder), spark.read.parquet(f"{own}/ledger"), f"{own}/wh", f"{own}/ledger", at)
    assert {r["status"] for r in again.collect()} == {"rejected", "imported"}


def test_a_large_file_is_read_by_several_tasks(spark, tmp_path):
    lines = [f'A{i}\t"tab\tand ""quotes"""' for i in range(5000)]
    (tmp_path / "submission.tsv").write_text("\n".join(["ACCESSION_NUMBER\tNOTE", *lines]) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        found = normalize_folder(spark, str(tmp_path)).records.select("fields", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(r["fields"]["ACCESSION_NUMBER"] for r in found) == sorted(f"A{i}" for i in range(5000))
    assert {r["fields"]["NOTE"] for r in found} == {'tab\tand "quotes"'}
    assert len({r["task"] for r in found}) > 1


def test_records_of_blanks_are_kept(spark, tmp_path):
    (tmp_path / "submission.tsv").write_text("ACCESSION_NUMBER\tNOTE\nA1\tx\n\t\nA2\ty\n")
    found = normalize_folder(spark, str(tmp_path)).records.collect()
    assert sorted(r["fields"]["ACCESSION_NUMBER"] or "" for r in found) == ["", "A1", "A2"]


def test_staging_lines_are_read_by_table(spark, tmp_path, monkeypatch):
    asked = []
    monkeypatch.setattr(load, "named_lines", lambda spark, files: asked.append({f[2] for f in files}) or named_lines(spark, files))
    (tmp_path / "in").mkdir()
    for name, width in (("signature", len(TABLES["signature"].columns)), ("coverpage", len(TABLES["coverpage"].columns))):
        (tmp_path / "in" / f"a.zip__{name.upper()}_normalized.tsv").write_text("\t".join(["A1"] + ["\\N"] * (width - 1)) + "\n")
    ledger = spark.createDataFrame([], LEDGER_SCHEMA)
    got = load_staging_folder(spark, str(tmp_path / "in"), ledger, str(tmp_path / "wh"), str(tmp_path / "ledger"), dt.datetime(2025, 1, 1))
    assert sorted_rows(got) == [("a.zip", "coverpage", "loaded", 1, 1), ("a.zip", "signature", "loaded", 1, 1)]
    assert sorted(asked, key=sorted) == [{"coverpage"}, {"signature"}]
