"""Archive unpacking and member reading on archives built in the test."""

import io
import tarfile
import zipfile

from filingspark.session import new_run_dir
from filingspark.sources import archives as Ar
from filingspark.sources import members as M

# Made-up member tables: a reordered header, short and long rows, a quoted
# field, an invalid byte and a blank line.
SUBMISSION = b"ACCESSION_NUMBER\tFILING_DATE\tCIK\n0000000001-20-000001\t31-MAY-2020\t42\n\n0000000001-20-000002\t01-JUN-2020\n"
REORDERED = b"CIK\tACCESSION_NUMBER\tFILING_DATE\n7\t0000000001-20-000003\t02-JUN-2020\textra\n"
INFO = b'ACCESSION_NUMBER\tNAMEOFISSUER\n0000000001-20-000001\t"Say ""hi"" Inc"\n0000000001-20-000001\tBad \xff byte\n'


def zip_bytes(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members:
            z.writestr(name, data)
    return buf.getvalue()


def tar_bytes(members, mode="w:gz"):
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode=mode) as t:
        for name, data in members:
            info = tarfile.TarInfo(name)
            info.size = len(data)
            t.addfile(info, io.BytesIO(data))
    return buf.getvalue()


def archives(spark):
    rows = [
        ("2020q2_form13f.zip", zip_bytes([("SUBMISSION.tsv", SUBMISSION), ("INFOTABLE.tsv", INFO), ("readme.htm", b"x"),
                                          ("a/OTHERMANAGER2.tsv", b"H\n1\n"), ("b/OTHERMANAGER2.tsv", b"H\n2\n")])),
        ("2020q3_form13f.tar.gz", tar_bytes([("d/SUBMISSION.tsv", REORDERED), ("d/SIGNATURE.tsv", b"")])),
        ("2020q4_form13f.zip", b"PK\x03\x04 truncated"),
        ("2021q1_form13f.7z", b"whatever"),
        ("2021q2_form13f.ZIP", zip_bytes([("SUBMISSION.tsv", SUBMISSION)])),
    ]
    return spark.createDataFrame(rows, "archive string, content binary")


def test_unpack_manifest(spark):
    out = f"{new_run_dir(spark, 'test-unpack')}/members"
    man = Ar.unpack_archives(archives(spark), out).collect()
    by_archive = {}
    for r in man:
        by_archive.setdefault(r["archive"], []).append(r)
    assert set(by_archive) == {"2020q2_form13f.zip", "2020q3_form13f.tar.gz", "2020q4_form13f.zip"}
    bad = by_archive["2020q4_form13f.zip"]
    assert len(bad) == 1 and bad[0]["member"] is None and bad[0]["error"]
    q2 = {r["member"]: r for r in by_archive["2020q2_form13f.zip"]}
    assert q2["SUBMISSION.tsv"]["table_type"] == "submission" and q2["SUBMISSION.tsv"]["path"] == "2020q2_form13f__SUBMISSION.tsv"
    assert q2["readme.htm"]["table_type"] == "unknown"
    assert q2["a/OTHERMANAGER2.tsv"]["collides"] and q2["b/OTHERMANAGER2.tsv"]["collides"]
    assert not q2["SUBMISSION.tsv"]["collides"]
    assert {r["path"] for r in by_archive["2020q3_form13f.tar.gz"]} == {"2020q3_form13f__SUBMISSION.tsv", "2020q3_form13f__SIGNATURE.tsv"}
    with open(f"{out}/2020q2_form13f__SUBMISSION.tsv", "rb") as f:
        assert f.read() == SUBMISSION


def test_member_filters(spark):
    out = f"{new_run_dir(spark, 'test-unpack-filter')}/members"
    man = Ar.unpack_archives(archives(spark), out, extensions=["tsv"], exclude=["", "othermanager"]).collect()
    members = {r["member"] for r in man if r["member"]}
    assert "readme.htm" not in members and not any("OTHERMANAGER" in m for m in members)
    assert "SUBMISSION.tsv" in members


def test_read_member_tables_binds_by_header(spark):
    out = f"{new_run_dir(spark, 'test-members')}/members"
    man = Ar.unpack_archives(archives(spark), out)
    got = {(r["archive"], r["member"], r["line_no"]): r["fields"] for r in M.read_member_tables(spark, man, out).collect()}
    assert got[("2020q2_form13f.zip", "SUBMISSION.tsv", 2)] == {"ACCESSION_NUMBER": "0000000001-20-000001", "FILING_DATE": "31-MAY-2020", "CIK": "42"}
    assert ("2020q2_form13f.zip", "SUBMISSION.tsv", 3) not in got
    assert got[("2020q2_form13f.zip", "SUBMISSION.tsv", 4)]["CIK"] is None
    assert got[("2020q3_form13f.tar.gz", "d/SUBMISSION.tsv", 2)] == {"CIK": "7", "ACCESSION_NUMBER": "0000000001-20-000003", "FILING_DATE": "02-JUN-2020"}
    assert got[("2020q2_form13f.zip", "INFOTABLE.tsv", 2)]["NAMEOFISSUER"] == 'Say "hi" Inc'
    assert got[("2020q2_form13f.zip", "INFOTABLE.tsv", 3)]["NAMEOFISSUER"] == "Bad � byte"


def test_field_counts(spark):
    out = f"{new_run_dir(spark, 'test-counts')}/members"
    man = Ar.unpack_archives(archives(spark), out)
    got = {(r["archive"], r["member"]): r for r in M.check_field_counts(spark, man, out).collect()}
    sub = got[("2020q2_form13f.zip", "SUBMISSION.tsv")]
    assert (sub["expected"], sub["first_count"], sub["lines"], sub["bad_lines"], sub["ok"]) == (3, 3, 2, 1, True)
    reordered = got[("2020q3_form13f.tar.gz", "d/SUBMISSION.tsv")]
    assert (reordered["first_count"], reordered["ok"]) == (4, False)
    empty = got[("2020q3_form13f.tar.gz", "d/SIGNATURE.tsv")]
    assert (empty["expected"], empty["lines"], empty["ok"]) == (None, 0, True)


def test_subdirectory_layout_and_manifest_filter(spark):
    out = f"{new_run_dir(spark, 'test-unpack-subdir')}/members"
    man = Ar.unpack_archives(archives(spark), out, layout="subdir")
    paths = {r["path"] for r in man.collect() if r["member"]}
    assert "2020q2_form13f/SUBMISSION.tsv" in paths
    kept = {r["member"] for r in Ar.filter_members(man, extensions=[".tsv"], exclude=["info"]).collect()}
    assert None in kept and "SUBMISSION.tsv" in kept and "INFOTABLE.tsv" not in kept and "readme.htm" not in kept


def test_read_members_in_subdirectory_layout(spark):
    out = f"{new_run_dir(spark, 'test-members-subdir')}/members"
    man = Ar.unpack_archives(archives(spark), out, layout="subdir")
    got = M.read_member_tables(spark, man, out)
    per_member = {(r["archive"], r["member"]): r["count"] for r in got.groupBy("archive", "member").count().collect()}
    assert per_member[("2020q2_form13f.zip", "SUBMISSION.tsv")] == 2
    assert per_member[("2020q3_form13f.tar.gz", "d/SUBMISSION.tsv")] == 1


def test_members_of_equal_names_are_all_kept(spark):
    out = f"file://{new_run_dir(spark, 'test-unpack-uri')}/members"
    # Made up: two archives with one stem, and two stems whose members get the same output name.
    rows = [("a.zip", zip_bytes([("SUBMISSION.tsv", SUBMISSION), ("b__INFO.tsv", INFO)])),
            ("a.tar.gz", tar_bytes([("SUBMISSION.tsv", REORDERED)])),
            ("a__b.zip", zip_bytes([("INFO.tsv", b"OTHER\n1\n")]))]
    want = {("a.zip", "SUBMISSION.tsv"): SUBMISSION, ("a.zip", "b__INFO.tsv"): INFO,
            ("a.tar.gz", "SUBMISSION.tsv"): REORDERED, ("a__b.zip", "INFO.tsv"): b"OTHER\n1\n"}
    names = []
    for _ in range(2):  # a repeated attempt writes the same files again
        listed = Ar.unpack_archives(spark.createDataFrame(rows, "archive string, content binary"), out).collect()
        got = {}
        for r in listed:
            with open(f"{out.removeprefix('file://')}/{r['stored_path']}", "rb") as f:
                got[(r["archive"], r["member"])] = f.read()
        assert got == want
        names.append(sorted(r["stored_path"] for r in listed))
    assert names[0] == names[1]
