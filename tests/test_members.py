"""Member reading: file names that need encoding, and tabs inside quotes."""

import pytest

from filingspark.session import new_run_dir
from filingspark.sources.members import check_field_counts, read_member_tables


# File contents made up for the test.
@pytest.mark.parametrize("name", ["SUBMISSION part 1.tsv", "SUB 100%25+x.tsv", "SUBMISSION_é.tsv"])
def test_rows_survive_any_file_name_and_quoted_tabs(spark, name):
    out = new_run_dir(spark, "test-members").removeprefix("file:")
    with open(f"{out}/{name}", "w", encoding="utf-8") as file:
        file.write('A\tB\tC\n1\t"x\ty ""z"""\t3\n\n4\t5\t6\n')
    manifest = spark.createDataFrame([("a.zip", name, "submission", name, name)],
                                     "archive string, member string, table_type string, path string, stored_path string")
    rows = {r["line_no"]: r["fields"] for r in read_member_tables(spark, manifest, out).collect()}
    assert rows == {2: {"A": "1", "B": 'x\ty "z"', "C": "3"}, 4: {"A": "4", "B": "5", "C": "6"}}
    counts = check_field_counts(spark, manifest, out).first()
    # The quoted tab separates fields for this check.
    assert (counts["expected"], counts["first_count"], counts["lines"], counts["bad_lines"], counts["ok"]) == (3, 4, 2, 1, False)
