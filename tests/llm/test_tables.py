"""Keeping and dropping rows by id."""

from filingspark.llm.tables import rows_with_ids, rows_without_ids


def test_rows_are_kept_or_dropped_by_id(spark):
    # Column names that the id filter uses itself, ids of another type, null and repeated ids.
    rows = spark.createDataFrame([(i // 2 if i % 50 else None, i, i, i) for i in range(2000)], "id int, word long, slot long, bits long")
    ids = spark.range(0, 3000, 7)
    having, lacking = rows_with_ids(rows, ids, "id"), rows_without_ids(rows, ids, "id")
    assert having.columns == lacking.columns == rows.columns
    expected = [i for i in range(2000) if i % 50 and i // 2 % 7 == 0]
    assert sorted(r["slot"] for r in having.collect()) == expected
    assert sorted(r["slot"] for r in lacking.collect()) == sorted(set(range(2000)) - set(expected))
    assert rows_with_ids(rows, ids.limit(0), "id").count() == 0
    assert rows_without_ids(rows, ids.limit(0), "id").count() == 2000
