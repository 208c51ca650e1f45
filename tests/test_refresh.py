"""Stored effective holdings after an archive arrives, also when a run is stopped on the way."""

import pytest
from pyspark.sql import functions as F

from filingspark.operators.refresh import latest_archive
from filingspark.plans import loading, queries
from filingspark.sources import portfolios
from filingspark.sources.portfolios import current_version, read_portfolios
from filingspark.sources.tables import read_raw

from helpers import rows


def without(spark, data_dir, archive, folder):
    """The three tables without one archive, in a new folder."""
    for name in ("submission", "coverpage", "infotable"):
        read_raw(spark, data_dir, name).filter(F.col("archive") != archive).write.parquet(f"{folder}/raw_{name}.parquet")
    return str(folder)


def expected_changes(before, after):
    keys = [{(r["cik"], r["periodofreport"], r["accession_number"], r["infotable_sk"]) for r in side} for side in (before, after)]
    changed = {k[:2] for k in keys[0] ^ keys[1]}
    return sorted((*p, sum(k[:2] == p for k in keys[1] - keys[0]), sum(k[:2] == p for k in keys[0] - keys[1]),
                   sum(k[:2] == p for k in keys[1])) for p in changed)


@pytest.fixture(scope="module")
def archive(spark, small_dir):
    return latest_archive(read_raw(spark, small_dir, "submission"))


def test_refreshed_table_equals_a_full_computation(spark, small_dir, archive, tmp_path):
    after = queries.effective_holdings(spark, small_dir)
    before = queries.effective_holdings(spark, without(spark, small_dir, archive, tmp_path / "before"))
    table = str(tmp_path / "table")
    found = loading.refresh_effective_holdings(spark, small_dir, archive, table)
    assert found.columns == ["cik", "periodofreport", "added", "removed", "holdings"]
    expected = expected_changes(before.collect(), after.collect())
    assert expected and sorted(map(tuple, found.collect())) == expected
    assert rows(read_portfolios(spark, table).select(*after.columns)) == rows(after)
    # Again, and an archive in the middle that repeats earlier filings.
    loading.refresh_effective_holdings(spark, small_dir, archive, table)
    middle = sorted(r[0] for r in read_raw(spark, small_dir, "submission").select("archive").distinct().collect())[5]
    loading.refresh_effective_holdings(spark, small_dir, middle, table)
    assert rows(read_portfolios(spark, table).select(*after.columns)) == rows(after)


def test_a_change_stopped_anywhere_leaves_the_table_as_it_was(spark, monkeypatch, tmp_path):
    path = str(tmp_path / "table")
    first = spark.sql("SELECT * FROM VALUES (1L, DATE'2020-03-31', 'a'), (2L, DATE'2020-03-31', 'b') t(cik, periodofreport, accession_number)")
    portfolios.replace_portfolios(spark, path, first.limit(0), first)
    change = first.filter("cik = 1").withColumn("accession_number", F.lit("c"))
    write = type(first.write).parquet
    for stop_at in ("rows/", "index/"):
        def stopped(writer, target, *args, stop_at=stop_at, **kwargs):
            write(writer, target, *args, **kwargs)
            if f"{path}/{stop_at}" in target:
                # As if the job had died before Spark marked the folder as complete.
                (tmp_path / "table" / target.removeprefix(f"{path}/") / "_SUCCESS").unlink()
                raise KeyboardInterrupt
        monkeypatch.setattr(type(first.write), "parquet", stopped)
        with pytest.raises(KeyboardInterrupt):
            portfolios.replace_portfolios(spark, path, change, change)
        monkeypatch.undo()
        assert rows(read_portfolios(spark, path)) == rows(first)
    portfolios.replace_portfolios(spark, path, change, change)
    assert {r["accession_number"] for r in read_portfolios(spark, path).collect()} == {"b", "c"}
    portfolios.replace_portfolios(spark, path, change, change.limit(0))
    assert {r["accession_number"] for r in read_portfolios(spark, path).collect()} == {"b"}
    assert current_version(spark, str(tmp_path / "nothing")) is None
