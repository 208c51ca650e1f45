"""Staging text round-trips every value exactly."""

import datetime as dt
import os

from filingspark.operators.normalize import normalize_table
from filingspark.schemas import INFOTABLE
from filingspark.session import new_run_dir
from filingspark.sources.staging import read_staging, write_staging

from helpers import rows


def test_tricky_values_round_trip(spark):
    # Made-up holdings whose text fields carry every character the format must escape.
    tricky = ['say "hi"', "back\\slash", "tab\there", "new\nline", "cr\rhere", "\\N", "\\t literal", "é ü 株", "", None, "\\\\N"]
    data = [
        (f"a{i % 2}.zip", i, f"0000000001-20-{i:06d}", i, v, v, "ABC123456", None, i * 10, None, "SH", None, "SOLE", v, 1, 0, None)
        for i, v in enumerate(tricky)
    ]
    df = spark.createDataFrame(data, INFOTABLE.schema)
    folder = f"{new_run_dir(spark, 'test-staging')}/staging"
    write_staging(df, folder, "infotable")
    back = read_staging(spark, folder, "infotable").select(*df.columns)
    assert rows(back) == rows(df)


def test_dates_round_trip(spark):
    from filingspark.schemas import SUBMISSION
    data = [("x.zip", 1, "a", dt.date(2013, 5, 31), "13F-HR", 12, None), ("x.zip", 2, "b", None, None, None, dt.date(1999, 12, 31))]
    df = spark.createDataFrame(data, SUBMISSION.schema)
    folder = f"{new_run_dir(spark, 'test-staging-dates')}/staging"
    write_staging(df, folder, "submission")
    assert rows(read_staging(spark, folder, "submission").select(*df.columns)) == rows(df)


def test_rows_are_dealt_by_archive_before_they_are_written(spark):
    # Made-up filings of one archive, spread over four input parts.
    from filingspark.schemas import SUBMISSION
    data = [("x.zip", i, f"A{i}", None, None, i, None) for i in range(40)]
    folder = f"{new_run_dir(spark, 'test-staging-parts')}/staging"
    write_staging(spark.createDataFrame(data, SUBMISSION.schema).repartition(4), folder, "submission")
    files = [name for name in os.listdir(f"{folder}/submission/archive=x.zip") if name.endswith(".txt")]
    assert len(files) == 1 and read_staging(spark, folder, "submission").count() == 40


def test_normalize_keeps_every_row(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/raw_infotable.parquet")
    assert normalize_table(raw, INFOTABLE).count() == raw.count()
