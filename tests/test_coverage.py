"""Reporting coverage, managed assets and share splits: hand-made cases and plain recounts.

All filings in the hand-made cases are made up for the tests.
"""

import datetime as dt
import re
import statistics
from collections import defaultdict

import pytest

from filingspark.operators import coverage
from filingspark.plans import quality, queries
from filingspark.plans.common import warehouse

Q = [dt.date(2020, 3, 31), dt.date(2020, 6, 30), dt.date(2020, 9, 30), dt.date(2020, 12, 31)]


def test_coverage_of_known_managers(spark):
    filings = spark.createDataFrame([
        ("a1", "13F-HR", 1, Q[0]), ("a2", "13f-hr/a", 1, dt.date(2020, 9, 15)),
        # A notice that names a reporting manager, one that names itself and a silent one, one beside a report.
        ("b1", "13F-NT", 2, Q[0]), ("b2", "13F-NT", 2, Q[1]), ("b3", "13F-NT/A", 2, Q[2]), ("b4", "13F-HR", 2, Q[2]),
        ("c1", "other", 3, Q[0]), ("c2", "13F-HR", None, Q[0]), ("c3", "13F-HR", 3, None), ("c4", None, 3, Q[0])],
        "accession_number string, submissiontype string, cik long, periodofreport date")
    named = spark.createDataFrame([("b1", 1), ("b1", 1), ("b1", 7), ("b1", None), ("b2", 2), ("b2", 1), ("b3", 1)],
                                  "accession_number string, filer_cik long")
    found = sorted(tuple(r) for r in coverage.reporting_coverage(filings, named).collect())
    assert found == [
        (1, Q[0], "holdings", [], True), (1, Q[1], "missing", [], False), (1, Q[2], "holdings", [], True),
        (2, Q[0], "notice", [1, 7], True), (2, Q[1], "notice", [1], False), (2, Q[2], "holdings", [], True)]
    assert coverage.reporting_coverage(filings.limit(0), named).count() == 0


def test_managed_assets_equal_a_recount(spark, small_dir):
    lists = {(r["accession_number"], r["infotable_sk"]): r["othermanagers"] for r in warehouse(spark, small_dir, "infotable").collect()}
    filer = {(r["accession_number"], r["key2"]): r["filer_cik"] for r in quality.identify_other_managers(spark, small_dir).collect()
             if r["table_name"] == "othermanager2"}
    expected = defaultdict(lambda: [0, 0, 0, 0, set()])
    for r in queries.effective_holdings(spark, small_dir).collect():
        usd, accession = int(r["value_usd"] or 0), r["accession_number"]
        own = expected[r["cik"], r["periodofreport"]]
        own[0] += 1
        own[1] += usd
        numbers = re.findall("[0-9]+", lists[accession, r["infotable_sk"]] or "")
        for cik in {filer.get((accession, int(n))) for n in numbers} - {None, r["cik"]}:
            other = expected[cik, r["periodofreport"]]
            other[2] += 1
            other[3] += usd
            other[4].add(r["cik"])
    found = {(r[0], r[1]): [int(v) for v in r[2:]] for r in quality.managed_assets(spark, small_dir).collect()}
    assert found == {k: [*v[:4], len(v[4])] for k, v in expected.items()}
    assert any(v[2] for v in found.values())
