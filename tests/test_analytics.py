"""Analytics checked against brute force, and plan shape checks."""

import datetime as dt
import itertools

from pyspark.sql import functions as F

from filingspark.operators.analytics import approx_holder_counts, position_changes
from filingspark.operators.graph import connected_components
from filingspark.operators.holdings import equity_only
from filingspark.operators.ordering import row_positions
from filingspark.operators.overlap import jaccard_pairs
from filingspark.plans.common import effective


def test_jaccard_pairs_equal_brute_force(spark, medium_dir):
    eff = effective(spark, medium_dir)
    period = dt.date(2020, 9, 30)
    sets = equity_only(eff).filter(F.col("periodofreport") == F.lit(period)).select("cik", "cusip").distinct()
    by_cik = {}
    for r in sets.collect():
        by_cik.setdefault(r["cik"], set()).add(r["cusip"])
    for t in (0.05, 0.2, 0.5):
        want = set()
        for a, b in itertools.combinations(sorted(by_cik), 2):
            common = len(by_cik[a] & by_cik[b])
            union = len(by_cik[a] | by_cik[b])
            if common / union >= t:
                want.add((a, b, common, union))
        got = {(r["cik_a"], r["cik_b"], r["common"], r["union_size"]) for r in jaccard_pairs(sets, t).collect()}
        assert got == want


def test_jaccard_on_planted_sets(spark):
    # Made-up portfolios: a popular security held by everyone, two near-identical managers.
    data = [(c, "HOT") for c in range(1, 30)] + [(c, f"U{c}") for c in range(3, 30)]
    data += [(1, "A"), (1, "B"), (2, "A"), (2, "B"), (2, "C")]
    sets = spark.createDataFrame(data, "cik bigint, cusip string")
    got = {(r["cik_a"], r["cik_b"]): r["jaccard"] for r in jaccard_pairs(sets, 0.7).collect()}
    assert got == {(1, 2): 0.75}


def test_connected_components_brute_force(spark):
    edges = [(1, 2), (2, 3), (3, 3), (10, 11), (11, 10), (20, 21), (21, 22), (22, 23), (23, 24), (5, None)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r["vertex"]: r["component"] for r in connected_components(df).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 10: 10, 11: 10, 20: 20, 21: 20, 22: 20, 23: 20, 24: 20}


def test_approx_holder_counts_of_small_securities_are_exact(spark):
    held = spark.range(40 * 250).selectExpr("concat('C', id % 40) cusip", "date'2020-03-31' periodofreport", "id div 40 * 7919 cik",
                                            "'SH' sshprnamttype", "cast(null as string) putcall")
    assert {r["approx_holders"] for r in approx_holder_counts(held).collect()} == {250}


def test_row_positions_match_row_number(spark):
    df = spark.range(0, 5000, 1, 7).select((F.col("id") * 7919 % 5000).alias("k"))
    got = sorted((r["k"], r["position"]) for r in row_positions(df, ["k"]).collect())
    assert got == [(k, k + 1) for k in range(5000)]


def test_connected_components_long_chain(spark):
    # A path 1000-999-...-1 plus a separate pair: labels must reach the far end.
    edges = [(i, i - 1) for i in range(1000, 1, -1)] + [(5000, 5001)]
    got = {r["vertex"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "src bigint, dst bigint")).collect()}
    assert all(got[v] == 1 for v in range(1, 1001)) and got[5000] == got[5001] == 5000


def test_position_changes_compare_reported_quarters_only(spark):
    # Made-up positions: q1 and q2 follow each other, the report for q4 has no quarter before it.
    q1, q2, q4 = dt.date(2020, 3, 31), dt.date(2020, 6, 30), dt.date(2020, 12, 31)
    eff = spark.createDataFrame(
        [(1, "X", q1, 5, "SH", None), (1, "Y", q1, 7, "sh", None), (1, "X", q2, 8, "SH", None), (1, "X", q2, 1, "SH", None),
         (1, "Z", q2, 9, "SH", "Put"), (1, "X", q4, 3, "SH", None), (None, "X", q2, 4, "SH", None),
         (2, "X", q1, 2, "SH", None), (2, None, q2, 6, "PRN", None)],
        "cik bigint, cusip string, periodofreport date, sshprnamt bigint, sshprnamttype string, putcall string")
    got = {tuple(r) for r in position_changes(eff).collect()}
    assert got == {(1, "X", q2, 9, 5, 4), (1, "Y", q2, 0, 7, -7), (2, "X", q2, 0, 2, -2)}
