"""Timelines, spells, prices and manager matching against plain recounts and hand-made cases.

All filings in the hand-made cases are made up for the tests.
"""

import datetime as dt
import statistics
from collections import defaultdict

import pytest

from filingspark.operators import history, matching
from filingspark.operators.holdings import effective_holdings
from filingspark.plans import analytics, quality, queries

Q = [dt.date(2020, 3, 31), dt.date(2020, 6, 30), dt.date(2020, 9, 30), dt.date(2020, 12, 31), dt.date(2021, 3, 31)]
EFFECTIVE = ("accession_number string, infotable_sk long, cik long, periodofreport date, cusip string, nameofissuer string, "
             "sshprnamt long, sshprnamttype string, putcall string, value long, value_usd decimal(38,0)")


@pytest.fixture(scope="module")
def effective_rows(spark, small_dir):
    return queries.effective_holdings(spark, small_dir).collect()


def is_equity(r):
    return (r["sshprnamttype"] or "").upper() == "SH" and r["putcall"] is None and r["cusip"] is not None


def next_quarter(p):
    month = (p.month - 1) // 3 * 3 + 7
    year, month = p.year + (month - 1) // 12, (month - 1) % 12 + 1
    return dt.date(year, month, 1) - dt.timedelta(1)


def filings_frame(spark, rows):
    """Filings ``(accession, date, type, cik, period, amendment type)`` as the two tables that describe them."""
    filings = spark.createDataFrame([r[:5] for r in rows],
                                    "accession_number string, filing_date date, submissiontype string, cik long, periodofreport date")
    covers = spark.createDataFrame([(r[0], i, r[5]) for i, r in enumerate(rows) if r[5] != "missing"],
                                   "accession_number string, amendmentno int, amendmenttype string")
    return filings, covers


def holdings_frame(spark, accessions):
    return spark.createDataFrame([(a, i, f"C{i}", "ISSUER", 10, "SH", None, 5) for a in accessions for i in (1, 2)],
                                 "accession_number string, infotable_sk long, cusip string, nameofissuer string, sshprnamt long, "
                                 "sshprnamttype string, putcall string, value long")


CHAINS = [
    # An original, a restatement and an addition; two restatements of one day; additions only; no cover page.
    ("a1", dt.date(2020, 5, 1), "13F-HR", 1, Q[0], None), ("a2", dt.date(2020, 6, 1), "13F-HR/A", 1, Q[0], "RESTATEMENT"),
    ("a3", dt.date(2020, 7, 1), "13F-HR/A", 1, Q[0], "New Holdings"),
    ("b1", dt.date(2020, 5, 1), "13F-HR", 2, Q[0], None), ("b2", dt.date(2020, 6, 1), "13F-HR/A", 2, Q[0], "RESTATEMENT"),
    ("b3", dt.date(2020, 6, 1), "13F-HR/A", 2, Q[0], "RESTATEMENT"),
    ("c1", dt.date(2020, 5, 2), "13F-HR/A", 3, Q[0], "NEW HOLDINGS"), ("c2", dt.date(2020, 5, 9), "13F-HR/A", 3, Q[0], "NEW HOLDINGS"),
    ("d1", dt.date(2020, 5, 3), "13F-HR", 4, Q[0], "missing"), ("e1", dt.date(2020, 5, 3), "13F-NT", 5, Q[0], None),
    ("f1", None, "13F-HR", 6, Q[0], None),
]


def test_effective_holdings_of_known_chains(spark):
    filings, covers = filings_frame(spark, CHAINS)
    found = effective_holdings(holdings_frame(spark, [c[0] for c in CHAINS] + ["stray"]), filings, covers)
    kept = {r["accession_number"] for r in found.collect()}
    assert kept == {"a2", "a3", "b3", "c1", "c2", "d1", "f1"}
    assert {int(r["value_usd"] or 0) for r in found.collect() if r["accession_number"] != "f1"} == {5000}


def test_valid_rows_of_a_day_are_the_effective_holdings_of_that_day(spark):
    filings, covers = filings_frame(spark, CHAINS)
    holdings = holdings_frame(spark, [c[0] for c in CHAINS])
    timeline = history.holdings_timeline(holdings, filings, covers).collect()
    for day in sorted({c[1] for c in CHAINS if c[1]}) + [dt.date(2021, 1, 1)]:
        known = effective_holdings(holdings, filings.filter(filings["filing_date"] <= day), covers)
        valid = [(r["accession_number"], r["infotable_sk"], r["value_usd"]) for r in timeline
                 if r["valid_from"] <= day and (r["valid_to"] is None or r["valid_to"] > day)]
        assert sorted(valid) == sorted((r["accession_number"], r["infotable_sk"], r["value_usd"]) for r in known.collect())


def test_open_timeline_rows_are_the_effective_holdings(spark, small_dir, effective_rows):
    dated = analytics.holdings_timeline(spark, small_dir).filter("valid_to IS NULL").collect()
    filed = {(r["accession_number"], r["infotable_sk"]) for r in dated}
    every = {(r["accession_number"], r["infotable_sk"]) for r in effective_rows}
    assert filed <= every and len(filed) > 0.9 * len(every)


def spells(rows):
    reports, shares = defaultdict(set), defaultdict(int)
    for r in rows:
        reports[r["cik"]].add(r["periodofreport"])
        if is_equity(r):
            shares[r["cik"], r["cusip"], r["periodofreport"]] += r["sshprnamt"] or 0
    out = []
    for cik, cusip in {k[:2] for k in shares}:
        run = []
        for period in [*sorted(reports[cik]), None]:
            if period and shares.get((cik, cusip, period), 0) > 0:
                run.append(period)
            elif run:
                out.append((cik, cusip, run[0], run[-1], len(run), period))
                run = []
    return sorted(out, key=str)


def test_spells_equal_a_recount(spark, small_dir, effective_rows):
    found = analytics.holding_spells(spark, small_dir)
    assert found.columns == ["cik", "cusip", "first_period", "last_period", "reports", "gone_period"]
    assert sorted(map(tuple, found.collect()), key=str) == spells(effective_rows)


def test_skipped_quarters_do_not_end_a_spell_and_buying_again_starts_one(spark):
    # Manager 1 skips the third quarter; it sells B after the first report and buys it again in the last.
    held = [(Q[0], "A"), (Q[0], "B"), (Q[1], "A"), (Q[3], "A"), (Q[4], "B")]
    eff = spark.createDataFrame([(f"f{p}", i, 1, p, c, "X", 5, "SH", None, 1, None) for i, (p, c) in enumerate(held)], EFFECTIVE)
    found = sorted(map(tuple, history.holding_spells(eff).collect()))
    assert found == [(1, "A", Q[0], Q[3], 3, Q[4]), (1, "B", Q[0], Q[0], 1, Q[1]), (1, "B", Q[4], Q[4], 1, None)]


def close(found, expected):
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        assert found[key] == pytest.approx(values, rel=1e-9), key


def test_growth_equals_a_recount(spark, small_dir, effective_rows):
    value, shares, positions = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in filter(is_equity, effective_rows):
        positions[r["cik"], r["periodofreport"], r["cusip"]] += r["sshprnamt"] or 0
        if (r["value_usd"] or 0) > 0 and (r["sshprnamt"] or 0) > 0:
            value[r["cusip"], r["periodofreport"]] += int(r["value_usd"])
            shares[r["cusip"], r["periodofreport"]] += r["sshprnamt"]
    price = {k: value[k] / shares[k] for k in value}
    expected = {}
    for (cik, period, cusip), n in positions.items():
        if n > 0:
            own = expected.setdefault((cik, period), [0, 0, 0.0, 0.0])
            own[0] += 1
            now, then = price.get((cusip, period)), price.get((cusip, next_quarter(period)))
            if now and then:
                own[1:] = own[1] + 1, own[2] + n * now, own[3] + n * then
    expected = {k: [*v, v[3] / v[2]] for k, v in expected.items() if v[1]}
    close({(r[0], r[1]): list(r[2:]) for r in analytics.portfolio_growth(spark, small_dir).collect()}, expected)


def test_turnover_equals_a_recount(spark, small_dir, effective_rows):
    shares, value, periods = defaultdict(int), defaultdict(int), {(r["cik"], r["periodofreport"]) for r in effective_rows}
    for r in filter(is_equity, effective_rows):
        shares[r["cik"], r["periodofreport"], r["cusip"]] += r["sshprnamt"] or 0
        value[r["cik"], r["periodofreport"], r["cusip"]] += int(r["value_usd"] or 0)
    expected = {}
    for cik, before in periods:
        now = next_quarter(before)
        if (cik, now) not in periods:
            continue
        for cusip in {k[2] for k in shares if k[0] == cik and k[1] in (before, now)}:
            s, p = max(shares.get((cik, now, cusip), 0), 0), max(shares.get((cik, before, cusip), 0), 0)
            v, w = value.get((cik, now, cusip), 0), value.get((cik, before, cusip), 0)
            own = expected.setdefault((cik, now), [0, 0, 0.0, 0.0])
            own[0], own[1] = own[0] + v, own[1] + w
            own[2] += v * (s - p) / s if s > p else 0
            own[3] += w * (p - s) / p if s < p else 0
    found = {(r[0], r[1]): list(r[2:]) for r in analytics.manager_turnover(spark, small_dir).collect()}
    assert found.keys() == expected.keys()
    for key, (v, w, bought, sold) in expected.items():
        assert [int(found[key][0]), int(found[key][1])] == [v, w]
        assert found[key][2:4] == pytest.approx([bought, sold])
        assert found[key][4] == (pytest.approx((bought + sold) / (v + w)) if v + w else None)


def test_unit_check_equals_a_recount(spark, small_dir):
    filings = {r["accession_number"]: r for r in quality.warehouse(spark, small_dir, "submission").collect()}
    rows, filers = [], defaultdict(set)
    for r in queries.values_in_usd(spark, small_dir).join(
            quality.warehouse(spark, small_dir, "infotable").drop("value"), ["accession_number", "infotable_sk"]).collect():
        filing = filings.get(r["accession_number"])
        if filing and filing["periodofreport"] and is_equity(r) and (r["sshprnamt"] or 0) > 0 and (r["value_usd"] or 0) > 0:
            key = r["cusip"], filing["periodofreport"]
            rows.append((r["accession_number"], key, int(r["value_usd"]) / r["sshprnamt"]))
            filers[key].add(r["accession_number"])
    by_security = defaultdict(list)
    for _, key, price in rows:
        by_security[key].append(price)
    median = {k: statistics.median(v) for k, v in by_security.items() if len(filers[k]) >= 3}
    ratios = defaultdict(list)
    for accession, key, price in rows:
        if key in median:
            ratios[accession].append(price / median[key])
    found = {r["accession_number"]: r for r in quality.value_unit_check(spark, small_dir).collect()}
    assert found.keys() == ratios.keys()
    for accession, own in ratios.items():
        ratio, r = statistics.median(own), found[accession]
        assert (r["compared"], r["cik"]) == (len(own), filings[accession]["cik"]) and r["ratio"] == pytest.approx(ratio)
        assert r["suspect"] == ("high" if ratio > 31.6 else "low" if ratio < 1 / 31.6 else None)


def test_managers_are_matched_by_the_first_unambiguous_rule(spark):
    filings = spark.createDataFrame([(f"s{i}", cik) for i, cik in enumerate((10, 10, 20, 30, 40, None))],
                                    "accession_number string, cik long")
    covers = spark.createDataFrame([
        ("s0", "028-01234", "ALPHA  Capital"), ("s1", "28-1234", "Alpha Capital"), ("s2", "028-500", "Beta, Inc."),
        ("s3", "28-500", "Gamma"), ("s4", None, "GAMMA"), ("s5", "028-900", "Delta")],
        "accession_number string, form13ffilenumber string, filingmanager_name string")
    named = spark.createDataFrame([
        (1, 99, "028-01234", "Own id"), (2, None, "0028-001234", "x"), (3, None, "028-500", "beta,  inc."),
        (4, None, None, "Gamma"), (5, None, None, "Beta Inc."), (6, None, "028-900", "delta"), (7, None, None, None),
        (8, None, "028-1", "alpha\tcapital")], "key2 int, cik long, form13ffilenumber string, name string")
    named = named.selectExpr("'n' accession_number", "*")
    found = matching.identify_other_managers({"othermanager": named, "othermanager2": named.limit(1)}, filings, covers)
    rows = sorted((r["table_name"], r["key2"], r["filer_cik"], r["matched_by"]) for r in found.collect() if r["table_name"] == "othermanager")
    assert [r[1:] for r in rows] == [
        (1, 99, "cik"), (2, 10, "file_number"), (3, 20, "name"), (4, None, None), (5, None, None), (6, None, None),
        (7, None, None), (8, 10, "name")]
    assert found.count() == 9
