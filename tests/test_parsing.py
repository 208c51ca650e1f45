"""Field parsing against plain-Python statements of the same rules."""

import datetime as dt
import re

from hypothesis import Phase, given, settings, strategies as st
from pyspark.sql import functions as F

from filingspark.functions.archives import archive_window_end, archive_window_start
from filingspark.functions.parsing import STRIP_CHARS, parse_date, parse_integer, strip_text

MONTHS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]


def py_strip(s):
    if s is None:
        return None
    t = s.strip(STRIP_CHARS)
    return t or None


def py_date(s):
    if s is None:
        return None
    m = re.fullmatch(r"([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2}|[0-9]{4})", s)
    try:
        if m:
            mon = m.group(2).upper()
            if mon not in MONTHS:
                return None
            y = int(m.group(3))
            if len(m.group(3)) == 2:
                y += 2000 if y <= 68 else 1900
            return dt.date(y, MONTHS.index(mon) + 1, int(m.group(1)))
        m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", s)
        if m:
            return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None
    return None


def py_int(s, bits=64):
    if s is None or not re.fullmatch(r"[+-]?[0-9]+(_[0-9]+)*", s):
        return None
    v = int(s.replace("_", ""))
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def run(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("s"))).collect()]


spaces = st.sampled_from(list(STRIP_CHARS) + [" ", "\t"])
texts = st.lists(st.one_of(st.none(), st.text(alphabet=st.sampled_from("ab c\t 　é1-_"), max_size=8)), min_size=1, max_size=60)


@settings(max_examples=4, deadline=None, phases=(Phase.explicit, Phase.generate))
@given(texts)
def test_strip_matches_python(spark, values):
    assert run(spark, values, strip_text) == [py_strip(v) for v in values]


day = st.integers(0, 35).map(str)
date_texts = st.lists(st.one_of(
    st.builds(lambda d, m, y: f"{d}-{m}-{y}", day, st.sampled_from(MONTHS + ["Jan", "may", "XYZ"]),
              st.one_of(st.integers(0, 99).map(lambda y: f"{y:02d}"), st.integers(1, 2999).map(lambda y: f"{y:04d}"))),
    st.builds(lambda y, m, d: f"{y:04d}-{m}-{d}", st.integers(1, 2999), st.integers(0, 13), st.integers(0, 32)),
    st.sampled_from(["05/31/2013", "31-FEB-2019", "2013-5-31", "5-may-13", "31-DEC-99", "1-jan-00", "", "31-MAY-2013x"]),
), min_size=1, max_size=80)


@settings(max_examples=4, deadline=None, phases=(Phase.explicit, Phase.generate))
@given(date_texts)
def test_dates_match_python(spark, values):
    assert run(spark, values, parse_date) == [py_date(v) for v in values]


int_texts = st.lists(st.one_of(
    st.integers(-(2 ** 70), 2 ** 70).map(str),
    st.sampled_from(["0012", "+7", "-0", "1_000", "1__0", "_1", "1.0", "1,000", "12.0", "1e3", " 1", "", "9223372036854775807",
                     "9223372036854775808", "-9223372036854775808"]),
), min_size=1, max_size=80)


@settings(max_examples=4, deadline=None, phases=(Phase.explicit, Phase.generate))
@given(int_texts)
def test_integers_match_python(spark, values):
    assert run(spark, values, lambda c: parse_integer(c, "bigint")) == [py_int(v) for v in values]
    assert run(spark, values, lambda c: parse_integer(c, "int")) == [py_int(v, 32) for v in values]


def test_archive_windows(spark):
    names = ["2019q3_form13f.zip", "2013Q1_form13f.zip", "01mar2024-31may2024_form13f.zip", "readme.zip", None]
    got = run(spark, names, lambda c: F.struct(archive_window_start(c), archive_window_end(c)))
    assert [tuple(g) for g in got] == [
        (dt.date(2019, 7, 1), dt.date(2019, 9, 30)),
        (dt.date(2013, 1, 1), dt.date(2013, 3, 31)),
        (dt.date(2024, 3, 1), dt.date(2024, 5, 31)),
        (None, None),
        (None, None),
    ]
