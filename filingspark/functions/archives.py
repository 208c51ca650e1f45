"""Archive-name arithmetic.

Archives are named either by calendar quarter (``2019q3_form13f.zip``) or by a
window of filing dates (``01mar2024-31may2024_form13f.zip``). The window start
orders archives; names do not sort by date. The reported period is never derived
from an archive name: an archive groups filings by when they were filed.

The tests are plain substring checks rather than regular expressions, because
they run on every row of every key de-duplication.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from filingspark.functions.parsing import iso_date, month_number


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _digits(a: Column, start: int, length: int) -> Column:
    """Characters ``start .. start + length - 1`` (1-based) are all ASCII digits."""
    part = F.substring(a, start, length)
    return (F.length(part) == length) & (F.translate(part, "0123456789", "") == "")


def _quarter_style(a: Column) -> Column:
    # YYYYqN_ : four digits, 'q' or 'Q', a quarter 1-4, an underscore.
    return (
        _digits(a, 1, 4) & F.substring(a, 5, 1).isin("q", "Q")
        & F.substring(a, 6, 1).isin("1", "2", "3", "4") & (F.substring(a, 7, 1) == "_")
    )


def _window_style(a: Column) -> Column:
    # DDmonYYYY-DDmonYYYY_ : day, month name, year, a dash, the same again, an underscore.
    return (
        _digits(a, 1, 2) & month_number(F.substring(a, 3, 3)).isNotNull() & _digits(a, 6, 4)
        & (F.substring(a, 10, 1) == "-") & _digits(a, 11, 2) & month_number(F.substring(a, 13, 3)).isNotNull()
        & _digits(a, 16, 4) & (F.substring(a, 20, 1) == "_")
    )


def _window_date(a: Column, offset: int) -> Column:
    """The DDmonYYYY date starting at character ``offset``."""
    return iso_date(
        F.substring(a, offset + 5, 4).cast("int"),
        month_number(F.substring(a, offset + 2, 3)),
        F.substring(a, offset, 2).cast("int"),
    )


def archive_window_start(c: Column | str) -> Column:
    """First day of the archive's filing window; null for names of neither style."""
    a = _col(c)
    year = F.substring(a, 1, 4).cast("int")
    quarter = F.substring(a, 6, 1).cast("int")
    return (
        F.when(_quarter_style(a), iso_date(year, quarter * 3 - 2, F.lit(1)))
        .when(_window_style(a), _window_date(a, 1))
    )


def archive_window_end(c: Column | str) -> Column:
    """Last day of the archive's filing window (inclusive); null for other names."""
    a = _col(c)
    year = F.substring(a, 1, 4).cast("int")
    quarter = F.substring(a, 6, 1).cast("int")
    quarter_end = F.last_day(iso_date(year, quarter * 3, F.lit(1)))
    return F.when(_quarter_style(a), quarter_end).when(_window_style(a), _window_date(a, 11))


def archive_order(c: Column | str) -> list[Column]:
    """Sort keys that put archives in window order; unrecognised names last, by name."""
    a = _col(c)
    return [archive_window_start(a).asc_nulls_last(), a.asc_nulls_last()]
