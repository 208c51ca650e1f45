"""Text, date and integer parsing for raw tab-delimited fields.

All three are plain Spark expressions, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a field: the Unicode White_Space set
# (tab, line feed, vertical tab, form feed, carriage return, space, next line,
# no-break space, ogham space mark, en quad through hair space, line separator,
# paragraph separator, narrow no-break space, medium mathematical space,
# ideographic space) plus the four information separators U+001C to U+001F,
# which Python's str.strip also removes.
STRIP_CHARS = (
    "\t\n\u000b\u000c\r\u001c\u001d\u001e\u001f\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# English month abbreviations and their numbers, as accepted by DD-MON-YYYY dates.
MONTHS = {
    "JAN": 1, "FEB": 2, "MAR": 3, "APR": 4, "MAY": 5, "JUN": 6,
    "JUL": 7, "AUG": 8, "SEP": 9, "OCT": 10, "NOV": 11, "DEC": 12,
}

# Two-digit years up to this value are 20xx, later ones 19xx.
CENTURY_PIVOT = 68

_DMY = r"^[0-9]{1,2}-[A-Za-z]{3}-([0-9]{2}|[0-9]{4})$"
_YMD = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
_INTEGER = r"^[+-]?[0-9]+(_[0-9]+)*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_number(name: Column) -> Column:
    """Month number of a three-letter English month name, any case; null otherwise."""
    lookup = F.create_map(*[x for k, v in MONTHS.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(lookup, F.upper(name))


def strip_text(c: Column | str) -> Column:
    """Strip surrounding white space of any kind; an empty result becomes null."""
    stripped = F.trim(_col(c), F.lit(STRIP_CHARS))
    return F.when(stripped != "", stripped)


def two_digit_year(yy: Column) -> Column:
    """Expand a two-digit year: 00-68 is 20xx, 69-99 is 19xx."""
    y = yy.cast("int")
    return F.when(y <= CENTURY_PIVOT, y + 2000).otherwise(y + 1900)


def iso_date(year: Column, month: Column, day: Column) -> Column:
    """Date from numeric parts; null when any part is missing or the parts name no real day."""
    text = F.concat(
        F.lpad(year.cast("string"), 4, "0"), F.lit("-"), month.cast("string"), F.lit("-"), day.cast("string")
    )
    in_range = (year >= 1) & month.between(1, 12) & day.between(1, 31)
    return F.when(in_range, text.try_cast("date"))


def parse_date(c: Column | str) -> Column:
    """Parse D-MON-YYYY, D-MON-YY or YYYY-M-D text (already stripped) to a date.

    Day and month may have one or two digits and month names any case. Any other
    form, or an impossible day such as 31-FEB-2019, becomes null.
    """
    s = _col(c)
    parts = F.split(s, "-", 3)
    p0, p1, p2 = parts.getItem(0), parts.getItem(1), parts.getItem(2)
    dmy_year = F.when(F.length(p2) == 4, p2.cast("int")).otherwise(two_digit_year(p2))
    dmy = iso_date(dmy_year, month_number(p1), p0.cast("int"))
    ymd = iso_date(p0.cast("int"), p1.cast("int"), p2.cast("int"))
    return F.when(s.rlike(_DMY), dmy).when(s.rlike(_YMD), ymd)


def parse_integer(c: Column | str, dtype: str = "bigint") -> Column:
    """Parse a whole number (already stripped): optional sign, digits, '_' between digits.

    Leading zeros are dropped. Anything else ('1.0', '1,000', '1e3') or a value
    outside ``dtype``'s range becomes null.
    """
    s = _col(c)
    return F.when(s.rlike(_INTEGER), F.replace(s, F.lit("_"), F.lit("")).try_cast(dtype))
