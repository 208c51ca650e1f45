"""Column expressions used across the operators (all JVM-side built-ins)."""

from filingspark.functions.archives import archive_order, archive_window_end, archive_window_start
from filingspark.functions.parsing import parse_date, parse_integer, strip_text

__all__ = [
    "archive_order",
    "archive_window_end",
    "archive_window_start",
    "parse_date",
    "parse_integer",
    "strip_text",
]
