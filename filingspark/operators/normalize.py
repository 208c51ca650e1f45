"""Raw all-string rows to typed warehouse columns (one generated ``select``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingspark.functions.parsing import parse_date, parse_integer, strip_text
from filingspark.schemas import Column as Spec
from filingspark.schemas import Table, table as lookup_table


def _raw_field(df: DataFrame, name: str) -> Column:
    by_lower = {c.lower(): c for c in df.columns}
    if name.lower() in by_lower:
        return F.col(f"`{by_lower[name.lower()]}`").cast("string")
    return F.lit(None).cast("string")


def parsed_value(text: Column, spec: Spec) -> Column:
    """The warehouse value of one already stripped field under its column spec."""
    if spec.dtype == "date":
        return parse_date(text)
    if spec.dtype in ("int", "bigint"):
        return parse_integer(text, spec.dtype)
    return F.upper(text) if spec.upper else text


def typed_value(raw: Column, spec: Spec) -> Column:
    """The warehouse value of one raw field under its column spec."""
    return parsed_value(strip_text(raw), spec)


def normalize_table(raw: DataFrame, table: Table | str) -> DataFrame:
    """Type a raw filing table: strip fields, parse dates and integers, rename to warehouse names.

    Output columns are ``archive``, ``line_no`` and the table's warehouse columns in
    registry order. Every input row gives one output row; nothing is dropped.
    Source headers are matched without regard to case, so member files with the
    publisher's upper-case headers and the lower-case raw tables both work.

    Fields are stripped in one projection and parsed in the next, so each field
    is trimmed once however often its parse refers to it.
    """
    spec = lookup_table(table) if isinstance(table, str) else table
    lineage = [
        _raw_field(raw, "archive").alias("archive"),
        (F.col("line_no").cast("long") if "line_no" in raw.columns else F.lit(None).cast("long")).alias("line_no"),
    ]
    stripped = raw.select(
        *lineage, *[strip_text(_raw_field(raw, c.raw)).alias(f"_stripped_{i}") for i, c in enumerate(spec.columns)]
    )
    values = [parsed_value(F.col(f"_stripped_{i}"), c).alias(c.name) for i, c in enumerate(spec.columns)]
    return stripped.select("archive", "line_no", *values)
