"""Reading unpacked tab-delimited members with their own headers and line numbers.

The member files are scanned by Spark's text source, so large members split
across tasks. Line numbers are recovered without a single-task pass: each split
counts its lines, a split's offset is the sum of the counts of the earlier
splits of the same file, and a line's number is that offset plus its index in
the split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingspark.functions.parsing import strip_text
from filingspark.session import checkpointed

BOM = "\ufeff"  # byte-order mark some writers put before the header


def numbered_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``(file_name, line_no, value)`` for every line of the given text files (1-based, blanks kept).

    ``file_name`` is the file's last two path segments (its folder and name).
    """
    raw = checkpointed(spark.read.text(paths).select(
        # The scan reports paths URL-encoded, except for plus signs.
        F.substring_index(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))), "/", -2)
        .alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("_mid"),
        F.make_valid_utf8("value").alias("value"),
    ))
    blocks = raw.groupBy("file_name", "block_start").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    earlier = Window.partitionBy("file_name").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = raw.join(offsets.drop("_n"), ["file_name", "block_start"])
    line_no = F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1
    return numbered.select("file_name", line_no.cast("bigint").alias("line_no"), "value")


def unquote(field: Column) -> Column:
    """A field starting with a double quote is quoted; doubled quotes inside stand for one."""
    inner = F.regexp_replace(field, r'^"|"$', "")
    return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_fields(line: Column) -> Column:
    """Fields of a line; tabs inside a field that starts with a double quote belong to it."""
    quoted = F.regexp_extract_all(F.concat(line, F.lit("\t")), F.lit(r'((?:"[^"]*+(?:""[^"]*+)*+")?[^\t]*)\t'), F.lit(1))
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, "\t", -1))


def member_lines(spark: SparkSession, manifest: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The readable members (``.tsv``/``.txt`` of a known table type) and their numbered lines."""
    readable = manifest.filter(
        F.col("member").isNotNull()
        & (F.lower("path").endswith(".tsv") | F.lower("path").endswith(".txt"))
        & (F.col("table_type") != "unknown")
    ).select("archive", "member", "table_type", "stored_path")
    stored = [f"{out_dir.rstrip('/')}/{r['stored_path']}" for r in readable.select("stored_path").collect()]
    folder = out_dir.rstrip("/").rsplit("/", 1)[-1]
    key = F.when(F.col("stored_path").contains("/"), F.col("stored_path")).otherwise(
        F.concat(F.lit(folder + "/"), F.col("stored_path")))
    files = readable.withColumn("file_name", key)
    if not stored:
        empty = "archive string, member string, table_type string, line_no bigint, value string"
        return files, spark.createDataFrame([], empty)
    lines = numbered_lines(spark, stored)
    joined = lines.join(files.select("file_name", "archive", "member", "table_type"), "file_name", "left")
    # Every scanned line must belong to a listed member; losing one silently would lose its rows.
    known = F.coalesce("archive", F.raise_error(F.concat(F.lit("no member is listed for the file "), F.col("file_name"))))
    return files, joined.select(known.alias("archive"), "member", "table_type", "line_no", "value")


def read_member_tables(spark: SparkSession, manifest: DataFrame, out_dir: str) -> DataFrame:
    """Data lines bound to each file's own header: ``(archive, member, table_type, line_no, fields)``.

    ``fields`` maps each header name (as written) to the field at its position;
    blank fields and missing positions are null, extra fields are dropped.
    """
    _, lines = member_lines(spark, manifest, out_dir)
    header_fields = F.transform(split_fields(F.col("value")), lambda f: unquote(F.replace(f, F.lit(BOM), F.lit(""))))
    headers = lines.filter(F.col("line_no") == 1).select("archive", "member", header_fields.alias("_header"))
    data = lines.filter((F.col("line_no") > 1) & strip_text(F.col("value")).isNotNull())
    values = split_fields(F.col("value"))
    bound = data.join(headers, ["archive", "member"]).select(
        "archive", "member", "table_type", "line_no",
        F.map_from_arrays(
            F.col("_header"),
            F.transform(F.col("_header"), lambda _, i: unquote(F.try_element_at(values, i + 1))),
        ).alias("_fields"),
    )
    blank_to_null = F.transform_values("_fields", lambda _, v: F.when(strip_text(v).isNotNull(), v))
    return bound.select("archive", "member", "table_type", "line_no", blank_to_null.alias("fields"))


def check_field_counts(spark: SparkSession, manifest: DataFrame, out_dir: str) -> DataFrame:
    """Per member: header field count, first data line's count, and lines whose count differs.

    Every tab separates fields here, also between quotes, as for loaders that know no quoting.
    """
    files, lines = member_lines(spark, manifest, out_dir)
    count = F.size(F.split("value", "\t", -1))
    header = lines.filter(F.col("line_no") == 1).select("archive", "member", count.alias("expected"))
    data = lines.filter((F.col("line_no") > 1) & strip_text(F.col("value")).isNotNull()).select(
        "archive", "member", "line_no", count.alias("n")
    )
    stats = data.groupBy("archive", "member").agg(
        F.min_by("n", "line_no").alias("first_count"),
        F.count(F.lit(1)).alias("lines"),
    )
    per_member = files.select("archive", "member").join(header, ["archive", "member"], "left").join(
        stats, ["archive", "member"], "left"
    )
    bad = data.join(header, ["archive", "member"]).filter(F.col("n") != F.col("expected")).groupBy(
        "archive", "member"
    ).agg(F.count(F.lit(1)).alias("bad_lines"))
    out = per_member.join(bad, ["archive", "member"], "left")
    lines_n = F.coalesce(F.col("lines"), F.lit(0).cast("bigint"))
    return out.select(
        "archive", "member",
        F.col("expected").cast("int").alias("expected"),
        F.col("first_count").cast("int").alias("first_count"),
        lines_n.alias("lines"),
        F.coalesce(F.col("bad_lines"), F.lit(0).cast("bigint")).alias("bad_lines"),
        F.coalesce((lines_n == 0) | (F.col("first_count") == F.col("expected")), F.lit(False)).alias("ok"),
    )
