"""Plain folders of tab-delimited files, each with a header of its own.

Files of one header are read together by Spark's CSV source, which also keeps tabs,
quotes and line breaks inside quoted values. Which columns a file has is known from
its first line alone. Files in which every line is a record are split over many tasks;
a file with line breaks inside its values, or with blank lines, is read by one.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingspark.functions.parsing import strip_text
from filingspark.operators.normalize import parsed_value
from filingspark.schemas import TABLES
from filingspark.session import qualified_path
from filingspark.sources.archives import classify_members
from filingspark.sources.members import BOM

# One dialect for both directions: quotes are doubled, and only a line feed ends a record.
DIALECT = {"sep": "\t", "quote": '"', "escape": '"', "lineSep": "\n", "encoding": "UTF-8",
           "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


# A line whose quoted fields all end on it, so it is a record of its own. Fields with a quote after
# leading white space are left out, to be on the safe side.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^"\t\x00-\x20][^\t]*+|[^"\t]*+)'
WHOLE_RECORD = rf"\A(?:{_FIELD}\t)*+{_FIELD}\z"


class FolderRows(NamedTuple):
    """Normalized records of a folder, and the files that could not be read."""

    records: DataFrame
    unread: DataFrame


def write_table_files(rows: DataFrame, folder: str) -> None:
    """Write all columns as ``.tsv`` files with a header into a new folder."""
    rows.write.options(**DIALECT, extension="tsv", header="true").csv(folder)


def listed_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, length, table_type)`` of the ``.tsv`` and ``.txt`` files at any depth; no content is read."""
    root = qualified_path(spark, folder).rstrip("/") + "/"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path", "length")
    # Both names of a local path, with and without slashes for an empty host, count.
    plain = F.regexp_replace("path", "^file:/+", "file:/")
    below = F.substring(plain, F.lit(len(root.replace("file:///", "file:/")) + 1), F.length("path"))
    return files.filter(F.lower("path").rlike(r"\.(tsv|txt)$")).withColumn("table_type", classify_members(below))


def header_names(line: str) -> list[str]:
    """Upper-case column names of a header line; a name that repeats is numbered."""
    names: list[str] = []
    for field in line.removeprefix(BOM).rstrip("\r").split("\t"):
        name = field.strip().strip('"').strip().upper()
        names.append(name if name not in names else f"{name}_{len(names) + 1}")
    return names


def _fields(names: list[str], table_type: str) -> Column:
    """The record's values by column name, converted where the table's columns are known."""
    known = {c.raw.upper(): c for c in TABLES[table_type].columns} if table_type in TABLES else {}
    pairs = []
    for i, name in enumerate(names):
        text = strip_text(F.col(f"c{i}"))
        value = parsed_value(text, known[name]).cast("string") if name in known else text
        pairs += [F.lit(name), value]
    return F.create_map(*pairs)


def normalize_folder(spark: SparkSession, folder: str, table: str | None = None) -> FolderRows:
    """Records ``(table_type, fields)`` of a folder's ``.tsv`` and ``.txt`` files, of all tables or of ``table``.

    ``fields`` maps upper-case header names to values. Columns of the seven filing
    tables are converted as in the warehouse and written as text; other columns,
    and all columns of other files, are only trimmed. Blank values are null. Files
    without a readable first line are listed in ``unread`` and the others go on.
    """
    files = listed_files(spark, folder)
    if table:
        files = files.filter(F.lower("table_type") == table.lower())
    # One row per file.
    listed = {row["path"]: row for row in files.collect()}
    lenient = spark.read.option("ignoreCorruptFiles", "true").option("ignoreMissingFiles", "true")
    records = spark.createDataFrame([], "table_type string, fields map<string,string>")
    found: dict[str, str] = {}
    joined: set[str] = set()
    if listed:
        lines = lenient.option("lineSep", "\n").text(list(listed)).select(
            F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("path"),
            F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("place"), "value")
        first = lines.filter("start = 0").groupBy("path").agg(F.min_by("value", "place").alias("header"))
        same = {path.replace("file:///", "file:/"): path for path in listed}
        found = {same[row["path"].replace("file:///", "file:/")]: row["header"] for row in first.collect()}
        # By lines, the CSV source would also drop a record of nothing but blanks.
        other = F.col("value").rlike(r"\A[\x00-\x20]*+\z") | (F.col("value").contains('"') & ~F.col("value").rlike(WHOLE_RECORD))
        joined = {same[row["path"].replace("file:///", "file:/")] for row in lines.filter(other).select("path").distinct().collect()}
    groups: dict[tuple[str, str, bool], list[str]] = {}
    for path, header in found.items():
        groups.setdefault((listed[path]["table_type"], header, path in joined), []).append(path)
    for (table_type, header, multi_line), paths in sorted(groups.items()):
        names = header_names(header)
        schema = ", ".join(f"c{i} string" for i in range(len(names)))
        rows = lenient.options(**DIALECT, header="true", multiLine=multi_line).schema(schema).csv(paths)
        records = records.unionByName(rows.select(F.lit(table_type).alias("table_type"), _fields(names, table_type).alias("fields")))
    unread = [(path,) for path, row in listed.items() if path not in found and row["length"]]
    return FolderRows(records, spark.createDataFrame(unread, "path string"))
