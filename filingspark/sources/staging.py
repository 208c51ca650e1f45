"""Staging files: headerless tab-delimited text, one folder per table and archive.

Layout: ``{folder}/{table}/archive={archive}/part-*.txt``, so the table and the
archive are recovered from the path. Each line is one row with fields in registry
order, dates in ISO form and null written as ``\\N``. Text is escaped the way
bulk loaders expect (backslash, tab, newline and carriage return become ``\\\\``,
``\\t``, ``\\n`` and ``\\r``), so every value, a literal ``\\N`` included, reads
back exactly. Both directions are plain Spark string functions.

A second layout has one file per archive and table, ``ARCHIVE__TABLE_normalized.tsv``,
without line numbers: the order of lines stands for them.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingspark.schemas import TABLES, Table, table as lookup_table
from filingspark.session import qualified_path
from filingspark.sources.archives import file_system
from filingspark.sources.members import numbered_lines

NULL_TOKEN = "\\N"


def _spec(table: Table | str) -> Table:
    return lookup_table(table) if isinstance(table, str) else table


def escape_field(c: Column) -> Column:
    text = c.cast("string")
    for raw, esc in (("\\", "\\\\"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(raw), F.lit(esc))
    return F.coalesce(text, F.lit(NULL_TOKEN))


def unescape_field(c: Column) -> Column:
    def plain(piece: Column) -> Column:
        for raw, esc in (("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r")):
            piece = F.replace(piece, F.lit(esc), F.lit(raw))
        return piece

    pieces = F.transform(F.split(c, r"\\\\", -1), plain)
    return F.when(c != NULL_TOKEN, F.array_join(pieces, "\\"))


def write_staging(df: DataFrame, folder: str, table: Table | str) -> None:
    """Write typed rows of ``table`` as staging text, one folder per archive.

    A task sorts its rows by archive before it writes them, so they are first dealt
    anew by archive into parts of moderate size, however large the parts of the input are.
    """
    spec = _spec(table)
    line = F.concat_ws("\t", *[escape_field(F.col(c)) for c in ["line_no", *spec.column_names]])
    (df.select(line.alias("value"), "archive").hint("rebalance", "archive")
       .write.mode("overwrite").partitionBy("archive").text(f"{folder.rstrip('/')}/{spec.name}"))


def read_staging(spark: SparkSession, folder: str, table: Table | str) -> DataFrame:
    """Read staging text back by position into the typed schema, archive from the path."""
    spec = _spec(table)
    lines = spark.read.schema("value string, archive string").text(f"{folder.rstrip('/')}/{spec.name}")
    fields = F.split(F.col("value"), "\t", -1)
    names = ["line_no", *spec.column_names]
    types = ["bigint", *[c.dtype for c in spec.columns]]
    cols = [unescape_field(fields.getItem(i)).cast(t).alias(n) for i, (n, t) in enumerate(zip(names, types))]
    return lines.select(F.col("archive"), *cols)


_NAMED = re.compile(r"(?P<archive>.*)__(?P<table>[A-Za-z0-9]+)_normalized\.tsv")


def write_named_files(df: DataFrame, folder: str, table: Table | str) -> None:
    """Write typed rows as one ``ARCHIVE__TABLE_normalized.tsv`` per archive, lines in ``line_no`` order.

    Each file is streamed by one task and gets its name when it is complete.
    """
    spec = _spec(table)
    target = qualified_path(df.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = file_system(target)
        files.create_dir(root, recursive=True)
        current, part, stream = None, "", None

        def finish() -> None:
            if stream is not None:
                stream.close()
                files.move(part, f"{root}/{current}__{spec.name.upper()}_normalized.tsv")

        for batch in batches:
            for archive, line in zip(batch.column("archive").to_pylist(), batch.column("line").to_pylist()):
                if archive != current or stream is None:
                    finish()
                    current, part = archive, f"{root}/_{uuid.uuid4().hex}.part"
                    stream = files.open_output_stream(part)
                stream.write(f"{line}\n".encode())
        finish()
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.string())], names=["archive"])

    line = F.concat_ws("\t", *[escape_field(F.col(c)) for c in spec.column_names])
    ordered = df.select("archive", "line_no", line.alias("line")).repartition("archive").sortWithinPartitions("archive", "line_no")
    ordered.select("archive", "line").mapInArrow(write, "archive string").count()


def named_files(spark: SparkSession, folder: str) -> list[tuple[str, str, str]]:
    """``(path, archive, table)`` of the files in ``folder`` that are named for an archive and a filing table."""
    found = []
    for row in spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path").collect():
        match = _NAMED.fullmatch(posixpath.basename(row["path"]))
        if match and match["table"].lower() in TABLES:
            found.append((row["path"], match["archive"], match["table"].lower()))
    return sorted(found)


def named_lines(spark: SparkSession, files: list[tuple[str, str, str]]) -> DataFrame:
    """``(archive, table_name, line_no, fields)`` of the lines that are not blank in files from :func:`named_files`."""
    names = spark.createDataFrame([("/".join(path.split("/")[-2:]), archive, table) for path, archive, table in files],
                                  "file_name string, archive string, table_name string")
    lines = numbered_lines(spark, [path for path, _, _ in files]).filter("trim(value) != ''")
    return lines.join(F.broadcast(names), "file_name").select(
        "archive", "table_name", "line_no", F.split("value", "\t", -1).alias("fields"))


def typed_lines(lines: DataFrame, table: Table | str) -> DataFrame:
    """Typed rows of ``lines(archive, line_no, fields)`` of one table, by position; missing or wrong values are null."""
    spec = _spec(table)
    values = [unescape_field(F.get("fields", F.lit(i))).try_cast(c.dtype).alias(c.name) for i, c in enumerate(spec.columns)]
    return lines.select("archive", F.col("line_no").cast("bigint").alias("line_no"), *values)
