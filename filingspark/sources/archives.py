"""Unpacking landed archives into member files on shared storage.

Archives cannot be split, so each archive is one unit of work: the archive table
is hash-partitioned by name without suffix and a ``mapInArrow`` pass opens each archive with
``zipfile`` or ``tarfile``, applies the member filters *before* decompressing,
and streams every kept member to ``{out_dir}/{stem}__{basename}``, on the file
system that the folder's URI names. Only basenames are used, so a member can never
escape the output folder. A member whose output name another may take is written to
``_collisions/``, and the manifest reports the collision. Names depend on the
archives alone, so a task that runs again replaces its own files. A corrupt archive yields
one error row and the other archives continue.
"""

from __future__ import annotations

import io
import posixpath
import re
import tarfile
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingspark.session import checkpointed, qualified_path

# Archive suffixes that are opened (case-sensitive), longest first.
SUFFIXES = (".tar.gz", ".tgz", ".tar", ".zip")

# Ordered substring rules routing a member (lower-cased full path) to a table.
TABLE_RULES = (
    ("othermanager2", "othermanager2"),
    ("othermanager", "othermanager"),
    ("submission", "submission"),
    ("cover", "coverpage"),
    ("summary", "summarypage"),
    ("signature", "signature"),
    ("info", "infotable"),
)

RAW_SCHEMA = pa.schema([
    ("archive", pa.string()), ("member", pa.string()), ("size", pa.int64()),
    ("path", pa.string()), ("stored_path", pa.string()), ("error", pa.string()),
])
MANIFEST_COLUMNS = ["archive", "member", "size", "table_type", "path", "collides", "error"]


def archive_stem(name: str) -> tuple[str, str] | None:
    """``(stem, suffix)`` for an archive name with an opened suffix, else None."""
    for suffix in SUFFIXES:
        if name.endswith(suffix):
            return name[: -len(suffix)], suffix
    return None


def normalize_extensions(extensions: list[str] | None) -> list[str] | None:
    if not extensions:
        return None
    return [(e if e.startswith(".") else "." + e).lower() for e in extensions if e]


def member_kept(member: str, extensions: list[str] | None, exclude: list[str] | None) -> bool:
    """Keep a member whose lower-cased path ends with an allowed extension and has no excluded part."""
    lower = member.lower()
    if extensions and not any(lower.endswith(e) for e in extensions):
        return False
    return not any(p and p.lower() in lower for p in (exclude or []))


def file_system(folder: str) -> tuple[FileSystem, str]:
    """File system and path of a folder given as a local path or a URI (``hdfs://``, ``s3a://``, ...)."""
    if folder.startswith("file:"):
        return LocalFileSystem(), "/" + folder[len("file:"):].lstrip("/")
    if "://" not in folder:
        return LocalFileSystem(), folder
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def _open_members(content: bytes, suffix: str):
    """Yield ``(name, open_binary)`` for the file members of one archive."""
    if suffix == ".zip":
        zf = zipfile.ZipFile(io.BytesIO(content))
        for info in zf.infolist():
            if not info.is_dir():
                yield info.filename, (lambda i=info: zf.open(i))
    else:
        tf = tarfile.open(fileobj=io.BytesIO(content), mode="r:*")
        for m in tf.getmembers():
            if m.isfile():
                yield m.name, (lambda m=m: tf.extractfile(m))


def _store(files: FileSystem, out_root: str, relative: str, opener) -> int:
    """Stream one member to ``out_root/relative`` via a temporary name; returns bytes written."""
    target = f"{out_root}/{relative}"
    files.create_dir(posixpath.dirname(target), recursive=True)
    tmp = f"{target}.{uuid.uuid4().hex}.part"
    size = 0
    with opener() as src, files.open_output_stream(tmp) as dst:
        while True:
            chunk = src.read(1 << 20)
            if not chunk:
                break
            dst.write(chunk)
            size += len(chunk)
    files.move(tmp, target)
    return size


def _unpack_batches(out_dir: str, extensions, exclude, layout: str = "flat"):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, out_root = file_system(out_dir)
        for batch in batches:
            rows = {f.name: [] for f in RAW_SCHEMA}
            for archive, content, delivery in zip(*[batch.column(c).to_pylist() for c in ("archive", "content", "delivery")]):
                named = archive_stem(archive or "")
                if named is None:
                    continue
                stem, suffix = named
                found, taken = [], set()
                try:
                    for n, (member, opener) in enumerate(_open_members(content or b"", suffix)):
                        if not member_kept(member, extensions, exclude):
                            continue
                        base = member.rsplit("/", 1)[-1]
                        path = f"{stem}__{base}" if layout == "flat" else f"{stem}/{base}"
                        # With underscores there, another stem and basename may give the same name.
                        shared = layout == "flat" and ("__" in base or base.startswith("_"))
                        stored = path
                        if path in taken or delivery > 1 or shared:
                            stored = f"_collisions/{delivery}-{n}-{len(stem)}-{stem}__{base}"
                        taken.add(path)
                        size = _store(files, out_root, stored, opener)
                        found.append((archive, member, size, path, stored, None))
                except Exception as exc:  # corrupt archive: one error row, the rest continue
                    found = [(archive, None, None, None, None, f"{type(exc).__name__}: {exc}")]
                for row in found:
                    for f, v in zip(RAW_SCHEMA.names, row):
                        rows[f].append(v)
            yield pa.RecordBatch.from_pydict(rows, schema=RAW_SCHEMA)

    return run


def classify_members(member: Column) -> Column:
    """Table type of a member by the first substring rule hit on its lower-cased path."""
    lower = F.lower(member)
    expr = None
    for needle, table in TABLE_RULES:
        cond = lower.contains(needle)
        expr = F.when(cond, F.lit(table)) if expr is None else expr.when(cond, F.lit(table))
    return F.when(member.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit("unknown")))


LAYOUTS = ("flat", "subdir")


def expand_archives(archives: DataFrame, out_dir: str, extensions: list[str] | None = None,
                    exclude: list[str] | None = None, layout: str = "flat") -> DataFrame:
    """Unpack every archive into ``out_dir``; returns the raw member list with ``stored_path``.

    ``layout`` names outputs ``{stem}__{basename}`` (flat) or ``{stem}/{basename}``
    (one sub-directory per archive). Materialized with a checkpoint, since
    writing the members is a side effect that must run exactly once per call.
    """
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {LAYOUTS}")
    exts = normalize_extensions(extensions)
    excl = [p for p in (exclude or []) if p]
    # Archives of one stem share output names; all but the first are stored apart.
    stem = F.regexp_replace("archive", r"\.(tar\.gz|tgz|tar|zip)$", "")
    same_stem = Window.partitionBy(stem).orderBy("archive", F.xxhash64("content"))
    work = archives.select("archive", "content", F.row_number().over(same_stem).alias("delivery"))
    listed = work.mapInArrow(
        _unpack_batches(qualified_path(archives.sparkSession, out_dir), exts, excl, layout),
        "archive string, member string, size bigint, path string, stored_path string, error string",
    )
    return checkpointed(listed)


def filter_members(members: DataFrame, extensions: list[str] | None = None,
                   exclude: list[str] | None = None) -> DataFrame:
    """Keep members whose lower-cased path ends with an allowed extension and has no excluded part.

    The same rule the unpack pass applies before decompressing, for member lists
    that are already materialized. Error rows (no member) are kept.
    """
    exts = normalize_extensions(extensions)
    excl = [p.lower() for p in (exclude or []) if p]
    lower = F.lower(F.col("member"))
    keep = F.lit(True)
    if exts:
        ends = F.lit(False)
        for e in exts:
            ends = ends | lower.endswith(e)
        keep = keep & ends
    for p in excl:
        keep = keep & ~lower.contains(p)
    return members.filter(F.col("member").isNull() | keep)


def member_manifest(listed: DataFrame) -> DataFrame:
    """Add ``table_type`` and ``collides`` (another kept member has the same output path)."""
    w = Window.partitionBy("path")
    collides = F.when(F.col("path").isNull(), F.lit(None).cast("boolean")).otherwise(F.count(F.lit(1)).over(w) > 1)
    return listed.withColumn("table_type", classify_members(F.col("member"))).withColumn("collides", collides)


def unpack_archives(archives: DataFrame, out_dir: str, extensions: list[str] | None = None,
                    exclude: list[str] | None = None, layout: str = "flat") -> DataFrame:
    """Member manifest of the landed archives (members written under ``out_dir``)."""
    return member_manifest(expand_archives(archives, out_dir, extensions, exclude, layout))
