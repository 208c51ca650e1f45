"""A stored table of portfolios that changes in one step.

Rows are only ever added, in a new layer per change: ``{path}/rows/layer={n}``. An
index names the layer that holds each portfolio, ``{path}/index/{n}``, and readers
follow the newest index that was written to its end, which Spark marks with a
``_SUCCESS`` file. Until that mark appears readers see the table as it was, so a
change that is stopped anywhere leaves no trace, and portfolios that it does not
name are not rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingspark.sources.tables import matching_paths

PORTFOLIO = ["cik", "periodofreport"]


def _folders(spark: SparkSession, pattern: str) -> list[int]:
    """Numbers that end the names of the folders that match a pattern."""
    names = [path.removesuffix("/_SUCCESS").rsplit("/", 1)[-1] for path in matching_paths(spark, pattern)]
    return [int(name.rsplit("=", 1)[-1]) for name in names]


def current_version(spark: SparkSession, path: str) -> int | None:
    """The newest complete version, or null for a table that was never written."""
    return max(_folders(spark, f"{path}/index/*/_SUCCESS"), default=None)


def read_portfolios(spark: SparkSession, path: str) -> DataFrame:
    """All rows of the newest complete version."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no complete version of a portfolio table in {path}")
    index = spark.read.parquet(f"{path}/index/{version}")
    return spark.read.parquet(f"{path}/rows").join(index, [*PORTFOLIO, "layer"], "left_semi").drop("layer")


def replace_portfolios(spark: SparkSession, path: str, portfolios: DataFrame, rows: DataFrame) -> int:
    """Make ``rows`` the whole content of ``portfolios(cik, periodofreport)``; returns the new version.

    A portfolio without rows leaves the table. Every attempt takes a new number, so
    what a stopped one left behind is never read.
    """
    version = current_version(spark, path)
    layer = 1 + max([*_folders(spark, f"{path}/index/*"), *_folders(spark, f"{path}/rows/layer=*")], default=0)
    rows.write.parquet(f"{path}/rows/layer={layer}")
    written = spark.read.schema(rows.schema).parquet(f"{path}/rows/layer={layer}")
    index = written.select(*PORTFOLIO).distinct().withColumn("layer", F.lit(layer))
    if version is not None:
        kept = spark.read.parquet(f"{path}/index/{version}").join(portfolios.select(*PORTFOLIO), PORTFOLIO, "left_anti")
        index = index.unionByName(kept)
    index.write.parquet(f"{path}/index/{layer}")
    return layer
