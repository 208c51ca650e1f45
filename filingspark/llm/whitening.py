"""Whitening of embeddings by the eigenvectors of their covariance.

Entries become whole numbers, so that all sums over the corpus are exact and do not
depend on how Spark deals out the rows. Every task multiplies its own centred
vectors; only sums of the size of the covariance leave it. The eigenvectors of the
covariance are found in single precision first and then corrected by
matrix-multiplication steps in extended precision, each of which about squares the
error (Ogita and Aishima's iteration). Eigenvalues too close for such a step are
separated by a small eigenproblem of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingspark.llm.tables import stored

COMPONENTS = 4
# Steps per whole unit of an embedding's entry.
SCALE = 256
BLOCK_ROWS = 4096
# Eigenvalues below this part of the trace are rounding, not variance.
MIN_SHARE = 1e-13
MAX_STEPS = 30


class Whitening(NamedTuple):
    """A fitted whitening: fit size, sums per dimension, and the components by falling eigenvalue."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray

    def transform(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates of integer vectors, shape ``(rows, components)``."""
        whole, rest = self.sums // self.n, self.sums % self.n
        centred = (x - whole.astype(np.int64)).astype(np.float64) - (rest / self.n).astype(np.float64)
        return centred @ self.vectors / np.sqrt(self.values)


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and eigenvectors of a symmetric matrix in extended precision."""
    a = matrix.astype(np.longdouble)
    size = np.sqrt((a**2).sum())
    if not size:
        return np.zeros(len(a)), np.eye(len(a))
    a = a / size
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    one, smallest = np.eye(len(a), dtype=np.longdouble), np.inf
    for _ in range(MAX_STEPS):
        loss = one - x.T @ x
        product = x.T @ (a @ x)
        # Rounding differs between the halves, and a small gap would magnify the difference.
        product = (product + product.T) / 2
        values = np.diag(product) / (1 - np.diag(loss))
        rest = product - np.diag(values)
        doubt = 2 * (np.sqrt((rest**2).sum()) + np.sqrt((loss**2).sum()))
        gap = values[None, :] - values[:, None]
        near = np.abs(gap) <= doubt
        step = np.where(near, loss / 2, (product + values * loss) / np.where(near, 1, gap))
        x = x + x @ step
        order = np.argsort(-values)
        x, values = x[:, order], values[order]
        # Neighbours closer than the doubt are one cluster, solved around its own mean.
        edges = np.flatnonzero(-np.diff(values) > doubt) + 1
        for first, last in zip([0, *edges], [*edges, len(values)]):
            if last - first > 1:
                own = x[:, first:last]
                block = own.T @ (a @ own) - values[first:last].mean() * np.eye(last - first)
                scale = np.abs(block).max()
                if scale:
                    x[:, first:last] = own @ np.linalg.eigh((block / scale).astype(np.float64))[1][:, ::-1]
        change = np.abs(step).max()
        if change >= smallest and change < 1e-12:
            break
        smallest = min(smallest, change)
    x = x / np.sqrt((x**2).sum(axis=0))
    values = (x * (a @ x)).sum(axis=0)
    order = np.argsort(-values)
    return (values * size)[order], x[:, order]


def integer_vectors(rows: DataFrame, id_column: str, vector_column: str, scale: int = SCALE) -> DataFrame:
    """``(id, x)`` of the rows whose vector is complete and finite, its entries in steps of ``1 / scale``."""
    entries = F.transform(vector_column, lambda c: c.cast("double"))
    finite = F.forall("entries", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return (rows.select(F.col(id_column).alias("id"), entries.alias("entries"))
            .filter(F.col("entries").isNotNull() & (F.size("entries") > 0) & finite)
            .select("id", F.transform("entries", lambda c: F.floor(c * scale).cast("long")).alias("x")))


def matrix_of(column: pa.Array, dimensions: int | None = None) -> np.ndarray:
    """Rows of a list column as a matrix; shorter rows end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    width = dimensions or int(sizes.max(initial=0))
    flat = column.flatten().to_numpy()
    if (sizes == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(sizes), width), flat.dtype)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def exact_products(y: np.ndarray) -> np.ndarray:
    """``y.T @ y`` of whole numbers, exact, as Python integers."""
    largest = int(np.abs(y).max(initial=0))
    rows = (1 << 53) // max(largest * largest, 1)
    if not rows:
        return y.astype(object).T @ y.astype(object)
    total = np.zeros((y.shape[1], y.shape[1]), object)
    for first in range(0, len(y), rows):
        part = y[first:first + rows].astype(np.float64)
        total += (part.T @ part).astype(np.int64).astype(object)
    return total


def _totals(vectors: DataFrame, partial: Callable[[np.ndarray], np.ndarray], kind: str) -> dict[int, int | float]:
    """Sums over all rows of ``vectors(x)`` of the array that ``partial`` makes of a matrix, by place in it."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: np.ndarray | None = None
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_ROWS):
                own = partial(matrix_of(batch.column("x").slice(first, BLOCK_ROWS)))
                total = own if total is None else total + own
        if total is not None:
            flat = total.reshape(-1).tolist()
            values = pa.array([Decimal(v) for v in flat], pa.decimal128(38, 0)) if kind != "double" else pa.array(flat)
            yield pa.RecordBatch.from_arrays([pa.array(range(len(flat))), values], names=["place", "value"])

    sums = vectors.select("x").mapInArrow(add, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return {row["place"]: float(row["value"]) if kind == "double" else int(row["value"]) for row in sums.collect()}


def fit_whitening(distinct: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Whitening of ``distinct(x)``, each vector once; null if no direction has variance."""
    shape = distinct.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("x")).alias("width")).first()
    n, width = shape["n"], shape["width"]
    if not n:
        return None

    def padded(x: np.ndarray) -> np.ndarray:
        return np.pad(x, ((0, 0), (0, width - x.shape[1])))

    found = _totals(distinct, lambda x: padded(x).astype(object).sum(axis=0), "decimal(38,0)")
    sums = np.array([found[i] for i in range(width)], object)
    centre = (sums // n).astype(np.int64)

    def products(x: np.ndarray) -> np.ndarray:
        y = padded(x) - centre
        # A last row holds the sums that the whole-numbered centre leaves.
        return np.vstack([exact_products(y), y.astype(object).sum(axis=0)])

    found = _totals(distinct, products, "decimal(38,0)")
    table = np.array([found[i] for i in range((width + 1) * width)], object).reshape(width + 1, width)
    covariance = n * table[:-1] - np.outer(table[-1], table[-1])
    covariance = np.array([[np.longdouble(v) for v in row] for row in covariance]) / np.longdouble(n) / np.longdouble(n)
    values, vectors = refined_eigenvectors(covariance)
    trace = np.trace(covariance)
    kept = np.flatnonzero(values > MIN_SHARE * trace)[:components]
    if not len(kept):
        return None
    return Whitening(n, sums, values[kept].astype(np.float64), vectors[:, kept].astype(np.float64),
                     (values[kept] / trace).astype(np.float64))


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """Largest entry of the difference between the whitened fit vectors' covariance and the identity."""
    width, kept = len(model.sums), len(model.values)

    def products(x: np.ndarray) -> np.ndarray:
        white = model.transform(np.pad(x, ((0, 0), (0, width - x.shape[1]))))
        return white.T @ white

    found = _totals(distinct, products, "double")
    covariance = np.array([found[i] for i in range(kept * kept)]).reshape(kept, kept) / model.n
    return float(np.abs(covariance - np.eye(kept)).max())


def whitened_embeddings(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                        components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """``(id_column, component, n, deviation, whitened, explained, identity_error)`` per row and component.

    The whitening is fitted to the distinct vectors. ``n`` counts these,
    ``deviation`` is the exact squared distance of ``n`` times the vector from
    their sum, null if it does not fit a long, and ``explained`` the component's
    part of all variance. Rows whose vector is null, empty or holds null or
    non-finite entries are left out. Vectors shorter than the longest count as
    ending in zeros. Components without variance are left out, so a table with a
    single distinct vector gives no rows.
    """
    vectors = integer_vectors(rows, id_column, vector_column, scale)
    id_type = vectors.schema["id"].dataType.simpleString()
    distinct = stored(vectors.select("x").distinct(), "distinct-vectors")
    model = fit_whitening(distinct, components)
    schema = (f"id {id_type}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_column)
    error = identity_error(distinct, model)
    kept = len(model.values)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = model.sums.astype(np.int64)
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(first, BLOCK_ROWS)
                x = matrix_of(part.column("x"), len(sums))
                # Whole numbers wrap around, so a sum that fits a long is exact.
                deviation = ((model.n * x - sums)**2).sum(axis=1)
                size = ((float(model.n) * x - sums.astype(np.float64))**2).sum(axis=1)
                count = len(x)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(np.repeat(np.arange(count), kept))),
                     pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), count)),
                     pa.array(np.full(count * kept, model.n)),
                     pa.array(np.repeat(deviation, kept), mask=np.repeat(size >= 2.0**63, kept)),
                     pa.array(model.transform(x).reshape(-1)), pa.array(np.tile(model.explained, count)),
                     pa.array(np.full(count * kept, error))],
                    names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(place, schema).withColumnRenamed("id", id_column)
