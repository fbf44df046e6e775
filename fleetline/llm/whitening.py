"""Whitening of vectors through shifted CholeskyQR.

The centred rows are orthogonalised in passes.  In each, Spark adds up the Gram
matrix of the rows as they stand, its Cholesky factor R is found on the driver, and
the next pass takes the rows times the inverse of R.  The first factors are of a
shifted matrix, so that they exist for badly conditioned rows too.  The product of
all factors has the singular values and right vectors of the rows themselves, which
are the spread and the directions that whitening needs.  Only matrices of the
vectors' own width ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetline.llm.text import new_folder

#: Passes at most, and how far from orthonormal the rows may be after the last.
PASSES, TOLERANCE = 6, 1e-12
#: Directions whose spread is below this share of the greatest have none but rounding.
FLAT = 1e-10


def complete(vector: Column) -> Column:
    """Whether a vector is there, has components, and all of them are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def commonest_width(vectors: DataFrame, column: str) -> int:
    """The number of components that most vectors have; the greater one on ties, 0 without vectors."""
    widths = vectors.groupBy(F.size(column).alias("width")).count()
    best = widths.orderBy(F.desc("count"), F.desc("width")).first()
    return best.width if best else 0


def integers(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """A binary column of 64-bit integers, a vector to a row."""
    values = batch.column(column).to_pylist()
    return np.frombuffer(b"".join(values), np.int64).reshape(len(values), -1)


def _matrix_sum(rows: DataFrame, partial: Callable[[pa.RecordBatch], np.ndarray], width: int) -> np.ndarray:
    """The sum over all batches of a matrix with ``width`` columns, added up in Spark by matrix row."""
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + partial(batch)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(total)), pa.int32()), pa.array([r.tobytes() for r in total], pa.binary())], ["i", "row"])

    def added(table: pa.Table) -> pa.Table:
        values = np.frombuffer(b"".join(table.column("row").to_pylist())).reshape(table.num_rows, -1)
        return pa.table({"i": table.column("i")[:1], "row": pa.array([values.sum(0).tobytes()], pa.binary())})

    summed = rows.mapInArrow(parts, "i int, row binary").groupBy("i").applyInArrow(added, "i int, row binary")
    found = sorted(summed.collect())  # as many rows as the matrix has
    return np.array([np.frombuffer(r.row) for r in found]).reshape(-1, width)


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Rows minus their mean.  The difference is taken between integers, so nothing cancels."""
    return (n * x - sums) / n


def orthogonal_factor(rows: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """R such that the centred rows are an orthonormal matrix times R.

    ``rows`` has a binary column ``x`` of integers; ``n`` and ``sums`` are the number
    of rows and the sum of each component.  Directions without spread stay flat in R.
    """
    width = len(sums)
    total = np.eye(width)

    def gram(factor: np.ndarray) -> np.ndarray:
        def of(batch: pa.RecordBatch) -> np.ndarray:
            # Rows times the inverse of the triangular factor.
            q = np.linalg.solve(factor.T, _centred(integers(batch, "x"), n, sums).T)
            return q @ q.T
        return _matrix_sum(rows, of, width)

    for done in range(1, PASSES + 1):
        found = gram(total)
        error = np.abs(found - np.eye(width)).max()
        if error < TOLERANCE or done == PASSES:
            break
        # The shift covers the rounding of the sums; once the rows are nearly orthonormal none is needed.
        shift = 0.0 if error < 0.5 else 11 * (n + width + 1) * width * np.finfo(float).eps * np.trace(found) / width
        if not np.trace(found):
            break
        total = np.linalg.cholesky(found + shift * np.eye(width)).T @ total
    # What the last pass still measured, flat directions included.
    values, vectors = np.linalg.eigh(found)
    return np.sqrt(np.maximum(values, 0))[:, None] * vectors.T @ total


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: rows of ``directions`` are unit vectors by falling ``variances``.

    ``explained`` is each variance's share of the whole, ``identity_error`` how far the
    covariance of the whitened fit rows is from the identity at most.
    """

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Whitened components of integer rows."""
        return _centred(x, self.n, self.sums) @ self.directions.T / np.sqrt(self.variances)


def fit(rows: DataFrame, width: int, components: int) -> Whitening:
    """Fit the whitening of integer vectors (binary column ``x``), each row counting once.

    Directions without any spread are left out, so there may be fewer than ``components``.
    """
    def counted(batch: pa.RecordBatch) -> np.ndarray:
        x = integers(batch, "x")
        # Halves of the sums, each exact as a double.
        total = x.sum(0)
        return np.stack([total >> 32, total & (2**32 - 1), np.full(width, len(x))]).astype(float)

    high, low, count = _matrix_sum(rows, counted, width).astype(np.int64) if width else np.zeros((3, 0), np.int64)
    n, sums = int(count[0]) if len(count) else 0, (high << 32) + low
    if not n:
        none = np.zeros(0)
        return Whitening(0, sums, np.zeros((0, width)), none, none, 0.0)
    _, spread, right = np.linalg.svd(orthogonal_factor(rows, n, sums))
    variances = spread**2 / n
    kept = np.flatnonzero(spread > FLAT * spread[0])[:components]
    fitted = Whitening(n, sums, right[kept], variances[kept], variances[kept] / variances.sum(), 0.0)
    if not len(kept):
        return fitted

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        w = fitted.apply(integers(batch, "x"))
        return np.vstack([w.T @ w, w.sum(0)])

    measured = _matrix_sum(rows, moments, len(kept)) / n
    error = np.abs(measured[:-1] - np.outer(measured[-1], measured[-1]) - np.eye(len(kept))).max()
    return Whitening(n, sums, fitted.directions, fitted.variances, fitted.explained, float(error))


def _as_integers(scale: int, offset: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector")
            flat = vectors.flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            x = np.floor(flat * scale).astype(np.int64) + offset
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([r.tobytes() for r in x], pa.binary())], ["id", "x"])
    return run


def integer_vectors(vectors: DataFrame, scale: int, offset: int = 0, id_column: str = "vec_id",
                    vector_column: str = "embedding") -> tuple[DataFrame, int]:
    """Vectors as integers floor(scale * c) + offset (id, and binary ``x``), and their width.

    Left out are vectors that are null, empty, or hold null or non-finite components,
    and those of another width than most have.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    rows = rows.where(complete(F.col("vector")))
    width = commonest_width(rows, "vector")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.where(F.size("vector") == width).mapInArrow(_as_integers(scale, offset), f"id {kind}, x binary"), width


def _whitened(model: Whitening, id_column: str):
    n_components = len(model.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not n_components:
                continue
            x = integers(batch, "x")
            away = model.n * x - model.sums
            # Exact as integers; null if even a long can't hold it.
            if float(np.abs(away).max()) ** 2 * x.shape[1] < 2**62:
                deviation = (away * away).sum(1).tolist()
            else:
                deviation = [d if (d := sum(v * v for v in row)) < 2**63 else None for row in away.tolist()]
            place = np.repeat(np.arange(batch.num_rows), n_components)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(place)),
                 pa.array(np.tile(np.arange(1, n_components + 1), batch.num_rows), pa.int32()),
                 pa.array(np.full(len(place), model.n)), pa.array(deviation, pa.int64()).take(pa.array(place)),
                 pa.array(model.apply(x).ravel()), pa.array(np.tile(model.explained, batch.num_rows)),
                 pa.array(np.full(len(place), model.identity_error))],
                [id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return run


def whiten(vectors: DataFrame, components: int = 16, scale: int = 64, offset: int = 1_000_000, id_column: str = "vec_id",
           vector_column: str = "embedding") -> DataFrame:
    """The first whitened components of every usable vector, a row each.

    Vectors become integers first (see :func:`integer_vectors`), and the whitening is
    fitted to the distinct ones, so copies don't weigh more.  ``deviation`` is the
    squared distance from the mean, times n squared.  A table whose vectors are all
    equal, or that has none, gives no rows.
    """
    rows, width = integer_vectors(vectors, scale, offset, id_column, vector_column)
    spark = vectors.sparkSession
    folder = new_folder(spark, "distinct-vectors")
    rows.select("x").distinct().write.parquet(folder)
    model = fit(spark.read.parquet(folder), width, components)
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        _whitened(model, id_column), f"{id_column} {kind}, component int, n long, deviation long, whitened double, "
        "explained double, identity_error double")
