"""Whitening of embeddings: uncorrelated components of unit variance.

Entries are first put on a grid of whole numbers, so that sums over any number of
vectors are exact and do not depend on the order of rows. The fit looks at each
distinct vector once. Its scatter about the mean is added up in Spark; what is left
is one square matrix, as wide as a vector is long, whatever the number of rows.
A pivoted Cholesky factorisation takes that matrix apart, and one-sided Jacobi
rotations turn the columns of the triangular factor until they stand at right angles.
Their squared lengths are then the eigenvalues and their directions the components,
without any product that would square the rounding errors.

A vector that is null, or holds a null, non-finite or huge entry (``LARGEST`` grid
steps or more), is left out. Repeated rows each get their result. Vectors of
different lengths are fitted apart. Directions in which the vectors do not vary have
no component: an empty table, or one that repeats a single vector, gives no rows.
Further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.session import checkpointed
from shopscope.sources.tables import table_path

LARGEST = 2**30
SUM_GROUPS = 256  # groups of partial sums that are added up first
PRECISION = np.finfo(np.float64).eps


def on_grid(vectors: DataFrame, steps: int = 64, zero: int = 1_000_000) -> DataFrame:
    """``vec_id, x``: each entry as a whole number of 1/``steps``, counted from ``zero`` so that none is negative."""
    entries = F.col("embedding").cast("array<double>")
    usable = F.forall(entries, lambda c: c.isNotNull() & (F.abs(c * steps) < LARGEST))  # NaN is above any number
    return vectors.filter(usable).select("vec_id", F.transform(entries, lambda c: (F.floor(c * steps) + zero).cast("int")).alias("x"))


def pivoted_cholesky(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``factor, order`` with ``matrix[order][:, order] == factor @ factor.T``.

    The largest remaining variance comes next; once only rounding errors remain, the
    factor ends, so it has as many columns as the matrix has independent directions.
    """
    size = len(matrix)
    order, factor, left = np.arange(size), np.zeros((size, size)), matrix.diagonal().copy()
    least = size * PRECISION * left.max(initial=0.0)
    for k in range(size):
        pivot = k + int(left[k:].argmax())
        if left[pivot] <= least:
            return factor[:, :k], order
        for rows in (order, factor, left):
            rows[[k, pivot]] = rows[[pivot, k]]
        factor[k, k] = np.sqrt(left[k])
        factor[k + 1:, k] = (matrix[order[k + 1:], order[k]] - factor[k + 1:, :k] @ factor[k, :k]) / factor[k, k]
        left[k + 1:] -= factor[k + 1:, k] ** 2
    return factor, order


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """The columns of ``factor``, rotated in pairs until all are at right angles.

    In each step every column turns against one other; after as many steps as there
    are columns each pair has met once.
    """
    columns = factor.T.copy()
    ring = np.arange(len(columns) + len(columns) % 2)
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(len(ring) - 1):
            a, b = ring[: len(ring) // 2], ring[len(ring) // 2:][::-1]
            met = (a < len(columns)) & (b < len(columns))
            a, b = a[met], b[met]
            x, y = columns[a], columns[b]
            xx, yy, xy = (x * x).sum(1), (y * y).sum(1), (x * y).sum(1)
            skew = np.abs(xy) / np.sqrt(xx * yy)
            worst = max(worst, skew.max(initial=0.0))
            half = (yy - xx) / np.where(xy == 0, 1, 2 * xy)
            tangent = np.where(xy == 0, 0, np.copysign(1, half) / (np.abs(half) + np.sqrt(1 + half * half)))[:, None]
            cosine = 1 / np.sqrt(1 + tangent * tangent)
            columns[a], columns[b] = cosine * (x - tangent * y), cosine * (tangent * x + y)
            ring = np.concatenate([ring[:1], ring[-1:], ring[1:-1]])
        if worst <= len(columns) * PRECISION:
            break
    return columns.T


def eigenpairs(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positive eigenvalues by falling size, and their unit eigenvectors as columns."""
    factor, order = pivoted_cholesky(covariance)
    turned = orthogonal_columns(factor)
    values = (turned * turned).sum(0)
    falling = np.argsort(-values, kind="stable")
    vectors = np.empty_like(turned)
    vectors[order] = turned / np.sqrt(values)
    return values[falling], vectors[:, falling]


@dataclass
class Whitening:
    """The fit for vectors of one length."""

    count: int  # distinct vectors
    sums: np.ndarray  # of each entry over them, whole numbers
    variances: np.ndarray | None = None
    components: np.ndarray | None = None  # one column each
    explained: np.ndarray | None = None
    identity_error: float = 0.0

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """``count`` times each entry's distance from the mean, exact."""
        return self.count * x - self.sums

    def project(self, x: np.ndarray) -> np.ndarray:
        return self.deviations(x) / self.count @ self.components / np.sqrt(self.variances)


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    lengths = np.diff(batch.column("x").offsets.to_numpy())
    for size in np.unique(lengths[lengths > 0]).tolist():
        part = batch.take(pa.array(np.flatnonzero(lengths == size)))
        yield size, part, part.column("x").flatten().to_numpy().astype(np.int64).reshape(-1, size)


def _total(vectors: DataFrame, of_rows, kind: type) -> dict[int, np.ndarray]:
    """For each vector length, the sum of the matrices that ``of_rows(length, x)`` gives for the rows ``x``.

    A task adds up its own rows first. Partial sums meet line by line, in two rounds,
    so that no task holds a matrix from every other.
    """
    values = "array<bigint>" if kind is np.int64 else "array<double>"
    schema = f"size long, line long, part long, line_values {values}"

    def add_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, _, x in _by_length(batch):
                sums[size] = sums.get(size, 0) + of_rows(size, x)
        for size, matrix in sums.items():
            yield lines(size, np.arange(len(matrix)), TaskContext.get().partitionId(), matrix)

    def lines(size: int, line: np.ndarray, part: int, matrix: np.ndarray) -> pa.RecordBatch:
        flat = pa.array(np.ascontiguousarray(matrix, kind).ravel())
        bounds = pa.array(np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(matrix), size)), pa.array(line), pa.array(np.full(len(matrix), part)),
             pa.ListArray.from_arrays(bounds, flat)], ["size", "line", "part", "line_values"])

    def add_parts(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("part")  # always the same order, so always the same rounding
        size, line = key[0].as_py(), np.array([key[1].as_py()])
        parts = rows["line_values"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)
        return pa.Table.from_batches([lines(size, line, key[2].as_py() if len(key) > 2 else 0, parts.sum(0, keepdims=True))])

    parts = vectors.select("x").mapInArrow(add_rows, schema)
    some = parts.groupBy("size", "line", F.pmod("part", F.lit(SUM_GROUPS))).applyInArrow(add_parts, schema)
    every = some.groupBy("size", "line").applyInArrow(add_parts, schema).orderBy("size", "line").collect()
    return {size: np.array([r.line_values for r in every if r.size == size], kind) for size in {r.size for r in every}}


def fit_whitening(vectors: DataFrame, most: int = 16) -> dict[int, Whitening]:
    """For each vector length, the ``most`` strongest components of the distinct ``x``."""
    distinct = checkpointed(vectors.select("x").distinct())

    def sums(size: int, x: np.ndarray) -> np.ndarray:
        return np.concatenate([[len(x)], x.sum(0)])[None]

    fits = {size: Whitening(int(s[0, 0]), s[0, 1:]) for size, s in _total(distinct, sums, np.int64).items()}

    def scatter(size: int, x: np.ndarray) -> np.ndarray:
        centred = fits[size].deviations(x) / fits[size].count
        return centred.T @ centred

    for size, total in _total(distinct, scatter, np.float64).items():
        fit = fits[size]
        covariance = total / fit.count
        values, components = eigenpairs(covariance)
        fit.variances, fit.components = values[:most], components[:, :most]
        fit.explained = fit.variances / covariance.trace() if len(values) else fit.variances

    def whitened_scatter(size: int, x: np.ndarray) -> np.ndarray:
        white = fits[size].project(x)
        return white.T @ white

    for size, total in _total(distinct, whitened_scatter, np.float64).items():
        fits[size].identity_error = float(np.abs(total / fits[size].count - np.eye(len(total))).max(initial=0.0))
    return fits


def whiten(vectors: DataFrame, most: int = 16) -> DataFrame:
    """Each of ``vectors`` (``vec_id, x``) on its strongest components, one row for each of them.

    Returns ``vec_id, component`` (from 1, by falling variance), ``n`` (distinct
    vectors fitted), ``deviation`` (the exact squared distance from the mean, times
    n squared), ``whitened, explained`` (the component's share of all variance) and
    ``identity_error`` (how far the whitened covariance is from the identity at most).
    """
    fits = fit_whitening(vectors, most)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, rows, x in _by_length(batch):
                fit = fits[size]
                found, off = len(fit.variances), fit.deviations(x)
                if int(np.abs(off).max()) ** 2 * size >= 2**63:
                    off = off.astype(object)  # whole numbers of any length
                squared = pa.array((off * off).sum(1).tolist(), pa.decimal128(38, 0))
                each = np.repeat(np.arange(len(x)), found)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("vec_id").take(pa.array(each)), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(x))),
                     pa.array(np.full(len(each), fit.count)), squared.take(pa.array(each)), pa.array(fit.project(x).ravel()),
                     pa.array(np.tile(fit.explained, len(x))), pa.array(np.full(len(each), fit.identity_error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.select(F.col("vec_id").cast("long"), "x").mapInArrow(
        project, "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings of a dataset folder on their 16 strongest components.

    ``deviation`` is a long here; past some ten million distinct vectors it no longer
    fits one and is null, while ``exact_deviation`` always holds it.
    """
    white = whiten(on_grid(spark.read.parquet(table_path(root, "embeddings"))))
    return white.withColumnRenamed("deviation", "exact_deviation").select(
        "vec_id", "component", "n", F.col("exact_deviation").try_cast("long").alias("deviation"),
        "whitened", "explained", "identity_error", "exact_deviation")
