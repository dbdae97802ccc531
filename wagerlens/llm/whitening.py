"""Whiten embeddings onto their strongest principal components.

The components are found by Chebyshev-filtered subspace iteration.  Each pass
over the table multiplies the covariance with a few vectors as Xᵀ(XQ) of
centred rows; a polynomial in the covariance, built by the three-term
recurrence, stays small on the unwanted part of the spectrum and grows fast
above it.  QR and a Rayleigh-Ritz step then give new estimates and the next
filter's bounds, until the residuals certify the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from wagerlens.llm.staging import written
from wagerlens.session import ship_library

# Vectors iterated beyond the wanted ones; they keep close neighbours in the spectrum apart.
GUARD = 16
DEGREE = 10
ROUNDS = 100
# Residual, relative to the largest eigenvalue, at which a component is certified.
TOLERANCE = 1e-13
# A share of the variance below which a direction counts as constant.
NO_VARIANCE = 1e-12
ROWS_AT_ONCE = 8192


def whole_vectors(vectors: DataFrame, column: str, scale: int) -> DataFrame:
    """``vectors`` with ``__x = floor(scale * component)``, without rows that are
    null or hold null or non-finite components.

    Of several widths only the most frequent one (the wider, if tied) is kept."""
    good = vectors.filter(F.col(column).isNotNull() & (F.size(column) > 0) & F.forall(
        column, lambda c: F.coalesce(~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf")), F.lit(False))))
    widths = good.groupBy(F.size(column).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).limit(1).collect()
    width = widths[0].width if widths else 0
    return good.filter(F.size(column) == width).withColumn(
        "__x", F.transform(column, lambda c: F.floor(c.cast("double") * F.lit(float(scale))).cast("long")))


def matrix(column: pa.Array) -> np.ndarray:
    """A row per vector, as whole numbers."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def added_up(rows: DataFrame, of_batch: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...],
             whole: bool = False) -> np.ndarray:
    """The sum over all rows of what ``of_batch`` gives for a block of them, exact for ``whole`` numbers.

    Each task adds up its own blocks; Spark adds up the tasks."""
    kind = np.int64 if whole else np.float64

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, kind)
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                total += of_batch(matrix(batch.column("__x").slice(start, ROWS_AT_ONCE)))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    parts = rows.select("__x").mapInArrow(run, f"place long, value {'long' if whole else 'double'}")
    value = F.sum(F.col("value").cast("decimal(38,0)") if whole else "value")
    found = parts.groupBy("place").agg(value.alias("value")).collect()
    out = np.zeros(int(np.prod(shape)), object if whole else np.float64)
    for row in found:
        out[row.place] = int(row.value) if whole else row.value
    return out.reshape(shape)


def covariance_times(fit: DataFrame, mean: np.ndarray, n: int) -> Callable[[np.ndarray], np.ndarray]:
    """Multiply the covariance of ``fit`` with the columns of a matrix in one pass; rows are centred first."""

    def product(q: np.ndarray) -> np.ndarray:
        def of_batch(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ q)
        return added_up(fit, of_batch, q.shape) / n

    return product


def strongest(product: Callable[[np.ndarray], np.ndarray], width: int, wanted: int, trace: float) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues of the matrix behind ``product``, and their unit eigenvectors as columns."""
    size = min(width, wanted + GUARD)
    q = np.linalg.qr(np.random.default_rng(0).standard_normal((width, size)))[0]
    for _ in range(ROUNDS):
        image = product(q)
        values, turn = np.linalg.eigh((q.T @ image + image.T @ q) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, image = q @ turn, image @ turn
        residual = np.linalg.norm(image - q * values, axis=0)[:wanted]
        if (residual <= TOLERANCE * max(values[0], 0)).all():
            return values[:wanted], q[:, :wanted]
        # Damp everything below the least estimate; all eigenvalues are at least 0.
        centre = half = max(values[-1], 1e-12 * trace) / 2
        before, current = q, (image - centre * q) / half
        for _ in range(DEGREE - 1):
            before, current = current, 2 * (product(current) - centre * current) / half - before
            scale = np.linalg.norm(current, axis=0)
            before, current = before / scale, current / scale
        q = np.linalg.qr(current)[0]
    raise ArithmeticError(f"components not certified after {ROUNDS} rounds; residuals {residual}")


def whiten(vectors: DataFrame, column: str = "embedding", components: int = 4, scale: int = 256) -> DataFrame:
    """Coordinates of unit variance along the strongest principal components.

    Each component c of a vector counts as ``x = floor(scale * c)``.  Mean,
    covariance (divisor n) and components are those of the distinct x vectors;
    every row is then projected.  ``vectors`` come back without rows that are
    null, empty or hold null or non-finite numbers, and without ``column``, but
    with ``n`` (distinct vectors), ``deviation`` (sum of ``(n x - S)²``, S being
    the distinct vectors' sums; null if beyond a long), ``whitened`` and
    ``explained`` (an entry per component, strongest first) and
    ``identity_error`` (largest entry of the whitened covariance minus the
    identity).  Directions without any variance are left out, so equal vectors
    give empty lists.  Of several widths the most frequent one is kept.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    made = ["n", "deviation", "whitened", "explained", "identity_error"]
    rows = whole_vectors(vectors, column, scale).drop(column, *made)
    fit = written(rows.select("__x").distinct(), "distinct-vectors")
    schema = StructType([*(f for f in rows.schema.fields if f.name != "__x"), StructField("n", LongType()),
                         StructField("deviation", LongType()), StructField("whitened", ArrayType(DoubleType())),
                         StructField("explained", ArrayType(DoubleType())), StructField("identity_error", DoubleType())])
    first = fit.agg(F.count("__x").alias("n"), F.max(F.size("__x")).alias("width")).first()
    n, width = first.n, first.width
    if not n:
        return spark.createDataFrame([], schema)

    # Sums of the numbers' high and low halves stay exact for any size of numbers.
    high, low = added_up(fit, lambda x: np.stack([(x >> 32).sum(0), (x & 0xFFFFFFFF).sum(0)]), (2, width), whole=True)
    sums = high * 2**32 + low
    mean = np.array([int(s) / n for s in sums])
    trace = float(added_up(fit, lambda x: ((x - mean) ** 2).sum(0), (width,)).sum()) / n
    values, axes = np.zeros(0), np.zeros((width, 0))
    if trace > 0:
        values, axes = strongest(covariance_times(fit, mean, n), width, min(components, width), trace)
        some = values > NO_VARIANCE * trace
        values, axes = values[some], axes[:, some]
    project = axes / np.sqrt(values)
    count = len(values)
    error = 0.0
    if count:
        both = added_up(fit, lambda x: np.vstack([((x - mean) @ project).sum(0), ((x - mean) @ project).T @ ((x - mean) @ project)]),
                        (count + 1, count)) / n
        error = float(np.abs(both[1:] - np.outer(both[0], both[0]) - np.eye(count)).max())
    wrapped = np.array([int(s) % 2**64 for s in sums], np.uint64).view(np.int64)
    names = [f.name for f in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                x = matrix(part.column("__x"))
                size = len(x)
                # Long arithmetic wraps around, so a sum that fits is exact whatever its terms were.
                off = ((x * np.int64(n) - wrapped) ** 2).sum(1)
                fits = ((x - mean) ** 2).sum(1) * float(n) ** 2 < 2.0**63 * (1 - 1e-9)
                ends = pa.array(np.arange(size + 1, dtype=np.int32) * count)
                new = {"n": pa.array(np.full(size, n)), "deviation": pa.array(off, mask=~fits),
                       "whitened": pa.ListArray.from_arrays(ends, pa.array(((x - mean) @ project).ravel())),
                       "explained": pa.ListArray.from_arrays(ends, pa.array(np.tile(values / trace, size))),
                       "identity_error": pa.array(np.full(size, error))}
                yield pa.RecordBatch.from_arrays([new[c] if c in new else part.column(c) for c in names], names)

    return rows.mapInArrow(run, schema)
