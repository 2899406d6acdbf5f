"""Whitening of embedding vectors, with covariances from variances alone.

Entries become whole numbers, so that sums and squares are exact at any size of the table.  The variance of a
sum tells a covariance: var(a + b) = var(a) + var(b) + 2 cov(a, b).  Tasks therefore add up squares only, of every centred
dimension and of every sum of two, and the matrix put together from them goes to an eigenvalue solver.

Each distinct vector counts once in the fit, so a vector that stands in a third of all rows doesn't bend it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkstats.sources.storage import run_dir

SCALE, SHIFT = 64, 1_000_000
LARGEST = 1 << 40  # entries beyond it, after scaling, count as this large
SLICE = 1024  # vectors that a task squares at a time


@dataclass(frozen=True)
class Whitening:
    """Principal axes of the distinct vectors; ``axes`` has a column for each, by falling variance."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float


def whole_numbers(vector: Column) -> Column:
    """floor(SCALE * entry) + SHIFT for each entry; null for a vector that is null or has null, infinite or NaN entries."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < float("inf")))
    scaled = F.transform(vector, lambda c: F.greatest(F.least(c.cast("double") * SCALE, F.lit(float(LARGEST))), F.lit(-float(LARGEST))))
    return F.when(finite, F.transform(scaled, lambda c: F.floor(c) + SHIFT))


def _matrices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """A few rows at a time, with their vectors as a matrix."""
    for whole in batches:
        for first in range(0, len(whole), SLICE):
            batch = whole.slice(first, SLICE)
            yield batch, batch["x"].flatten().to_numpy().reshape(-1, size)


def _exact(values: np.ndarray, bound: int) -> np.ndarray:
    """``values`` as Python integers if results up to ``bound`` would not fit 64 bits."""
    return values if bound < 1 << 63 else values.astype(object)


def _totals(vectors: DataFrame, size: int, measure: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """Exact sums over all ``vectors`` of the whole numbers that ``measure`` returns for a matrix of some."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, x in _matrices(batches, size):
            found = measure(x).astype(object)
            total = found if total is None else total + found
        if total is not None:
            yield pa.record_batch({"at": pa.array(range(len(total)), pa.int32()), "total": pa.array(map(Decimal, total), pa.decimal128(38, 0))})

    sums = vectors.select("x").mapInArrow(add_up, "at int, total decimal(38,0)").groupBy("at").agg(F.sum("total").alias("total"))
    return [int(r.total) for r in sorted(sums.collect())]  # a row for each dimension or pair of them


def covariances(vectors: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """Covariance matrix (divisor ``n``) of ``vectors``, whose dimensions have these exact ``sums``."""
    size = len(sums)
    centre = np.array([round(Decimal(s) / n) for s in sums], np.int64)
    rest = [s - n * int(c) for s, c in zip(sums, centre)]  # what whole centres leave of the sums
    first, second = np.triu_indices(size, 1)

    def squares(x: np.ndarray) -> np.ndarray:
        y = x - centre
        y = _exact(y, 4 * int(np.abs(y).max(initial=0)) ** 2 * len(y))
        return np.concatenate([(y * y).sum(0), *[((y[:, i : i + 1] + y[:, i + 1 :]) ** 2).sum(0) for i in range(size - 1)]])

    totals = _totals(vectors, size, squares)
    own = [n * q - r * r for q, r in zip(totals, rest)]  # n**2 times each variance
    matrix = np.diag([v / n**2 for v in own])
    for i, j, q in zip(first.tolist(), second.tolist(), totals[size:]):
        both = n * q - (rest[i] + rest[j]) ** 2
        matrix[i, j] = matrix[j, i] = (both - own[i] - own[j]) / (2 * n**2)
    return matrix


def fit(vectors: DataFrame, components: int) -> Whitening | None:
    """Axes of the distinct vectors ``x``, without those that nothing varies along; None if there are no vectors."""
    n, size = vectors.select(F.count("*"), F.max(F.size("x"))).first()
    if not n:
        return None
    sums = np.array(_totals(vectors, size, lambda x: _exact(x, int(np.abs(x).max(initial=0)) * len(x)).sum(0)), object)
    matrix = covariances(vectors, n, sums)
    variances, axes = np.linalg.eigh(matrix)
    total = float(np.trace(matrix))
    order = [i for i in np.argsort(-variances, kind="stable") if variances[i] > 1e-12 * total][:components]
    axes = axes[:, order]
    axes = axes * np.where(axes[np.abs(axes).argmax(0), range(len(order))] < 0, -1.0, 1.0)  # the sign doesn't depend on the solver
    return Whitening(n, sums, axes, variances[order], total)


def _placed(model: Whitening, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``n * x - sums``, exactly, and the whitened vectors."""
    reach = max(int(np.abs(x).max(initial=0)) * model.n, max(map(abs, model.sums), default=0))
    deviation = _exact(x, 2 * reach) * model.n - (model.sums if 2 * reach >= 1 << 63 else model.sums.astype(np.int64))
    return deviation, (deviation / model.n).astype(float) @ model.axes / np.sqrt(model.variances)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariances of the whitened ``vectors`` and the identity matrix."""
    k = len(model.variances)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, k))
        for _, x in _matrices(batches, len(model.sums)):
            z = _placed(model, x)[1]
            total += z.T @ z
        yield pa.record_batch({"at": pa.array(range(k * k), pa.int32()), "total": total.ravel()})

    rows = vectors.select("x").mapInArrow(products, "at int, total double").groupBy("at").agg(F.sum("total").alias("total")).collect()
    return float(np.abs(np.array([r.total for r in sorted(rows)]).reshape(k, k) / model.n - np.eye(k)).max(initial=0))


def whiten(rows: DataFrame, model: Whitening, key: str) -> DataFrame:
    """``key, component, deviation, whitened, explained`` for each row of ``rows`` (``key, x``) and each axis, numbered from 1.

    ``deviation`` is the exact sum of the squares of ``n * x - sums``, or null where that doesn't fit a long.
    """
    k = len(model.variances)
    explained = model.variances / model.total_variance if k else model.variances

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in _matrices(batches, len(model.sums)):
            deviation, white = _placed(model, x)
            squares = (_exact(deviation, int(np.abs(deviation).max(initial=0)) ** 2 * x.shape[1]) ** 2).sum(1)
            fitting = pa.array([int(s) if s < 1 << 63 else None for s in squares], pa.int64())
            each = np.repeat(np.arange(len(x)), k)
            component = pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)))
            columns = [batch[key].take(pa.array(each)), component, fitting.take(pa.array(each)), pa.array(white.ravel()), pa.array(np.tile(explained, len(x)))]
            yield pa.record_batch(columns, names=[key, "component", "deviation", "whitened", "explained"])

    schema = f"`{key}` {dict(rows.dtypes)[key]}, component int, deviation long, whitened double, explained double"
    return rows.select(key, "x").mapInArrow(place, schema)


def whitened_vectors(rows: DataFrame, key: str = "vec_id", vector_col: str = "embedding", components: int = 16) -> DataFrame:
    """What :func:`whiten` returns for all vectors of ``rows``, with ``n``, the distinct ones, and ``identity_error``.

    Left out are vectors that are null, empty, hold null or non-finite entries, or are shorter than the longest.  Repeated rows and
    null keys stay.  Vectors without any variance, and empty tables, have no axes and so no result rows.
    """
    spark, path = rows.sparkSession, run_dir(rows.sparkSession, "whitening")
    rows.select(F.col(key).alias("key"), whole_numbers(F.col(vector_col)).alias("x")).filter(F.size("x") > 0).write.parquet(f"{path}/rows")
    usable = spark.read.parquet(f"{path}/rows")
    size = usable.agg(F.max(F.size("x"))).first()[0]
    usable = usable.filter(F.size("x") == F.lit(size))
    usable.select("x").distinct().write.parquet(f"{path}/distinct")
    distinct = spark.read.parquet(f"{path}/distinct")
    model = fit(distinct, components) or Whitening(0, np.zeros(0, object), np.zeros((0, 0)), np.zeros(0), 0.0)
    white = whiten(usable, model, "key").withColumnRenamed("key", key)
    return white.withColumn("n", F.lit(model.n).cast("long")).withColumn("identity_error", F.lit(identity_error(distinct, model)))
