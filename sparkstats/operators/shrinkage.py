"""Beta-binomial rate shrinkage on a parameter grid.

Units of a group (a study, or all sites) share a Beta(a, b) prior of their
rates.  Instead of sampling, the posterior of (a, b) is evaluated on an even
grid of midpoints: ``log w(a, b) = sum over units [lnB(a+x, b+n-x) - lnB(a, b)]``.

The sum separates into terms of one grid coordinate each:

    log w(a_i, b_j) = A(i) + B(j) - C(i + j) - U [lnG(a_i) + lnG(b_j) - lnG(a_i + b_j)]

with A(i) = sum_u lnG(a_i + x_u), B(j) = sum_u lnG(b_j + n_u - x_u),
C(k) = sum_u lnG(s_k + n_u) where s_k = a_i + b_j takes only 2G - 1 values,
and U the number of units.  So log-gamma is evaluated over (grid column,
distinct x), (grid row, distinct n - x) and (grid diagonal, distinct n)
instead of over every (grid point, unit).  Likewise a unit's posterior mean
rate sum_w w (a + x) / (a + b + n) is a sum over the 2G - 1 diagonals.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkstats.functions.distributions import lgamma, log_beta
from sparkstats.functions.special import beta_pdf

# Default grid: 56 x 56 midpoints over [1, 15]^2.
GRID_SIZE = 56
GRID_LO = 1.0
GRID_HI = 15.0
GROUPS = 32  # whose grids are laid out at once


def rate_summary(units: DataFrame, by: Sequence[str] = ("study_id",), unit: str = "unit_id") -> DataFrame:
    """``by..., units, trials, successes, pooled_rate, mean_rate`` from per-unit ``n, x``."""
    return units.groupBy(*by).agg(
        F.count_distinct(unit).alias("units"),
        F.sum("n").cast("long").alias("trials"),
        F.sum("x").cast("long").alias("successes"),
        F.avg(F.col("x") / F.col("n")).alias("mean_rate"),
    ).select(*by, "units", "trials", "successes", (F.col("successes") / F.col("trials")).alias("pooled_rate"), "mean_rate")


def _lgamma_sums(units: DataFrame, by: list[str], coords: list[np.ndarray]) -> DataFrame:
    """``by..., _units, _sums``: units, and sums over them of lnG(coordinate + count) for x, n - x and n, each with its own of ``coords``.

    A group has a row for each batch that holds some of its units, so a group of any size may be split over tasks.
    """
    keys = [f"_by{i}" for i in range(len(by))]
    types = dict(units.dtypes)

    def terms(counts: np.ndarray, coords: np.ndarray) -> np.ndarray:
        distinct, at = np.unique(counts, return_inverse=True)
        return lgamma(distinct[:, None] + coords)[at]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            changes = [pc.not_equal(batch[k][1:], batch[k][:-1]).to_numpy(zero_copy_only=False) for k in keys]
            first = np.flatnonzero(np.append(True, np.any(changes, axis=0)))
            n, x = (batch[c].to_numpy(zero_copy_only=False) for c in ("n", "x"))
            of_groups = np.hstack([np.add.reduceat(terms(v, c), first) for v, c in zip((x, n - x, n), coords)])
            size = np.diff(np.append(first, len(batch)))
            yield pa.record_batch([*[batch[k].take(pa.array(first)) for k in keys], pa.array(size), pa.array(list(of_groups))], names=[*keys, "_units", "_sums"])

    counts = units.select(*[F.col(c).alias(k) for c, k in zip(by, keys)], F.col("n").cast("double").alias("n"), F.col("x").cast("double").alias("x"))
    together = counts.dropna(subset=keys).hint("rebalance", *keys).sortWithinPartitions(*keys)
    schema = ", ".join([f"{k} {types[c]}" for c, k in zip(by, keys)] + ["_units long", "_sums array<double>"])
    return together.mapInArrow(sums, schema).withColumnsRenamed(dict(zip(keys, by)))


def prior_grid_weights(
    units: DataFrame, by: Sequence[str] = ("study_id",), size: int = GRID_SIZE, lo: float = GRID_LO, hi: float = GRID_HI
) -> DataFrame:
    """``by..., g, k, a, b, w, edge``: normalised posterior weight of each grid point per group.

    ``g = i * size + j`` numbers the point (a_i, b_j) and ``k = i + j`` its
    diagonal, on which a + b is constant.  Only a group's sums are shuffled;
    its grid is laid out in one piece, for a few groups at a time.
    """
    by = list(by)
    step = (hi - lo) / size
    mids = lo + (np.arange(size) + 0.5) * step
    diagonal = np.add.outer(np.arange(size), np.arange(size))
    sums = _lgamma_sums(units, by, [mids, mids, 2 * lo + (np.arange(2 * size - 1) + 1.0) * step])
    const = log_beta(mids[:, None], mids)
    types = dict(units.dtypes)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), GROUPS):
                batch = whole.slice(start, GROUPS)
                parts = batch["_sums"].value_lengths().to_numpy()
                flat = batch["_sums"].flatten().flatten().to_numpy().reshape(parts.sum(), -1)
                of_a, of_b, of_sum = np.split(np.add.reduceat(flat, np.cumsum(parts) - parts), [size, 2 * size], axis=1)
                count = batch["_units"].to_numpy()[:, None, None]
                logw = (of_a[:, :, None] + of_b[:, None, :] - of_sum[:, diagonal] - count * const).reshape(len(batch), -1)
                w = np.exp(logw - logw.max(axis=1, keepdims=True))
                w /= w.sum(axis=1, keepdims=True)
                group, g = np.divmod(np.arange(w.size), size * size)
                yield pa.record_batch([*[c.take(pa.array(group)) for c in batch.columns[: len(by)]], pa.array(g, pa.int32()), pa.array(w.ravel())], names=[*by, "g", "w"])

    # A fixed number of partitions: sums are few bytes but make large grids, and by their size alone would share a task.
    partitions = int(units.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = sums.repartition(partitions, *by).groupBy(*by).agg(F.sum("_units").alias("_units"), F.collect_list("_sums").alias("_sums"))
    schema = ", ".join([f"`{c}` {types[c]}" for c in by] + ["g int", "w double"])
    i, j = F.floor(F.col("g") / size).cast("int"), F.pmod("g", F.lit(size))
    a, b = (lo + (c + 0.5) * step for c in (i, j))
    edge = i.isin(0, size - 1) | j.isin(0, size - 1)
    return groups.mapInArrow(weigh, schema).select(*by, "g", (i + j).alias("k"), a.alias("a"), b.alias("b"), "w", edge.alias("edge"))


def fit_rate_prior(
    units: DataFrame, by: Sequence[str] = ("study_id",), unit: str = "unit_id",
    size: int = GRID_SIZE, lo: float = GRID_LO, hi: float = GRID_HI, weights: DataFrame | None = None,
) -> DataFrame:
    """``by..., units, a_mean, b_mean, edge_mass``: posterior means of the shared prior.

    ``edge_mass`` is the weight on the outermost ring of the grid; a large
    value says the grid bounds cut the posterior.
    """
    by = list(by)
    weights = weights if weights is not None else prior_grid_weights(units, by, size, lo, hi)
    fit = weights.groupBy(*by).agg(
        F.sum(F.col("w") * F.col("a")).alias("a_mean"),
        F.sum(F.col("w") * F.col("b")).alias("b_mean"),
        F.sum(F.when(F.col("edge"), F.col("w")).otherwise(0.0)).alias("edge_mass"),
    )
    counts = units.groupBy(*by).agg(F.count_distinct(unit).alias("units")) if unit else None
    if counts is not None:
        fit = counts.join(fit, on=by, how="inner")
        return fit.select(*by, "units", "a_mean", "b_mean", "edge_mass")
    return fit.select(*by, "a_mean", "b_mean", "edge_mass")


def shrink_rates(
    units: DataFrame, by: Sequence[str] = ("study_id",), size: int = GRID_SIZE, lo: float = GRID_LO,
    hi: float = GRID_HI, weights: DataFrame | None = None,
) -> DataFrame:
    """Units with ``raw_rate`` and ``shrunk_rate = sum_w w (a + x) / (a + b + n)``.

    Weights are summed per diagonal k, where a + b = s_k is constant.  The diagonals of a group are one array, so
    units are joined by their group alone, and a group of any size may be split over tasks.
    """
    by = list(by)
    step = (hi - lo) / size
    weights = weights if weights is not None else prior_grid_weights(units, by, size, lo, hi)
    diagonals = weights.groupBy(*by, (2 * lo + (F.col("k") + 1.0) * step).alias("s")).agg(F.sum("w").alias("w"), F.sum(F.col("w") * F.col("a")).alias("wa"))
    prior = diagonals.groupBy(*by).agg(F.array_sort(F.collect_list(F.struct("s", "w", "wa"))).alias("_prior"))
    n, x = F.col("n"), F.col("x")
    rate = F.aggregate("_prior", F.lit(0.0), lambda sum_, d: sum_ + (d["wa"] + x * d["w"]) / (d["s"] + n))
    return units.join(prior, on=by, how="inner").withColumn("shrunk_rate", rate).withColumn("raw_rate", x / n).drop("_prior")


def rate_histogram(
    units: DataFrame, fit: DataFrame, by: Sequence[str] = ("study_id",), bins: int = 10
) -> DataFrame:
    """Per group and bin: ``bin, centre, units, density, beta_density``.

    Ten equal-width bins span the group's raw rates (last bin closed), empty
    bins included; the fitted Beta(a_mean, b_mean) density is evaluated at
    each centre.  A group whose rates are all equal gets one bin with null
    density.
    """
    by = list(by)
    rated = units.select(*by, (F.col("x") / F.col("n")).alias("_r"))
    bounds = rated.groupBy(*by).agg(F.min("_r").alias("_lo"), F.max("_r").alias("_hi"), F.count(F.lit(1)).alias("_N"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    idx = F.least(F.floor((F.col("_r") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * bins) + 1, F.lit(bins))
    flat = F.col("_hi") == F.col("_lo")
    binned = rated.join(bounds, on=by).withColumn("bin", F.when(flat, F.lit(1)).otherwise(idx).cast("int"))
    counts = binned.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("units"))
    all_bins = bounds.withColumn(
        "bin", F.explode(F.when(flat, F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), F.lit(bins))))
    )
    out = all_bins.join(counts, on=[*by, "bin"], how="left").join(fit.select(*by, "a_mean", "b_mean"), on=by, how="left")
    centre = F.when(flat, F.col("_lo")).otherwise(F.col("_lo") + (F.col("bin") - 0.5) * width)
    units_c = F.coalesce(F.col("units"), F.lit(0)).cast("long")
    return out.select(
        *by,
        F.col("bin").cast("int").alias("bin"),
        centre.alias("centre"),
        units_c.alias("units"),
        F.when(~flat, units_c / (F.col("_N") * width)).alias("density"),
        beta_pdf(centre, F.col("a_mean"), F.col("b_mean")).alias("beta_density"),
    )
