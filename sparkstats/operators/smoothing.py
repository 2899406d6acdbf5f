"""Local quadratic regression (LOESS) of a period series with a pointwise band.

For every point t0 the fit uses the q = floor(span * M) points nearest in t
(ties by smaller t), tricube weights (1 - (d / D)^3)^3 with D the largest of
those distances, and weighted least squares of y on a quadratic in t - t0;
the fitted value is the intercept.  The series is first aggregated to one
point per period, so a group holds at most the number of periods in its span.

On either side of t0 the weights are a polynomial in t - t0.  All sums of a fit
therefore follow from running sums of powers of t, taken once for a series, and
cost doesn't depend on the number of neighbours.  Powers this high would lose all
precision in floating point, so the sums are exact integers.

The band is fitted +/- z * sigma * sqrt(sum of squared smoother weights),
with sigma estimated from the residuals and the trace of the smoother.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Two-sided 95% normal quantile for the band.
Z_95 = 1.959964
# Highest powers of t - t0 in the sums: squared weights (18) or weights (9), times those of the normal equations.
TOP, TOP_Y = 18 + 4, 9 + 2


def _running_sums(t: np.ndarray, factor: np.ndarray, top: int) -> list[np.ndarray]:
    """Sums of ``factor * t ** p`` over the first 0, 1, 2... points, for each power p up to ``top``."""
    sums = []
    for _ in range(top + 1):
        sums.append(np.array([0, *accumulate(factor)], dtype=object))
        factor = factor * t
    return sums


def _moments(sums: list[np.ndarray], start: np.ndarray, end: np.ndarray, t0: np.ndarray) -> list[np.ndarray]:
    """The same sums over points ``start`` to ``end`` for powers of t - t0: each step swaps one factor t for t - t0."""
    m = [s[end] - s[start] for s in sums]
    for swapped in range(1, len(m)):
        for p in range(len(m) - 1, swapped - 1, -1):
            m[p] = m[p] - t0 * m[p - 1]
    return m


def _weighted(left: list[np.ndarray], right: list[np.ndarray], reach: np.ndarray, cubes: int, k: int) -> np.ndarray:
    """Sum of (1 - (d / D)^3) ** ``cubes`` * ((t - t0) / D) ** k over both sides."""
    total = 0
    for i in range(cubes + 1):
        both = left[3 * i + k] + (-1) ** i * right[3 * i + k]
        total = total + math.comb(cubes, i) * reach ** (3 * (cubes - i)) * both
    return (total / reach ** (3 * cubes + k)).astype(float)


def _starts(t: list[int], q: int) -> Iterator[int]:
    """For each point, where its ``q`` nearest ones start."""
    start = 0
    for t0 in t:
        while start + q < len(t) and t0 - t[start] > t[start + q] - t0:
            start += 1
        yield start


def local_quadratic(t: np.ndarray, y: np.ndarray, span: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fitted value, own weight and sum of squared smoother weights at each of the ascending whole numbers ``t``.

    All are NaN where the neighbours don't determine a quadratic.
    """
    n = len(t)
    q = max(math.floor(n * span), 1)
    at = (t - t[0]).astype(object)
    start = np.fromiter(_starts(at.tolist(), q), int, n)
    here, end = np.arange(n), start + q
    reach = np.maximum(np.maximum(at - at[start], at[end - 1] - at), 1)
    # y as integers of 52 bits
    exponent = int(np.frexp(np.abs(y).max())[1]) - 52
    whole = np.array([int(v) for v in np.rint(np.ldexp(y, -exponent))], dtype=object)
    plain, with_y = _running_sums(at, np.full(n, 1, dtype=object), TOP), _running_sums(at, whole, TOP_Y)
    left, right = _moments(plain, start, here, at), _moments(plain, here, end, at)
    left_y, right_y = _moments(with_y, start, here, at), _moments(with_y, here, end, at)
    S = [_weighted(left, right, reach, 3, k) for k in range(5)]
    Q = [_weighted(left, right, reach, 6, k) for k in range(5)]
    T = [np.ldexp(_weighted(left_y, right_y, reach, 3, k), exponent) for k in range(3)]
    cofactors = [S[2] * S[4] - S[3] * S[3], S[2] * S[3] - S[1] * S[4], S[1] * S[3] - S[2] * S[2]]
    det = sum(s * c for s, c in zip(S, cofactors))
    sound = np.abs(det) > 1e-12 * np.maximum(np.abs(S[0] * cofactors[0]), 1e-300)
    c = [np.divide(f, det, out=np.full(n, np.nan), where=sound) for f in cofactors]
    squares = sum(c[j] * c[k] * Q[j + k] for j in range(3) for k in range(3))
    return sum(a * b for a, b in zip(c, T)), c[0], squares


def loess(
    points: DataFrame, by: Sequence[str], t: str, y: str, span: float = 0.75, band: bool = True, z: float = Z_95
) -> DataFrame:
    """``by..., t, y, fitted`` (and ``lo``, ``hi`` when ``band``) for one row per (group, t) point.

    ``t`` is a whole number, such as that of a day or an hour.  Points without ``t`` or ``y`` are left out.  A group too short for a
    quadratic has null results.
    """
    kind = dict(points.dtypes)[t]
    if kind not in ("tinyint", "smallint", "int", "bigint"):
        raise ValueError(f"{t} must be a whole number, not {kind}")
    out = ["fitted", "lo", "hi"] if band else ["fitted"]
    used = points.select(*by, t, F.col(y).cast("double").alias(y)).filter(F.col(t).isNotNull() & F.col(y).isNotNull())

    def fit(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values(t, ignore_index=True)
        values = series[y].to_numpy(float)
        fitted, own, squares = local_quadratic(series[t].to_numpy(np.int64), values, span)
        series["fitted"] = fitted
        if band:
            sigma = math.sqrt(np.nansum((values - fitted) ** 2) / max(len(series) - np.nansum(own), 1.0))
            half = z * sigma * np.sqrt(np.maximum(squares, 0.0))
            series["lo"], series["hi"] = fitted - half, fitted + half
        return series.astype({c: object for c in out}).where(series.notna(), None)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in used.schema)
    return used.groupBy(*by).applyInPandas(fit, fields + "".join(f", {c} double" for c in out))
