"""Straight-line fits per group: least squares and a Bayesian posterior.

Both reduce each group to its sufficient statistics (n, means and centred
sums of squares and cross-products) with Spark aggregates.  The Bayesian fit
then integrates the posterior numerically on those six numbers in a pandas
UDF, one row per group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkstats.functions.distributions import lgamma

# Ten evaluation points of the regression band: x = -20 + 140 k / 9.
BAND_POINTS = [-20.0 + 140.0 * k / 9.0 for k in range(10)]


def line_stats(points: DataFrame, by: Sequence[str], x: str = "x", y: str = "y") -> DataFrame:
    """``by..., n, xbar, ybar, sxx, sxy, syy`` of the non-null (x, y) points; a constant x has ``sxx`` 0 exactly."""
    X, Y = F.col(x), F.col(y)
    paired = F.when(Y.isNotNull(), X)
    return points.groupBy(*by).agg(
        F.regr_count(Y, X).alias("n"),
        F.regr_avgx(Y, X).alias("xbar"),
        F.regr_avgy(Y, X).alias("ybar"),
        F.when(F.min(paired) == F.max(paired), 0.0).otherwise(F.regr_sxx(Y, X)).alias("sxx"),
        F.regr_sxy(Y, X).alias("sxy"),
        F.regr_syy(Y, X).alias("syy"),
    )


def ols(stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """``by..., n, intercept, slope``; null when n < 2 or x is constant."""
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0)
    slope = F.when(ok, F.col("sxy") / F.col("sxx"))
    return stats.select(*by, F.col("n").cast("long").alias("n"), F.when(ok, F.col("ybar") - slope * F.col("xbar")).alias("intercept"), slope.alias("slope"))


_POST_SCHEMA = "alpha_mean double, beta_mean double, sigma_mean double, beta_lo double, beta_hi double, var_alpha double, var_beta double, cov_ab double"


def _posterior_one(n, xbar, ybar, sxx, sxy, syy, alpha_lo, alpha_hi, level, grid_b=2001, grid_a=401):
    """Posterior moments of y = alpha + beta x + N(0, sigma) on one group's statistics.

    Priors: alpha uniform on [alpha_lo, alpha_hi], beta proportional to
    (1 + beta^2)^-1.5, sigma proportional to 1/sigma.  sigma is integrated out
    in closed form, leaving density (1 + beta^2)^-1.5 SSE^(-n/2).  (alpha, beta)
    are integrated on a grid laid over tan-transformed offsets from the least
    squares fit, which covers the whole real line for beta.
    """
    nan = (np.nan,) * 8
    if not (n >= 3 and sxx > 0):
        return nan
    b_hat = sxy / sxx
    q_hat = max(syy - sxy * sxy / sxx, 1e-300)
    se_b = math.sqrt(q_hat / ((n - 2) * sxx)) if n > 2 else 1.0
    se_b = max(se_b, 1e-12 * max(1.0, abs(b_hat)))
    th = (np.arange(grid_b) + 0.5) / grid_b * np.pi - np.pi / 2
    scale_b = 4.0 * se_b
    beta = b_hat + scale_b * np.tan(th)
    jac_b = scale_b / np.cos(th) ** 2
    q = syy - 2.0 * beta * sxy + beta * beta * sxx
    q = np.maximum(q, q_hat)
    centre = ybar - beta * xbar
    s_a = np.sqrt(q / (n * max(n - 1.0, 1.0)))
    ph = (np.arange(grid_a) + 0.5) / grid_a * np.pi - np.pi / 2
    scale_a = 4.0 * s_a[:, None]
    alpha = centre[:, None] + scale_a * np.tan(ph)[None, :]
    jac_a = scale_a / np.cos(ph)[None, :] ** 2
    sse = q[:, None] + n * (centre[:, None] - alpha) ** 2
    logp = -1.5 * np.log1p(beta * beta)[:, None] - 0.5 * n * np.log(sse)
    inside = (alpha >= alpha_lo) & (alpha <= alpha_hi)
    logp = np.where(inside, logp, -np.inf)
    w = np.exp(logp - np.max(logp)) * jac_a * jac_b[:, None]
    total = w.sum()
    if not np.isfinite(total) or total <= 0:
        return nan
    w /= total
    e_a = float((w * alpha).sum())
    wb = w.sum(axis=1)
    e_b = float((wb * beta).sum())
    var_a = float((w * (alpha - e_a) ** 2).sum())
    var_b = float((wb * (beta - e_b) ** 2).sum())
    cov = float((w * (alpha - e_a) * (beta - e_b)[:, None]).sum())
    sig_factor = math.exp(float(lgamma(np.array([(n - 1) / 2.0]))[0] - lgamma(np.array([n / 2.0]))[0]))
    e_s = float((w * np.sqrt(sse / 2.0)).sum()) * sig_factor
    lo, hi = _narrowest(beta, wb / jac_b, th, np.cumsum(wb) - wb / 2, level)
    return (e_a, e_b, e_s, lo, hi, var_a, var_b, cov)


def _narrowest(beta, density, position, below, level):
    """Bounds of equal density, one on each side of the peak, that hold ``level`` of the mass.

    ``density`` of beta and the mass ``below`` it are known at the grid points; between them both are interpolated over
    ``position``, the grid's own even scale.
    """
    peak = int(density.argmax())
    rise, fall = np.maximum.accumulate(density[: peak + 1]), np.maximum.accumulate(density[peak:][::-1])
    low, high = 0.0, float(density[peak])
    for _ in range(60):
        cut = (low + high) / 2
        a, b = np.interp(cut, rise, position[: peak + 1]), np.interp(cut, fall, position[peak:][::-1])
        low, high = (cut, high) if np.interp(b, position, below) - np.interp(a, position, below) > level else (low, cut)
    return float(np.interp(a, position, beta)), float(np.interp(b, position, beta))


def bayes_line_posterior(stats: DataFrame, by: Sequence[str], alpha_bounds: tuple[float, float] = (-100.0, 100.0), level: float = 0.95) -> DataFrame:
    """``by..., n`` plus posterior moments of alpha, beta and sigma per group."""
    lo, hi = alpha_bounds

    @F.pandas_udf(_POST_SCHEMA)
    def posterior(n: pd.Series, xbar: pd.Series, ybar: pd.Series, sxx: pd.Series, sxy: pd.Series, syy: pd.Series) -> pd.DataFrame:
        rows = [
            _posterior_one(*vals, lo, hi, level)
            for vals in zip(n.astype(float), xbar.astype(float), ybar.astype(float), sxx.astype(float), sxy.astype(float), syy.astype(float))
        ]
        return pd.DataFrame(rows, columns=[f.split()[0] for f in _POST_SCHEMA.split(", ")])

    cols = [F.col(c).cast("double") for c in ("n", "xbar", "ybar", "sxx", "sxy", "syy")]
    return stats.select(*by, F.col("n").cast("long").alias("n"), posterior(*cols).alias("_p")).select(*by, "n", "_p.*")


def bayes_linear_fit(stats: DataFrame, by: Sequence[str], **kw) -> DataFrame:
    """``by..., n, alpha_mean, beta_mean, sigma_mean, beta_lo, beta_hi``."""
    post = bayes_line_posterior(stats, by, **kw)
    return post.select(*by, "n", "alpha_mean", "beta_mean", "sigma_mean", "beta_lo", "beta_hi")


def regression_band(posterior: DataFrame, by: Sequence[str], xs: Sequence[float] = BAND_POINTS, z: float = 1.96) -> DataFrame:
    """``by..., x, mean, lo, hi``: posterior mean -/+ z sd of alpha + beta x at each point."""
    grid = posterior.select(*by, "alpha_mean", "beta_mean", "var_alpha", "var_beta", "cov_ab", F.explode(F.array(*[F.lit(float(v)) for v in xs])).alias("x"))
    mean = F.col("alpha_mean") + F.col("beta_mean") * F.col("x")
    sd = F.sqrt(F.greatest(F.col("var_alpha") + F.col("x") * F.col("x") * F.col("var_beta") + 2.0 * F.col("x") * F.col("cov_ab"), F.lit(0.0)))
    return grid.select(*by, "x", mean.alias("mean"), (mean - z * sd).alias("lo"), (mean + z * sd).alias("hi"))
