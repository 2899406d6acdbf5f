"""Interval estimates per group: means of numeric samples and rates of binomial units.

Each operator reduces raw rows to per-group sufficient statistics with Spark
aggregates first.  Closed forms stay Column expressions; distribution
quantiles and narrowest intervals go through Arrow-batched pandas UDFs on the
aggregated rows only (and on distinct count pairs where results repeat).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkstats.functions import udfs

# Two-sided 95% normal quantile, as a literal.
Z_95 = 1.959964
# Points of the likelihood grid p_i = i / (GRID_POINTS - 1).
GRID_POINTS = 1000

# ---------------------------------------------------------------- numeric samples


def sample_stats(
    df: DataFrame, sample: str = "sample_id", value: str = "value", seq: str | None = "seq",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Per sample: ``n`` (non-null values), ``mean``, ``sd_pop``, ``sd_samp``.

    Rows repeating a ``(sample, seq)`` pair are copies and count once.  A
    sample whose values are all null keeps a row with ``n = 0``.  ``carry``
    columns (constant within a sample) are kept with ``first``.
    """
    rows = df.dropDuplicates([sample, seq]) if seq else df
    v = F.col(value)
    return rows.groupBy(sample).agg(
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        # Equal values deviate by 0 exactly, whatever rounding merged partial sums leave.
        F.when(F.min(v) == F.max(v), 0.0).otherwise(F.stddev_pop(v)).alias("sd_pop"),
        F.when((F.min(v) == F.max(v)) & (F.count(v) > 1), 0.0).otherwise(F.stddev_samp(v)).alias("sd_samp"),
        *[F.first(c, ignorenulls=True).alias(c) for c in carry],
    )


def _null_unless(cond: Column, value: Column) -> Column:
    return F.when(cond, value)


def mean_ci_z(stats: DataFrame, z: float = Z_95, key: str = "sample_id") -> DataFrame:
    """``key, n, lo, hi`` = mean -/+ z sd_pop / sqrt(n); null when n = 0 or sd_pop = 0."""
    ok = (F.col("n") > 0) & (F.col("sd_pop") > 0)
    half = z * F.col("sd_pop") / F.sqrt(F.col("n"))
    return stats.select(
        key, "n",
        _null_unless(ok, F.col("mean") - half).alias("lo"),
        _null_unless(ok, F.col("mean") + half).alias("hi"),
    )


def mean_ci_t(stats: DataFrame, key: str = "sample_id", sd: str = "sd_pop") -> DataFrame:
    """``key, n, lo, hi`` = mean -/+ t(n-1) sd / sqrt(n); null when n < 2 or sd = 0.

    The default ``sd_pop`` keeps the population deviation as the classic
    notebook formula does; pass ``sd="sd_samp"`` for the textbook interval.
    """
    ok = (F.col("n") >= 2) & (F.col(sd) > 0)
    t = udfs.t_quantile(0.975, F.when(ok, F.col("n") - 1))
    half = t * F.col(sd) / F.sqrt(F.col("n"))
    return stats.select(
        key, "n",
        _null_unless(ok, F.col("mean") - half).alias("lo"),
        _null_unless(ok, F.col("mean") + half).alias("hi"),
    )


def normal_posterior(stats: DataFrame, key: str = "sample_id") -> DataFrame:
    """Posterior 95% intervals of mu and sigma under priors flat on mu and 1/sigma on sigma.

    mu: mean -/+ t(n-1) s / sqrt(n).  sigma: its marginal density is
    proportional to sigma^-n exp(-(n-1) s^2 / (2 sigma^2)); ``sigma_mean`` is
    its mean and ``sigma_lo``, ``sigma_hi`` bound its narrowest 95% interval.
    Null when n < 3 or s = 0.
    """
    ok = (F.col("n") >= 3) & (F.col("sd_samp") > 0)
    t = udfs.t_quantile(0.975, F.when(ok, F.col("n") - 1))
    half = t * F.col("sd_samp") / F.sqrt(F.col("n"))
    sig = udfs.sigma_posterior_95(
        F.when(ok, F.col("n")).cast("double"), F.when(ok, F.col("sd_samp") * F.col("sd_samp"))
    )
    return stats.select(
        key, "n",
        _null_unless(ok, F.col("mean") - half).alias("mu_lo"),
        _null_unless(ok, F.col("mean") + half).alias("mu_hi"),
        sig.alias("_s"),
    ).select(
        key, "n", "mu_lo", "mu_hi",
        F.col("_s.mean").alias("sigma_mean"),
        F.col("_s.lo").alias("sigma_lo"),
        F.col("_s.hi").alias("sigma_hi"),
    )


def interval_coverage(
    intervals: DataFrame, truth: DataFrame, key: str = "sample_id", truth_col: str = "true_mean",
    method: str = "method",
) -> DataFrame:
    """Share of groups whose interval holds the known truth: ``method, samples, covered, coverage``.

    ``intervals`` holds ``key, method, lo, hi``; null bounds count as misses.
    """
    joined = intervals.join(truth.select(key, truth_col), on=key, how="left")
    hit = F.coalesce((F.col("lo") <= F.col(truth_col)) & (F.col(truth_col) <= F.col("hi")), F.lit(False))
    return joined.groupBy(method).agg(
        F.count_distinct(key).alias("samples"), F.count_if(hit).alias("covered")
    ).withColumn("coverage", F.col("covered") / F.col("samples"))


# ---------------------------------------------------------------- binomial units


def valid_trials(df: DataFrame, trials: str = "trials", successes: str = "successes") -> Column:
    n, x = F.col(trials), F.col(successes)
    return F.coalesce(n.isNotNull() & x.isNotNull() & (n > 0) & (x >= 0) & (x <= n), F.lit(False))


def unit_counts(
    df: DataFrame, by: Sequence[str] = ("unit_id",), trials: str = "trials", successes: str = "successes"
) -> DataFrame:
    """``by..., n, x``: sums of trials and successes over a unit's distinct valid rows.

    A row is valid when both counts are present, trials > 0 and
    0 <= successes <= trials.  Identical rows count once.
    """
    rows = df.filter(valid_trials(df, trials, successes)).distinct()
    return rows.groupBy(*by).agg(
        F.sum(trials).cast("long").alias("n"), F.sum(successes).cast("long").alias("x")
    )


def binomial_moments(units: DataFrame, key: str = "unit_id") -> DataFrame:
    """``key, x, n, p_hat, se``; se = sqrt(n p_hat (1 - p_hat)) on the count scale."""
    p = F.col("x") / F.col("n")
    return units.select(
        key, "x", "n", p.alias("p_hat"), F.sqrt(F.col("n") * p * (1.0 - p)).alias("se")
    )


def proportion_ci_normal(units: DataFrame, key: str = "unit_id", z: float = Z_95) -> DataFrame:
    """Wald interval ``(x -/+ z se) / n``, not clipped; null when se = 0."""
    m = binomial_moments(units, key)
    ok = F.col("se") > 0
    return m.select(
        key,
        _null_unless(ok, (F.col("x") - z * F.col("se")) / F.col("n")).alias("lo"),
        _null_unless(ok, (F.col("x") + z * F.col("se")) / F.col("n")).alias("hi"),
    )


def proportion_ci_t(units: DataFrame, key: str = "unit_id") -> DataFrame:
    """``(x -/+ t(n-1) se) / n``, not clipped; null when n < 2 or se = 0."""
    m = binomial_moments(units, key)
    ok = (F.col("n") >= 2) & (F.col("se") > 0)
    t = udfs.t_quantile(0.975, F.when(ok, F.col("n") - 1))
    return m.select(
        key,
        _null_unless(ok, (F.col("x") - t * F.col("se")) / F.col("n")).alias("lo"),
        _null_unless(ok, (F.col("x") + t * F.col("se")) / F.col("n")).alias("hi"),
    )


def likelihood_profile(pairs: DataFrame, points: int = GRID_POINTS) -> DataFrame:
    """``n, x, i, p, mass``: normalised binomial likelihood on ``p_i = i / (points - 1)``.

    Computed in logs with ``0 * ln 0 = 0``, normalised per pair with a window
    over its ``points`` rows, so mass never underflows to null.  ``1 - p`` is
    formed as ``(points - 1 - i) / (points - 1)`` so that mirror-image points
    of a symmetric likelihood tie exactly.
    """
    last = points - 1
    grid = pairs.select("n", "x").distinct().select(
        "n", "x", F.explode(F.sequence(F.lit(0), F.lit(last))).alias("i")
    )
    i = F.col("i")
    p = i / float(last)
    q = (F.lit(last) - i) / float(last)
    x, y = F.col("x"), F.col("n") - F.col("x")
    term_x = F.when(x == 0, F.lit(0.0)).otherwise(x * F.log(p))  # log(0) is null: zero mass
    term_y = F.when(y == 0, F.lit(0.0)).otherwise(y * F.log(q))
    ll = term_x + term_y
    w = Window.partitionBy("n", "x")
    with_ll = grid.withColumn("p", p).withColumn("_ll", ll)
    rel = F.coalesce(F.exp(F.col("_ll") - F.max("_ll").over(w)), F.lit(0.0))
    return (
        with_ll.withColumn("_rel", rel)
        .withColumn("mass", F.col("_rel") / F.sum("_rel").over(w))
        .select("n", "x", F.col("i").cast("int").alias("i"), "p", "mass")
    )


def likelihood_estimates(profile: DataFrame) -> DataFrame:
    """``n, x, most_likely, expected``: the grid p of largest mass (smaller p on ties) and E[p]."""
    return profile.groupBy("n", "x").agg(
        F.max_by("p", F.struct(F.col("mass"), -F.col("i"))).alias("most_likely"),
        F.sum(F.col("p") * F.col("mass")).alias("expected"),
    )


def likelihood_interval(profile: DataFrame, level: float = 0.95) -> DataFrame:
    """``n, x, lo, hi, mass``: highest-mass grid points kept while the mass before them is below ``level``."""
    w = Window.partitionBy("n", "x").orderBy(F.col("mass").desc(), F.col("i").asc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    before = F.coalesce(F.sum("mass").over(w), F.lit(0.0))
    kept = profile.withColumn("_before", before).filter(F.col("_before") < level)
    return kept.groupBy("n", "x").agg(
        F.min("p").alias("lo"), F.max("p").alias("hi"), F.sum("mass").alias("mass")
    )


def with_likelihood_interval(units: DataFrame, level: float = 0.95) -> DataFrame:
    """``units`` (with ``n, x``) and ``lo, hi, mass`` of :func:`likelihood_interval`, without a table of grid points."""
    found = units.withColumn("_i", udfs.likelihood_interval(F.col("n"), F.col("x"), GRID_POINTS, level))
    return found.select(*units.columns, "_i.lo", "_i.hi", "_i.mass")


def proportion_ci_likelihood(units: DataFrame, key: str = "unit_id", level: float = 0.95) -> DataFrame:
    """Likelihood interval of each unit from its own grid profile: ``key, lo, hi, mass``."""
    return with_likelihood_interval(units, level).select(key, "lo", "hi", "mass")


def with_beta_posterior(units: DataFrame, prior_a: float = 1.0, prior_b: float = 1.0) -> DataFrame:
    """``units`` (with ``n, x``) and ``mean, median, lo, hi`` of Beta(x + a, n - x + b)."""
    a = (F.col("x") + prior_a).cast("double")
    b = (F.col("n") - F.col("x") + prior_b).cast("double")
    found = units.select("*", (a / (a + b)).alias("mean"), udfs.beta_quantile(a, b, F.lit(0.5)).alias("median"), udfs.beta_hpd_95(a, b).alias("_h"))
    return found.select(*units.columns, "mean", "median", "_h.lo", "_h.hi")


def proportion_ci_bayes(units: DataFrame, key: str = "unit_id") -> DataFrame:
    """Flat-prior posterior mean, median and narrowest 95% interval of each unit's rate."""
    return with_beta_posterior(units).select(key, "mean", "median", "lo", "hi")


def proportion_ci_exact(units: DataFrame, key: str = "unit_id", level: float = 0.95) -> DataFrame:
    """Clopper-Pearson interval of each unit's rate, from Beta quantiles: ``key, lo, hi``."""
    alpha = 1.0 - level
    x, n = F.col("x").cast("double"), F.col("n").cast("double")
    lo = F.when(F.col("x") == 0, F.lit(0.0)).otherwise(udfs.beta_quantile(F.when(F.col("x") > 0, x), n - x + 1.0, F.lit(alpha / 2)))
    hi = F.when(F.col("x") == F.col("n"), F.lit(1.0)).otherwise(
        udfs.beta_quantile(x + 1.0, F.when(F.col("x") < F.col("n"), n - x), F.lit(1.0 - alpha / 2))
    )
    return units.select(key, lo.alias("lo"), hi.alias("hi"))


def compare_intervals(units: DataFrame, key: str = "unit_id") -> DataFrame:
    """Bounds of five interval methods side by side: ``key, method, x, n, lo, hi``."""
    parts = {
        "normal": proportion_ci_normal(units, key),
        "t": proportion_ci_t(units, key),
        "likelihood": proportion_ci_likelihood(units, key).select(key, "lo", "hi"),
        "bayes": proportion_ci_bayes(units, key).select(key, "lo", "hi"),
        "exact": proportion_ci_exact(units, key),
    }
    out = None
    for name, frame in parts.items():
        tagged = frame.select(key, F.lit(name).alias("method"), "lo", "hi")
        out = tagged if out is None else out.unionByName(tagged)
    return out.join(units.select(key, "x", "n"), on=key, how="inner").select(key, "method", "x", "n", "lo", "hi")
