"""Rate jobs over binomial unit counts (table ``trial_counts``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkstats.operators import intervals, shrinkage
from sparkstats.sources import load_table
from sparkstats.sources.storage import run_dir, stored

TABLE = "trial_counts"


def unit_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per unit_id: trials n and successes x over its distinct valid rows."""
    return intervals.unit_counts(load_table(spark, base_dir, TABLE), by=("unit_id",))


def study_unit_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (study_id, unit_id): trials n and successes x over its distinct valid rows."""
    return intervals.unit_counts(load_table(spark, base_dir, TABLE), by=("study_id", "unit_id"))


def binomial_moments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Successes, trials, observed rate and count-scale error per unit."""
    return intervals.binomial_moments(unit_counts(spark, base_dir))


def proportion_ci_normal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wald 95% interval of each unit's rate."""
    return intervals.proportion_ci_normal(unit_counts(spark, base_dir))


def proportion_ci_t(spark: SparkSession, base_dir: str) -> DataFrame:
    """Student-t Wald interval of each unit's rate."""
    return intervals.proportion_ci_t(unit_counts(spark, base_dir))


def likelihood_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised likelihood on the 1,000-point rate grid per distinct (trials, successes)."""
    return intervals.likelihood_profile(unit_counts(spark, base_dir))


def likelihood_estimates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most likely and expected rate on the grid per distinct (trials, successes)."""
    return intervals.likelihood_estimates(likelihood_profile(spark, base_dir))


def proportion_ci_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Likelihood-based 95% interval of each unit's rate."""
    return intervals.proportion_ci_likelihood(unit_counts(spark, base_dir))


def proportion_ci_bayes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flat-prior posterior mean, median and narrowest 95% interval of each unit's rate."""
    return intervals.proportion_ci_bayes(unit_counts(spark, base_dir))


def proportion_ci_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clopper-Pearson 95% interval of each unit's rate."""
    return intervals.proportion_ci_exact(unit_counts(spark, base_dir))


def compare_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five interval methods side by side for each unit."""
    units = stored(unit_counts(spark, base_dir), "compare_intervals")
    return intervals.compare_intervals(units)


def rate_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per study: units, totals, pooled rate and mean unit rate."""
    return shrinkage.rate_summary(study_unit_counts(spark, base_dir))


def fit_rate_prior(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per study: posterior means of the shared Beta prior and the grid-edge mass."""
    return shrinkage.fit_rate_prior(study_unit_counts(spark, base_dir))


def shrink_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each unit's shrunken rate under its study's fitted prior, beside its raw rate."""
    out = shrinkage.shrink_rates(study_unit_counts(spark, base_dir))
    return out.select("unit_id", "n", "raw_rate", "shrunk_rate")


def rate_prior_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per study: histogram density of raw unit rates beside the fitted Beta density."""
    units = stored(study_unit_counts(spark, base_dir), "rate_prior_fit")
    fit = shrinkage.fit_rate_prior(units, unit=None)
    return shrinkage.rate_histogram(units, fit)


def rate_shrinkage_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole shrinkage job: per study, fit the shared Beta prior and shrink each unit's rate.

    Writes the per-study prior fit (with its grid-edge mass), the per-unit
    shrunken rates and the per-study rate summary below ``out_dir`` (a new
    run folder by default) and returns the per-unit table.
    """
    out = out_dir or run_dir(spark, "rate_shrinkage_job")
    units = stored(study_unit_counts(spark, base_dir), "rate_shrinkage_job")
    weights = stored(shrinkage.prior_grid_weights(units), "rate_shrinkage_job")
    fit = shrinkage.fit_rate_prior(units, weights=weights)
    fit.write.parquet(f"{out}/prior_fit")
    fit = spark.read.parquet(f"{out}/prior_fit")
    shrunk = shrinkage.shrink_rates(units, weights=weights).join(fit.select("study_id", "a_mean", "b_mean"), on="study_id")
    per_unit = shrunk.select("study_id", "unit_id", "n", "x", "raw_rate", "a_mean", "b_mean", "shrunk_rate")
    per_unit.write.parquet(f"{out}/unit_rates")
    shrinkage.rate_summary(units).write.parquet(f"{out}/rate_summary")
    return spark.read.parquet(f"{out}/unit_rates").select(*per_unit.columns)


# ---------------------------------------------------------------- equivalent SQL (DuckDB)

_VALID_ROWS_SQL = """
WITH v AS (
  SELECT DISTINCT * FROM trial_counts
  WHERE trials IS NOT NULL AND successes IS NOT NULL AND trials > 0 AND successes >= 0 AND successes <= trials
), u AS (SELECT unit_id, sum(trials)::BIGINT AS n, sum(successes)::BIGINT AS x FROM v GROUP BY unit_id),
su AS (SELECT study_id, unit_id, sum(trials)::BIGINT AS n, sum(successes)::BIGINT AS x FROM v GROUP BY study_id, unit_id)
"""

BINOMIAL_MOMENTS_SQL = _VALID_ROWS_SQL + """
SELECT unit_id, x, n, x / n AS p_hat, sqrt(n * (x / n) * (1 - x / n)) AS se FROM u
"""

PROPORTION_CI_NORMAL_SQL = _VALID_ROWS_SQL + """, m AS (SELECT unit_id, x, n, sqrt(n * (x / n) * (1 - x / n)) AS se FROM u)
SELECT unit_id, CASE WHEN se > 0 THEN (x - 1.959964 * se) / n END AS lo, CASE WHEN se > 0 THEN (x + 1.959964 * se) / n END AS hi FROM m
"""

_PROFILE_SQL = _VALID_ROWS_SQL + """, pairs AS (SELECT DISTINCT n, x FROM u),
g AS (SELECT n, x, i, i::DOUBLE / 999.0 AS p, (999 - i)::DOUBLE / 999.0 AS q FROM pairs, range(1000) r(i)),
l AS (
  SELECT *, CASE WHEN x > 0 AND i = 0 THEN NULL WHEN n - x > 0 AND i = 999 THEN NULL
                 ELSE (CASE WHEN x = 0 THEN 0 ELSE x * ln(p) END) + (CASE WHEN n - x = 0 THEN 0 ELSE (n - x) * ln(q) END) END AS ll
  FROM g
), e AS (SELECT *, coalesce(exp(ll - max(ll) OVER (PARTITION BY n, x)), 0) AS rel FROM l),
prof AS (SELECT n, x, i::INTEGER AS i, p, rel / sum(rel) OVER (PARTITION BY n, x) AS mass FROM e)
"""

LIKELIHOOD_PROFILE_SQL = _PROFILE_SQL + "SELECT n, x, i, p, mass FROM prof"

LIKELIHOOD_ESTIMATES_SQL = _PROFILE_SQL + """
SELECT n, x, first(p ORDER BY mass DESC, i) AS most_likely, sum(p * mass) AS expected FROM prof GROUP BY n, x
"""

PROPORTION_CI_LIKELIHOOD_SQL = _PROFILE_SQL + """, kept AS (
  SELECT * FROM (
    SELECT *, coalesce(sum(mass) OVER (PARTITION BY n, x ORDER BY mass DESC, i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
    FROM prof
  ) WHERE before < 0.95
), iv AS (SELECT n, x, min(p) AS lo, max(p) AS hi, sum(mass) AS mass FROM kept GROUP BY n, x)
SELECT u.unit_id, iv.lo, iv.hi, iv.mass FROM u JOIN iv USING (n, x)
"""

RATE_SUMMARY_SQL = _VALID_ROWS_SQL + """
SELECT study_id, count(DISTINCT unit_id)::BIGINT AS units, sum(n)::BIGINT AS trials, sum(x)::BIGINT AS successes,
       sum(x) / sum(n) AS pooled_rate, avg(x / n) AS mean_rate
FROM su GROUP BY study_id
"""

_PRIOR_GRID_SQL = _VALID_ROWS_SQL + """, grid AS (
  SELECT ia, ib, 1.0::DOUBLE + (ia + 0.5::DOUBLE) * 0.25::DOUBLE AS a, 1.0::DOUBLE + (ib + 0.5::DOUBLE) * 0.25::DOUBLE AS b
  FROM range(56) t1(ia), range(56) t2(ib)
), tr AS (SELECT study_id, n, x, count(*) AS c FROM su GROUP BY study_id, n, x),
lw AS (
  SELECT study_id, ia, ib, a, b,
         sum(c * (lgamma(a + x) + lgamma(b + n - x) - lgamma(a + b + n) - lgamma(a) - lgamma(b) + lgamma(a + b))) AS logw
  FROM tr, grid GROUP BY study_id, ia, ib, a, b
), e AS (SELECT *, exp(logw - max(logw) OVER (PARTITION BY study_id)) AS rel FROM lw),
nw AS (SELECT *, rel / sum(rel) OVER (PARTITION BY study_id) AS w FROM e)
"""

FIT_RATE_PRIOR_SQL = _PRIOR_GRID_SQL + """, fit AS (
  SELECT study_id, sum(w * a) AS a_mean, sum(w * b) AS b_mean,
         sum(CASE WHEN ia IN (0, 55) OR ib IN (0, 55) THEN w ELSE 0 END) AS edge_mass
  FROM nw GROUP BY study_id
), cnt AS (SELECT study_id, count(DISTINCT unit_id)::BIGINT AS units FROM su GROUP BY study_id)
SELECT study_id, units, a_mean, b_mean, edge_mass FROM fit JOIN cnt USING (study_id)
"""

SHRINK_RATES_SQL = _PRIOR_GRID_SQL + """
SELECT su.unit_id, su.n, su.x / su.n AS raw_rate, sum(nw.w * (nw.a + su.x) / (nw.a + nw.b + su.n)) AS shrunk_rate
FROM su JOIN nw USING (study_id) GROUP BY su.study_id, su.unit_id, su.n, su.x
"""

RATE_PRIOR_FIT_SQL = _PRIOR_GRID_SQL + """, fit AS (SELECT study_id, sum(w * a) AS am, sum(w * b) AS bm FROM nw GROUP BY study_id),
r AS (SELECT study_id, x / n AS rate FROM su),
bounds AS (SELECT study_id, min(rate) AS lo, max(rate) AS hi, count(*) AS nu FROM r GROUP BY study_id),
binned AS (
  SELECT r.study_id, CASE WHEN b.hi = b.lo THEN 1 ELSE least(floor((r.rate - b.lo) / (b.hi - b.lo) * 10) + 1, 10) END AS bin
  FROM r JOIN bounds b USING (study_id)
), counts AS (SELECT study_id, bin, count(*) AS c FROM binned GROUP BY ALL),
allbins AS (SELECT b.*, g.bin FROM bounds b, range(1, 11) g(bin) WHERE b.hi > b.lo OR g.bin = 1),
h AS (
  SELECT a.study_id, a.bin, CASE WHEN a.hi = a.lo THEN a.lo ELSE a.lo + (a.bin - 0.5) * ((a.hi - a.lo) / 10) END AS centre,
         coalesce(c.c, 0)::BIGINT AS units, a.nu, a.hi, a.lo
  FROM allbins a LEFT JOIN counts c USING (study_id, bin)
)
SELECT h.study_id, h.bin::INTEGER AS bin, h.centre, h.units,
       CASE WHEN h.hi > h.lo THEN h.units / (h.nu * ((h.hi - h.lo) / 10)) END AS density,
       CASE WHEN h.centre > 0 AND h.centre < 1
            THEN exp((f.am - 1) * ln(h.centre) + (f.bm - 1) * ln(1 - h.centre) - (lgamma(f.am) + lgamma(f.bm) - lgamma(f.am + f.bm)))
            WHEN h.centre = 0 AND f.am > 1 THEN 0.0 WHEN h.centre = 1 AND f.bm > 1 THEN 0.0
            WHEN h.centre = 0 AND f.am = 1 THEN exp(-(lgamma(f.am) + lgamma(f.bm) - lgamma(f.am + f.bm)))
            WHEN h.centre = 1 AND f.bm = 1 THEN exp(-(lgamma(f.am) + lgamma(f.bm) - lgamma(f.am + f.bm))) END AS beta_density
FROM h JOIN fit f USING (study_id)
"""

RATE_SHRINKAGE_JOB_SQL = _PRIOR_GRID_SQL + """, fit AS (SELECT study_id, sum(w * a) AS a_mean, sum(w * b) AS b_mean FROM nw GROUP BY study_id)
SELECT su.study_id, su.unit_id, su.n, su.x, su.x / su.n AS raw_rate, any_value(fit.a_mean) AS a_mean, any_value(fit.b_mean) AS b_mean,
       sum(nw.w * (nw.a + su.x) / (nw.a + nw.b + su.n)) AS shrunk_rate
FROM su JOIN nw USING (study_id) JOIN fit USING (study_id)
GROUP BY su.study_id, su.unit_id, su.n, su.x
"""
