"""Jobs over animal traits (table ``species_traits``): derived measures, facets and line fits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkstats.operators import explore, regression
from sparkstats.sources import load_table

TABLE = "species_traits"


def _measures(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_table(spark, base_dir, TABLE)
    return t.select(
        "species_id", "vore", "conservation",
        explore.log_positive(F.col("bodywt")).alias("x"),
        explore.safe_ratio(F.col("sleep_rem"), F.col("sleep_total")).alias("y"),
    )


def derive_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per species: log body weight, REM share of sleep and the diet group."""
    m = _measures(spark, base_dir)
    return m.select("species_id", "x", "y", F.col("vore").alias("series"))


def facet_wrap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per diet group: species count and ranges of both measures."""
    return explore.facet_wrap(_measures(spark, base_dir), "vore")


def facet_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every conservation-status x diet-group panel, empty ones included."""
    return explore.facet_grid(_measures(spark, base_dir), "conservation", "vore")


def _brain_points(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_table(spark, base_dir, TABLE).filter((F.col("bodywt") > 0) & (F.col("brainwt") > 0))
    return t.select("vore", F.log("bodywt").alias("x"), F.log("brainwt").alias("y"))


def ols_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares intercept and slope of log brain weight on log body weight per diet group."""
    return regression.ols(regression.line_stats(_brain_points(spark, base_dir), ["vore"]), ["vore"])


def bayes_linear_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posterior means of the Bayesian line of log brain on log body weight per diet group."""
    return regression.bayes_linear_fit(regression.line_stats(_brain_points(spark, base_dir), ["vore"]), ["vore"])


def regression_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posterior band of the fitted line at ten x points per diet group."""
    post = regression.bayes_line_posterior(regression.line_stats(_brain_points(spark, base_dir), ["vore"]), ["vore"])
    return regression.regression_band(post, ["vore"])


# ---------------------------------------------------------------- equivalent SQL (DuckDB)

_MEASURES_SQL = """
WITH m AS (
  SELECT species_id, vore, conservation, CASE WHEN bodywt > 0 THEN ln(bodywt) END AS x,
         CASE WHEN sleep_total <> 0 THEN sleep_rem / sleep_total END AS y
  FROM species_traits
)
"""

DERIVE_MEASURES_SQL = _MEASURES_SQL + "SELECT species_id, x, y, vore AS series FROM m"

FACET_WRAP_SQL = _MEASURES_SQL + """
SELECT vore, count(*)::BIGINT AS "rows", min(x) AS x_min, max(x) AS x_max, min(y) AS y_min, max(y) AS y_max FROM m GROUP BY vore
"""

FACET_GRID_SQL = _MEASURES_SQL + """, p AS (
  SELECT conservation, vore, count(*) AS c, min(x) AS x_min, max(x) AS x_max, min(y) AS y_min, max(y) AS y_max FROM m GROUP BY ALL
), g AS (SELECT c1.conservation, v1.vore FROM (SELECT DISTINCT conservation FROM m) c1 CROSS JOIN (SELECT DISTINCT vore FROM m) v1)
SELECT g.conservation, g.vore, coalesce(p.c, 0)::BIGINT AS "rows", p.x_min, p.x_max, p.y_min, p.y_max
FROM g LEFT JOIN p ON g.conservation IS NOT DISTINCT FROM p.conservation AND g.vore IS NOT DISTINCT FROM p.vore
"""

OLS_BY_GROUP_SQL = """
WITH pts AS (SELECT vore, ln(bodywt) AS x, ln(brainwt) AS y FROM species_traits WHERE bodywt > 0 AND brainwt > 0),
s AS (SELECT vore, count(*) AS n, avg(x) AS xb, avg(y) AS yb, regr_sxx(y, x) AS sxx, regr_sxy(y, x) AS sxy FROM pts GROUP BY vore)
SELECT vore, n::BIGINT AS n, CASE WHEN n >= 2 AND sxx > 0 THEN yb - sxy / sxx * xb END AS intercept,
       CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS slope
FROM s
"""
