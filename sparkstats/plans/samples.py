"""Interval jobs over numeric samples (table ``measurements``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkstats.operators import intervals
from sparkstats.sources import load_table
from sparkstats.sources.storage import run_dir, stored

TABLE = "measurements"


def _stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return intervals.sample_stats(load_table(spark, base_dir, TABLE), carry=("true_mean",))


def sample_moments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean and population deviation of each sample's non-null values."""
    return _stats(spark, base_dir).select("sample_id", "n", "mean", "sd_pop")


def mean_ci_z(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normal-approximation 95% interval of each sample's mean (population deviation)."""
    return intervals.mean_ci_z(_stats(spark, base_dir))


def mean_ci_t(spark: SparkSession, base_dir: str) -> DataFrame:
    """Student-t 95% interval of each sample's mean with the population deviation."""
    return intervals.mean_ci_t(_stats(spark, base_dir))


def normal_posterior(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posterior 95% intervals of each sample's mean and deviation."""
    return intervals.normal_posterior(_stats(spark, base_dir))


def interval_coverage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of samples whose 95% mean interval holds the known true mean, per method."""
    stats = stored(_stats(spark, base_dir), "interval_coverage_job")
    z = intervals.mean_ci_z(stats).select("sample_id", F.lit("z").alias("method"), "lo", "hi")
    t = intervals.mean_ci_t(stats).select("sample_id", F.lit("t").alias("method"), "lo", "hi")
    b = intervals.normal_posterior(stats).select(
        "sample_id", F.lit("bayes").alias("method"), F.col("mu_lo").alias("lo"), F.col("mu_hi").alias("hi")
    )
    return intervals.interval_coverage(z.unionByName(t).unionByName(b), stats.select("sample_id", "true_mean"))


def rate_coverage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of samples whose 95% interval for a proportion holds the true rate, per method.

    Values spread evenly around their sample's true mean, so the share of values above it is one half in truth.
    """
    rows = load_table(spark, base_dir, TABLE).dropDuplicates(["sample_id", "seq"])
    used = rows.filter(F.col("value").isNotNull() & ~F.isnan("value") & (F.col("value") != F.col("true_mean")))
    counts = used.groupBy("sample_id").agg(F.count("*").alias("n"), F.count_if(F.col("value") > F.col("true_mean")).alias("x"))
    path = run_dir(spark, "rate_coverage_job")
    counts.write.parquet(path)  # five methods read it
    bounds = intervals.compare_intervals(spark.read.parquet(path), key="sample_id")
    covered = F.count_if((F.col("lo") <= 0.5) & (F.col("hi") >= 0.5))
    found = bounds.groupBy("method").agg(F.count("*").alias("samples"), covered.alias("covered"))
    methods = spark.createDataFrame([(m,) for m in ("normal", "t", "likelihood", "bayes", "exact")], "method string")
    counted = methods.join(F.broadcast(found), "method", "left").fillna(0, ["samples", "covered"])
    return counted.withColumn("coverage", F.when(F.col("samples") > 0, F.col("covered") / F.col("samples")))


# ---------------------------------------------------------------- equivalent SQL (DuckDB)

_SAMPLE_STATS_SQL = """
WITH d AS (SELECT sample_id, seq, any_value(value) AS value FROM measurements GROUP BY sample_id, seq),
s AS (SELECT sample_id, count(value)::BIGINT AS n, avg(value) AS mean, stddev_pop(value) AS sd_pop FROM d GROUP BY sample_id)
"""

SAMPLE_MOMENTS_SQL = _SAMPLE_STATS_SQL + "SELECT sample_id, n, mean, sd_pop FROM s"

MEAN_CI_Z_SQL = _SAMPLE_STATS_SQL + """
SELECT sample_id, n,
       CASE WHEN n > 0 AND sd_pop > 0 THEN mean - 1.959964 * sd_pop / sqrt(n) END AS lo,
       CASE WHEN n > 0 AND sd_pop > 0 THEN mean + 1.959964 * sd_pop / sqrt(n) END AS hi
FROM s
"""
