"""Single change point in a Poisson count series, by exact enumeration.

For a series of N periods with counts c_t, a switch at s means rate e before s
and l from s on, with Exponential(1) priors on both rates and a uniform prior
on s.  Integrating the rates out gives, with S the counts before s, T the
total and r = 1:

    log w(s) = lnG(S+1) - (S+1) ln(s+r) + lnG(T-S+1) - (T-S+1) ln(N-s+r)

normalised over s = 0..N-1.  The posterior rates are weighted means of
(S+1)/(s+r) and (T-S+1)/(N-s+r).  Counts are aggregated per period first; the
windows then run over one row per period of a series (a calendar-bounded
size), never over raw events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkstats.functions.special import lgamma


def dense_counts(
    counts: DataFrame, series_keys: DataFrame, series: str, periods: int, t: str = "t", count: str = "events"
) -> DataFrame:
    """Every period 0..periods-1 of every series, missing periods counted 0."""
    grid = series_keys.select(series).distinct().select(
        series, F.explode(F.sequence(F.lit(0), F.lit(periods - 1))).alias(t)
    )
    c = counts.select(F.col(series).alias("_s"), F.col(t).alias("_t"), F.col(count).alias("_c"))
    joined = grid.join(c, on=grid[series].eqNullSafe(c["_s"]) & (grid[t] == c["_t"]), how="left")
    return joined.select(series, t, F.coalesce(F.col("_c"), F.lit(0)).cast("long").alias(count))


def switch_weights(dense: DataFrame, series: str, t: str = "t", count: str = "events", prior_rate: float = 1.0) -> DataFrame:
    """``series, s, before, total, periods, w``: posterior weight of a switch at each period.

    ``before`` is the count before period s (S), ``total`` the series total (T)
    and ``periods`` the series length (N).
    """
    w_all = Window.partitionBy(series)
    w_before = Window.partitionBy(series).orderBy(t).rowsBetween(Window.unboundedPreceding, -1)
    base = dense.select(
        series,
        F.col(t).alias("s"),
        F.coalesce(F.sum(count).over(w_before), F.lit(0)).cast("double").alias("before"),
        F.sum(count).over(w_all).cast("double").alias("total"),
        F.count(F.lit(1)).over(w_all).cast("double").alias("periods"),
    )
    s, S, T, N = F.col("s"), F.col("before"), F.col("total"), F.col("periods")
    r = float(prior_rate)
    logw = lgamma(S + 1.0) - (S + 1.0) * F.log(s + r) + lgamma(T - S + 1.0) - (T - S + 1.0) * F.log(N - s + r)
    rel = F.exp(F.col("_logw") - F.max("_logw").over(w_all))
    return (
        base.withColumn("_logw", logw)
        .withColumn("_rel", rel)
        .withColumn("w", F.col("_rel") / F.sum("_rel").over(w_all))
        .drop("_logw", "_rel")
    )


def switch_summary(weights: DataFrame, series: str, prior_rate: float = 1.0) -> DataFrame:
    """``series, periods, total, s_mode, s_prob, s_mean, early_rate, late_rate``."""
    s, S, T, N, w = F.col("s"), F.col("before"), F.col("total"), F.col("periods"), F.col("w")
    r = float(prior_rate)
    return weights.groupBy(series).agg(
        F.first("periods").cast("int").alias("periods"),
        F.first("total").cast("long").alias("total"),
        F.max_by("s", F.struct(w, -s)).cast("int").alias("s_mode"),
        F.max(w).alias("s_prob"),
        F.sum(w * s).alias("s_mean"),
        F.sum(w * (S + 1.0) / (s + r)).alias("early_rate"),
        F.sum(w * (T - S + 1.0) / (N - s + r)).alias("late_rate"),
    )


def poisson_switchpoint(dense: DataFrame, series: str, t: str = "t", count: str = "events", prior_rate: float = 1.0) -> DataFrame:
    """Posterior summary of one rate switch per series of dense period counts."""
    return switch_summary(switch_weights(dense, series, t, count, prior_rate), series, prior_rate)


def step_rate(dense: DataFrame, summary: DataFrame, series: str, t: str = "t") -> DataFrame:
    """Each period with ``rate``: the early rate before the modal switch, the late rate from it on."""
    s = summary.select(F.col(series).alias("_s"), "s_mode", "early_rate", "late_rate")
    joined = dense.join(s, on=dense[series].eqNullSafe(s["_s"]), how="inner")
    return joined.withColumn(
        "rate", F.when(F.col(t) < F.col("s_mode"), F.col("early_rate")).otherwise(F.col("late_rate"))
    ).drop("_s", "s_mode", "early_rate", "late_rate")
