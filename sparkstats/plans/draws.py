"""Jobs over posterior draws exported by a sampler (table ``posterior_draws``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkstats.operators import draws as ops
from sparkstats.sources import load_table
from sparkstats.sources.storage import run_dir, stored

TABLE = "posterior_draws"
CHAIN = list(ops.CHAIN)


def _kept(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.kept_draws(load_table(spark, base_dir, TABLE))


def thin_draws(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each chain's draws after dropping the first 10% and keeping every tenth."""
    return _kept(spark, base_dir).select("run_id", "param", "idx", "draw", "value")


def posterior_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of each chain's kept draws."""
    return ops.posterior_means(_kept(spark, base_dir))


def _kept_and_stats(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    kept = stored(_kept(spark, base_dir), "kept_draws")
    return kept, ops.chain_stats(kept)


def density_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten-bin density histogram of each chain's kept draws."""
    kept, stats = _kept_and_stats(spark, base_dir)
    return ops.density_histogram(kept, stats, bins=10)


def percentile_bins_1d(spark: SparkSession, base_dir: str) -> DataFrame:
    """200 bins per chain with cumulative percent from the emptiest bin to the fullest."""
    kept, stats = _kept_and_stats(spark, base_dir)
    return ops.percentile_bins_1d(kept, stats, bins=200)


def percentile_bins_2d(spark: SparkSession, base_dir: str) -> DataFrame:
    """Joint 20 x 20 histogram of each run's paired alpha and beta draws with credible regions."""
    kept = _kept(spark, base_dir).filter(F.col("idx") == 0)
    alpha = kept.filter(F.col("param") == "alpha").select("run_id", "draw", F.col("value").alias("x"))
    beta = kept.filter(F.col("param") == "beta").select("run_id", "draw", F.col("value").alias("y"))
    pairs = alpha.join(beta, on=["run_id", "draw"], how="inner")
    return ops.percentile_bins_2d(pairs, ["run_id"], "x", "y", bins=20)


def hpd_interval(spark: SparkSession, base_dir: str) -> DataFrame:
    """Narrowest 95% interval of each chain's kept draws."""
    kept, stats = _kept_and_stats(spark, base_dir)
    return ops.hpd_interval(ops.value_ranks(kept), stats)


def batch_means_error(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monte Carlo error of each chain's mean from 100 batch means."""
    kept, stats = _kept_and_stats(spark, base_dir)
    return ops.batch_means_error(kept, stats)


def draws_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, deviation, quantiles, narrowest interval and Monte Carlo error of each chain."""
    kept = stored(_kept(spark, base_dir), "draws_summary")
    return ops.draws_summary(kept)


def approx_draw_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 2.5/25/50/75/97.5% quantiles of every chain's draws, warm-up included."""
    return ops.approx_quantiles(load_table(spark, base_dir, TABLE), [0.025, 0.25, 0.5, 0.75, 0.975])


def chain_mixing_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lag-1 autocorrelation of each chain's kept draws, and the independent draws they are worth.

    Writes the autocorrelations up to lag 100, one row per chain and lag, below ``out_dir`` (a new run folder by default).
    """
    out = out_dir or run_dir(spark, "chain_mixing_job")
    ops.autocorrelations(_kept(spark, base_dir)).write.parquet(f"{out}/chains")
    chains = spark.read.parquet(f"{out}/chains")
    chains.select(*CHAIN, F.posexplode("lags").alias("lag", "autocorrelation")).write.parquet(f"{out}/autocorrelations")
    return chains.select(*CHAIN, "n", F.get("lags", F.lit(1)).alias("lag1"), "effective_draws")


def run_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spread of each parameter between sampler runs, compared with that within them."""
    return ops.run_agreement(_kept(spark, base_dir))


# ---------------------------------------------------------------- equivalent SQL (DuckDB)

_KEPT_SQL = """
WITH sz AS (SELECT run_id, param, idx, count(*) AS dn FROM posterior_draws GROUP BY run_id, param, idx),
aft AS (
  SELECT d.*, row_number() OVER (PARTITION BY d.run_id, d.param, d.idx ORDER BY d.draw) - 1 AS r
  FROM posterior_draws d JOIN sz USING (run_id, param, idx) WHERE d.draw >= floor(sz.dn * 0.1)
), kept AS (SELECT run_id, param, idx, draw, value, r // 10 AS k FROM aft WHERE r % 10 = 0),
st AS (SELECT run_id, param, idx, count(*) AS nn, min(value) AS lo, max(value) AS hi FROM kept GROUP BY run_id, param, idx)
"""

THIN_DRAWS_SQL = _KEPT_SQL + "SELECT run_id, param, idx, draw, value FROM kept"

POSTERIOR_MEANS_SQL = _KEPT_SQL + "SELECT run_id, param, idx, count(*)::BIGINT AS draws, avg(value) AS mean FROM kept GROUP BY run_id, param, idx"


def _histogram_sql(bins: int) -> str:
    return _KEPT_SQL + f""", binned AS (
  SELECT k.run_id, k.param, k.idx,
         CASE WHEN st.hi = st.lo THEN 1 ELSE least(floor((k.value - st.lo) / ((st.hi - st.lo) / {bins})) + 1, {bins}) END AS bin
  FROM kept k JOIN st USING (run_id, param, idx)
), counts AS (SELECT run_id, param, idx, bin, count(*) AS c FROM binned GROUP BY ALL),
allbins AS (
  SELECT st.*, r.b AS bin FROM st, range(1, {bins} + 1) r(b) WHERE st.hi > st.lo OR r.b = 1
), hist AS (
  SELECT a.run_id, a.param, a.idx, a.bin::INTEGER AS bin,
         CASE WHEN a.hi = a.lo THEN a.lo ELSE a.lo + (a.bin - 0.5) * ((a.hi - a.lo) / {bins}) END AS centre,
         coalesce(c.c, 0)::BIGINT AS "count", a.nn, CASE WHEN a.hi > a.lo THEN (a.hi - a.lo) / {bins} END AS width
  FROM allbins a LEFT JOIN counts c USING (run_id, param, idx, bin)
)
"""


DENSITY_HISTOGRAM_SQL = _histogram_sql(10) + """
SELECT run_id, param, idx, bin, centre, "count", "count" / (nn * width) AS density FROM hist
"""

PERCENTILE_BINS_1D_SQL = _histogram_sql(200) + """
SELECT run_id, param, idx, bin, centre, "count",
       100.0 * sum("count") OVER (PARTITION BY run_id, param, idx ORDER BY "count", bin ROWS UNBOUNDED PRECEDING) / nn AS pct
FROM hist
"""

HPD_INTERVAL_SQL = _KEPT_SQL + """, ranked AS (
  SELECT run_id, param, idx, value, row_number() OVER (PARTITION BY run_id, param, idx ORDER BY value, draw) - 1 AS vr FROM kept
), pairs AS (
  SELECT a.run_id, a.param, a.idx, st.nn, a.vr, a.value AS lo, b.value AS hi
  FROM ranked a JOIN st USING (run_id, param, idx)
  JOIN ranked b ON b.run_id = a.run_id AND b.param = a.param AND b.idx = a.idx AND b.vr = a.vr + floor(st.nn * 0.95)
)
SELECT run_id, param, idx, nn::BIGINT AS n, first(lo ORDER BY hi - lo, vr) AS lo, first(hi ORDER BY hi - lo, vr) AS hi
FROM pairs GROUP BY run_id, param, idx, nn
"""

BATCH_MEANS_ERROR_SQL = _KEPT_SQL + """, bm AS (
  SELECT k.run_id, k.param, k.idx, k.k // (st.nn // 100) AS batch, avg(k.value) AS m
  FROM kept k JOIN st USING (run_id, param, idx) WHERE st.nn >= 100 AND k.k // (st.nn // 100) < 100 GROUP BY ALL
), err AS (SELECT run_id, param, idx, stddev_pop(m) / 10.0 AS mc_error FROM bm GROUP BY ALL)
SELECT st.run_id, st.param, st.idx, st.nn::BIGINT AS n, err.mc_error FROM st LEFT JOIN err USING (run_id, param, idx)
"""

DRAWS_SUMMARY_SQL = _KEPT_SQL + """, ranked AS (
  SELECT run_id, param, idx, value, row_number() OVER (PARTITION BY run_id, param, idx ORDER BY value, draw) - 1 AS vr FROM kept
), hpd AS (
  SELECT a.run_id, a.param, a.idx, first(a.value ORDER BY b.value - a.value, a.vr) AS hpd_lo, first(b.value ORDER BY b.value - a.value, a.vr) AS hpd_hi
  FROM ranked a JOIN st USING (run_id, param, idx)
  JOIN ranked b ON b.run_id = a.run_id AND b.param = a.param AND b.idx = a.idx AND b.vr = a.vr + floor(st.nn * 0.95)
  GROUP BY a.run_id, a.param, a.idx
), bm AS (
  SELECT k.run_id, k.param, k.idx, k.k // (st.nn // 100) AS batch, avg(k.value) AS m
  FROM kept k JOIN st USING (run_id, param, idx) WHERE st.nn >= 100 AND k.k // (st.nn // 100) < 100 GROUP BY ALL
), err AS (SELECT run_id, param, idx, stddev_pop(m) / 10.0 AS mc_error FROM bm GROUP BY ALL),
mom AS (
  SELECT run_id, param, idx, count(*)::BIGINT AS n, avg(value) AS mean, stddev_pop(value) AS sd,
         quantile_cont(value, 0.025) AS q025, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q75, quantile_cont(value, 0.975) AS q975
  FROM kept GROUP BY run_id, param, idx
)
SELECT mom.*, hpd.hpd_lo, hpd.hpd_hi, err.mc_error
FROM mom LEFT JOIN hpd USING (run_id, param, idx) LEFT JOIN err USING (run_id, param, idx)
"""

PERCENTILE_BINS_2D_SQL = _KEPT_SQL + """, pairs AS (
  SELECT a.run_id, a.value AS x, b.value AS y
  FROM kept a JOIN kept b ON a.run_id = b.run_id AND a.draw = b.draw
  WHERE a.param = 'alpha' AND a.idx = 0 AND b.param = 'beta' AND b.idx = 0
), bounds AS (SELECT run_id, count(*) AS np, min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1 FROM pairs GROUP BY run_id),
binned AS (
  SELECT p.run_id,
         CASE WHEN b.x1 > b.x0 THEN least(floor((p.x - b.x0) / ((b.x1 - b.x0) / 20)) + 1, 20) ELSE 1 END AS xbin,
         CASE WHEN b.y1 > b.y0 THEN least(floor((p.y - b.y0) / ((b.y1 - b.y0) / 20)) + 1, 20) ELSE 1 END AS ybin
  FROM pairs p JOIN bounds b USING (run_id)
), counts AS (SELECT run_id, xbin, ybin, count(*) AS c FROM binned GROUP BY ALL),
cells AS (SELECT b.run_id, b.np, g // 20 + 1 AS xbin, g % 20 + 1 AS ybin FROM bounds b, range(400) r(g)),
full_ AS (SELECT cells.run_id, cells.np, cells.xbin, cells.ybin, coalesce(counts.c, 0)::BIGINT AS "count" FROM cells LEFT JOIN counts USING (run_id, xbin, ybin)),
pct AS (SELECT *, 100.0 * sum("count") OVER (PARTITION BY run_id ORDER BY "count", xbin, ybin ROWS UNBOUNDED PRECEDING) / np AS pct FROM full_)
SELECT run_id, xbin::INTEGER AS xbin, ybin::INTEGER AS ybin, "count", pct,
       CASE WHEN pct > 32.7 THEN 'inner' WHEN pct > 4.5 THEN 'outer' ELSE 'none' END AS region
FROM pct
"""

RUN_AGREEMENT_SQL = _KEPT_SQL + """, halves AS (
  SELECT run_id, param, idx, k >= nn - nn // 2 AS second, count(*) AS h, avg(value) AS m, CASE WHEN min(value) = max(value) THEN 0 ELSE var_samp(value) END AS v
  FROM kept JOIN st USING (run_id, param, idx)
  WHERE nn // 2 >= 2 AND (k < nn // 2 OR k >= nn - nn // 2) GROUP BY ALL
), spread AS (
  SELECT param, idx, count(DISTINCT run_id) AS runs, avg(h) AS h, avg(v) AS within, var_samp(m) AS between FROM halves GROUP BY ALL
)
SELECT e.param, e.idx, coalesce(runs, 0)::BIGINT AS runs, within, between,
       CASE WHEN within > 0 THEN sqrt(((h - 1) / h * within + between) / within) END AS r_hat
FROM (SELECT DISTINCT param, idx FROM posterior_draws) e LEFT JOIN spread USING (param, idx)
"""
