"""Rate, shrinkage, change-point and trend jobs over the click log's sites, hours and buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkstats.functions import udfs
from sparkstats.functions.time import yymmddhh_hour_index
from sparkstats.operators import clicks, intervals, shrinkage, smoothing, switchpoint
from sparkstats.sources import load_table
from sparkstats.sources.storage import stored

TABLE = "ad_impressions"
# The click log's span: 14 days of hours from this first hour.
FIRST_HOUR = "26030100"
HOURS = 336
# First and last days of its two weeks.
FIRST_WEEK, SECOND_WEEK = ("260301", "260307"), ("260308", "260314")


def _valid(spark: SparkSession, base_dir: str) -> DataFrame:
    return clicks.valid_clicks(load_table(spark, base_dir, TABLE))


def _site_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _valid(spark, base_dir).groupBy("site_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").cast("long").alias("x")
    )


def site_click_rate_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site: impressions, clicks, rate and the flat-prior 95% narrowest interval."""
    return intervals.with_beta_posterior(_site_counts(spark, base_dir)).select(
        "site_id", F.col("n").alias("impressions"), F.col("x").alias("clicks"), (F.col("x") / F.col("n")).alias("rate"), "lo", "hi"
    )


def site_rate_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site: valid impressions and clicks of the log's two weeks, the change of the click rate, and how probable a real rise is.

    The probability is that of the second week's rate being above the first's, when all rates are equally likely beforehand.
    """
    day = F.substring("hour", 1, 6)
    weeks = [day.between(*week) for week in (FIRST_WEEK, SECOND_WEEK)]
    counts = [F.count_if(w).alias(f"n{i}") for i, w in enumerate(weeks, 1)] + [F.count_if(w & (F.col("label") == 1)).alias(f"x{i}") for i, w in enumerate(weeks, 1)]
    sites = _valid(spark, base_dir).filter(weeks[0] | weeks[1]).groupBy("site_id").agg(*counts)
    n1, x1, n2, x2 = (F.col(c) for c in ("n1", "x1", "n2", "x2"))
    rise = udfs.beta_rise(*[c.cast("double") for c in (x1 + 1, n1 - x1 + 1, x2 + 1, n2 - x2 + 1)])
    return sites.select("site_id", "n1", "x1", "n2", "x2", (F.try_divide(x2, n2) - F.try_divide(x1, n1)).alias("change"), rise.alias("rise_probability"))


def site_click_shrinkage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every site's click rate shrunk toward one Beta prior fitted across all sites."""
    sites = _site_counts(spark, base_dir).withColumn("_scope", F.lit(0))
    out = shrinkage.shrink_rates(sites, by=["_scope"])
    return out.select("site_id", "n", "raw_rate", "shrunk_rate")


def _hourly_counts(spark: SparkSession, base_dir: str, by: list[str]) -> DataFrame:
    """``by..., t, impressions, clicks`` per hour of the span.

    Valid rows are first counted per raw hour text (partial aggregation), so
    the text is parsed once per distinct hour rather than once per row;
    hours outside the span are skipped.
    """
    per_text = _valid(spark, base_dir).groupBy(*by, "hour").agg(
        F.count(F.lit(1)).alias("impressions"), F.sum("label").cast("long").alias("clicks")
    )
    timed = per_text.withColumn("t", yymmddhh_hour_index(F.col("hour"), FIRST_HOUR)).filter((F.col("t") >= 0) & (F.col("t") < HOURS))
    return timed.groupBy(*by, F.col("t").cast("int").alias("t")).agg(
        F.sum("impressions").cast("long").alias("impressions"), F.sum("clicks").cast("long").alias("clicks")
    )


def hourly_click_switchpoint(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site category: posterior of the hour at which the hourly click rate switches.

    A category whose valid rows all lie outside the span has no clicks in any hour.
    """
    counts = _hourly_counts(spark, base_dir, ["site_category"]).select("site_category", "t", F.col("clicks").alias("events"))
    categories = _valid(spark, base_dir).select("site_category").distinct()
    dense = switchpoint.dense_counts(counts, categories, "site_category", HOURS)
    summary = switchpoint.poisson_switchpoint(dense, "site_category")
    return summary.select("site_category", "total", "s_mode", "s_prob", "s_mean", "early_rate", "late_rate")


def hourly_ctr_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """LOESS trend of the hourly click-through rate over the hours that have valid rows."""
    rates = _hourly_counts(spark, base_dir, []).withColumn("ctr", F.col("clicks") / F.col("impressions")).withColumn("_scope", F.lit(0))
    per_hour = stored(rates, "hourly_ctr_trend")
    fitted = smoothing.loess(per_hour, by=["_scope"], t="t", y="ctr", span=0.75, band=False)
    return fitted.join(per_hour.select("t", "impressions"), on="t").select(
        F.col("t").cast("int").alias("t"), "impressions", "ctr", "fitted"
    )


def bucket_rate_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hash bucket: valid rows, clicks and the likelihood-based 95% interval of its rate."""
    hashed = clicks.hash_features(load_table(spark, base_dir, TABLE), keep=())
    per_bucket = hashed.select(F.explode("buckets").alias("bucket"), "label").groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").cast("long").alias("x")
    )
    return intervals.with_likelihood_interval(per_bucket).select("bucket", "n", "x", "lo", "hi")


# ---------------------------------------------------------------- equivalent SQL (DuckDB)

SITE_CLICK_SHRINKAGE_SQL = """
WITH su AS (
  SELECT site_id, count(*) AS n, sum(CAST(click AS BIGINT)) AS x FROM ad_impressions WHERE click IN ('0', '1') GROUP BY site_id
), grid AS (
  SELECT ia, ib, 1.0::DOUBLE + (ia + 0.5::DOUBLE) * 0.25::DOUBLE AS a, 1.0::DOUBLE + (ib + 0.5::DOUBLE) * 0.25::DOUBLE AS b
  FROM range(56) t1(ia), range(56) t2(ib)
), tr AS (SELECT n, x, count(*) AS c FROM su GROUP BY n, x),
lw AS (
  SELECT ia, ib, a, b, sum(c * (lgamma(a + x) + lgamma(b + n - x) - lgamma(a + b + n) - lgamma(a) - lgamma(b) + lgamma(a + b))) AS logw
  FROM tr, grid GROUP BY ia, ib, a, b
), e AS (SELECT *, exp(logw - max(logw) OVER ()) AS rel FROM lw),
nw AS (SELECT *, rel / sum(rel) OVER () AS w FROM e)
SELECT su.site_id, su.n::BIGINT AS n, su.x / su.n AS raw_rate, sum(nw.w * (nw.a + su.x) / (nw.a + nw.b + su.n)) AS shrunk_rate
FROM su, nw GROUP BY su.site_id, su.n, su.x
"""

HOURLY_CLICK_SWITCHPOINT_SQL = """
WITH v AS (
  SELECT site_category, CAST(click AS BIGINT) AS y,
         date_diff('hour', TIMESTAMP '2026-03-01 00:00:00', try_strptime(hour, '%y%m%d%H')) AS t
  FROM ad_impressions WHERE click IN ('0', '1') AND length(hour) = 8
), inspan AS (SELECT * FROM v WHERE t BETWEEN 0 AND 335),
cats AS (SELECT DISTINCT site_category FROM inspan),
c AS (SELECT site_category, t, sum(y) AS events FROM inspan GROUP BY ALL),
dense AS (
  SELECT k.site_category, r.t, coalesce(c.events, 0)::BIGINT AS events
  FROM cats k CROSS JOIN range(336) r(t) LEFT JOIN c ON c.site_category IS NOT DISTINCT FROM k.site_category AND c.t = r.t
), pre AS (
  SELECT site_category, t AS sw,
         coalesce(sum(events) OVER (PARTITION BY site_category ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::DOUBLE AS sb,
         sum(events) OVER (PARTITION BY site_category)::DOUBLE AS tot, 336.0::DOUBLE AS np
  FROM dense
), lw AS (SELECT *, lgamma(sb + 1) - (sb + 1) * ln(sw + 1) + lgamma(tot - sb + 1) - (tot - sb + 1) * ln(np - sw + 1) AS logw FROM pre),
e AS (SELECT *, exp(logw - max(logw) OVER (PARTITION BY site_category)) AS rel FROM lw),
w AS (SELECT *, rel / sum(rel) OVER (PARTITION BY site_category) AS w FROM e)
SELECT site_category, max(tot)::BIGINT AS total, first(sw ORDER BY w DESC, sw)::INTEGER AS s_mode, max(w) AS s_prob,
       sum(w * sw) AS s_mean, sum(w * (sb + 1) / (sw + 1)) AS early_rate, sum(w * (tot - sb + 1) / (np - sw + 1)) AS late_rate
FROM w GROUP BY site_category
"""


def _bucket_rate_intervals_sql() -> str:
    from sparkstats.plans.clicks import _FEATURE_LIST_SQL, _bucket_sql

    return f"""
WITH rows_ AS (
  SELECT row_number() OVER () AS rid, CAST(click AS DOUBLE) AS label, {_FEATURE_LIST_SQL} AS f FROM ad_impressions WHERE click IN ('0', '1')
), cells AS (SELECT rid, label, unnest(range(10)) AS pos, unnest(f) AS val FROM rows_),
sets AS (SELECT DISTINCT rid, label, {_bucket_sql('val', 'pos')} AS bucket FROM cells),
u AS (SELECT bucket, count(*)::BIGINT AS n, sum(label)::BIGINT AS x FROM sets GROUP BY bucket),
pairs AS (SELECT DISTINCT n, x FROM u),
g AS (SELECT n, x, i, i::DOUBLE / 999.0 AS p, (999 - i)::DOUBLE / 999.0 AS q FROM pairs, range(1000) r(i)),
l AS (
  SELECT *, CASE WHEN x > 0 AND i = 0 THEN NULL WHEN n - x > 0 AND i = 999 THEN NULL
                 ELSE (CASE WHEN x = 0 THEN 0 ELSE x * ln(p) END) + (CASE WHEN n - x = 0 THEN 0 ELSE (n - x) * ln(q) END) END AS ll
  FROM g
), e AS (SELECT *, coalesce(exp(ll - max(ll) OVER (PARTITION BY n, x)), 0) AS rel FROM l),
prof AS (SELECT n, x, i, p, rel / sum(rel) OVER (PARTITION BY n, x) AS mass FROM e),
kept AS (
  SELECT * FROM (
    SELECT *, coalesce(sum(mass) OVER (PARTITION BY n, x ORDER BY mass DESC, i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
    FROM prof
  ) WHERE before < 0.95
), iv AS (SELECT n, x, min(p) AS lo, max(p) AS hi FROM kept GROUP BY n, x)
SELECT u.bucket::INTEGER AS bucket, u.n, u.x, iv.lo, iv.hi FROM u JOIN iv USING (n, x)
"""


BUCKET_RATE_INTERVALS_SQL = _bucket_rate_intervals_sql()

HOURLY_CTR_TREND_SQL = """
WITH v AS (
  SELECT CAST(click AS DOUBLE) AS y, date_diff('hour', TIMESTAMP '2026-03-01 00:00:00', try_strptime(hour, '%y%m%d%H')) AS t
  FROM ad_impressions WHERE click IN ('0', '1') AND length(hour) = 8
), h AS (SELECT t, count(*)::BIGINT AS impressions, sum(y) / count(*) AS ctr FROM v WHERE t BETWEEN 0 AND 335 GROUP BY t),
m AS (SELECT greatest(floor(count(*) * 0.75), 1) AS q FROM h),
pairs AS (
  SELECT a.t AS t0, b.t, b.ctr AS y, abs(b.t - a.t)::DOUBLE AS d,
         row_number() OVER (PARTITION BY a.t ORDER BY abs(b.t - a.t), b.t) AS rk
  FROM h a, h b
), near AS (SELECT pairs.* FROM pairs, m WHERE rk <= m.q),
dd AS (SELECT t0, max(d) AS dmax FROM near GROUP BY t0),
wv AS (
  SELECT n.t0, n.y,
         pow(1 - pow(CASE WHEN dd.dmax > 0 THEN n.d / dd.dmax ELSE 0 END, 3), 3) AS w,
         CASE WHEN dd.dmax > 0 THEN (n.t - n.t0) / dd.dmax ELSE 0 END AS v
  FROM near n JOIN dd USING (t0)
), mo AS (
  SELECT t0, sum(w) AS s0, sum(w * v) AS s1, sum(w * v * v) AS s2, sum(w * v * v * v) AS s3, sum(w * v * v * v * v) AS s4,
         sum(w * y) AS u0, sum(w * v * y) AS u1, sum(w * v * v * y) AS u2
  FROM wv GROUP BY t0
), sol AS (
  SELECT t0, u0, u1, u2, s2 * s4 - s3 * s3 AS c0, s2 * s3 - s1 * s4 AS c1, s1 * s3 - s2 * s2 AS c2,
         s0 * (s2 * s4 - s3 * s3) + s1 * (s2 * s3 - s1 * s4) + s2 * (s1 * s3 - s2 * s2) AS det, s0 FROM mo
)
SELECT h.t::INTEGER AS t, h.impressions, h.ctr,
       CASE WHEN abs(sol.det) > 1e-12 * greatest(abs(sol.s0 * sol.c0), 1e-300) THEN (sol.c0 * sol.u0 + sol.c1 * sol.u1 + sol.c2 * sol.u2) / sol.det END AS fitted
FROM h JOIN sol ON sol.t0 = h.t
"""
