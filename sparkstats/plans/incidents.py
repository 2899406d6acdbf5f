"""Change-point and trend jobs over incident reports (table ``incidents``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkstats.functions.time import day_index, utc_day
from sparkstats.operators import smoothing, switchpoint
from sparkstats.sources import load_table
from sparkstats.sources.storage import run_dir

TABLE = "incidents"
# The year the daily series covers.
YEAR_START = "2026-01-01"
DAYS = 365


def daily_counts(incidents: DataFrame, start: str = YEAR_START, days: int = DAYS) -> DataFrame:
    """``series, day, t, events``: distinct incidents per series and UTC day, every day present.

    Rows without ``occurred_at`` or outside the period are skipped; days with
    no incident count 0.  Duplicates are removed on (series, t, incident_id)
    with partial aggregation, before the shuffle by series and day.
    """
    dated = incidents.filter(F.col("occurred_at").isNotNull()).select(
        "series", day_index(utc_day(F.col("occurred_at")), start).alias("t"), "incident_id"
    ).filter((F.col("t") >= 0) & (F.col("t") < days))
    counts = dated.groupBy("series", "t").agg(F.count_distinct("incident_id").alias("events"))
    dense = switchpoint.dense_counts(counts, incidents.select("series"), "series", days)
    return dense.withColumn("day", F.date_add(F.lit(start).cast("date"), F.col("t"))).select(
        "series", "day", F.col("t").cast("int").alias("t"), "events"
    )


def _daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_counts(load_table(spark, base_dir, TABLE))


def poisson_switchpoint(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per series: posterior of the day the daily incident rate switches, with both rates."""
    return switchpoint.poisson_switchpoint(_daily(spark, base_dir), "series")


def switchpoint_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily counts per series with the fitted one-switch step rate.

    Writes the posterior of each series' switch (``switches``) and the daily counts with their rates (``daily_rates``)
    below ``out_dir``, a new run folder by default, and returns the latter.
    """
    out = out_dir or run_dir(spark, "switchpoint_job")
    _daily(spark, base_dir).write.parquet(f"{out}/daily_counts")
    daily = spark.read.parquet(f"{out}/daily_counts")
    switchpoint.poisson_switchpoint(daily, "series").write.parquet(f"{out}/switches")
    rates = switchpoint.step_rate(daily, spark.read.parquet(f"{out}/switches"), "series")
    rates.select("series", "day", "t", "events", "rate").write.parquet(f"{out}/daily_rates")
    return spark.read.parquet(f"{out}/daily_rates")


def smooth_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """LOESS trend of daily incident counts per series with a 95% band."""
    daily = _daily(spark, base_dir)
    fitted = smoothing.loess(daily, by=["series"], t="t", y="events", span=0.75)
    return fitted.join(daily.select("series", "t", "day"), on=["series", "t"]).select(
        "series", "day", F.col("t").cast("int").alias("t"), F.col("events").cast("long").alias("events"), "fitted", "lo", "hi"
    )


# ---------------------------------------------------------------- equivalent SQL (DuckDB)

_DAILY_SQL = """
WITH d AS (
  SELECT series, (CAST(timezone('UTC', occurred_at) AS DATE) - DATE '2026-01-01') AS t, incident_id
  FROM incidents WHERE occurred_at IS NOT NULL
), c AS (SELECT series, t, count(DISTINCT incident_id) AS events FROM d WHERE t BETWEEN 0 AND 364 GROUP BY series, t),
s AS (SELECT DISTINCT series FROM incidents),
dense AS (
  SELECT s.series, r.t, coalesce(c.events, 0)::BIGINT AS events
  FROM s CROSS JOIN range(365) r(t) LEFT JOIN c ON c.series = s.series AND c.t = r.t
), pre AS (
  SELECT series, t AS sw, events,
         coalesce(sum(events) OVER (PARTITION BY series ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::DOUBLE AS sb,
         sum(events) OVER (PARTITION BY series)::DOUBLE AS tot, 365.0::DOUBLE AS np
  FROM dense
), lw AS (
  SELECT *, lgamma(sb + 1) - (sb + 1) * ln(sw + 1) + lgamma(tot - sb + 1) - (tot - sb + 1) * ln(np - sw + 1) AS logw FROM pre
), e AS (SELECT *, exp(logw - max(logw) OVER (PARTITION BY series)) AS rel FROM lw),
w AS (SELECT *, rel / sum(rel) OVER (PARTITION BY series) AS w FROM e),
summary AS (
  SELECT series, 365 AS periods, max(tot)::BIGINT AS total, first(sw ORDER BY w DESC, sw)::INTEGER AS s_mode, max(w) AS s_prob,
         sum(w * sw) AS s_mean, sum(w * (sb + 1) / (sw + 1)) AS early_rate, sum(w * (tot - sb + 1) / (np - sw + 1)) AS late_rate
  FROM w GROUP BY series
)
"""

POISSON_SWITCHPOINT_SQL = _DAILY_SQL + """
SELECT series, periods::INTEGER AS periods, total, s_mode, s_prob, s_mean, early_rate, late_rate FROM summary
"""

SWITCHPOINT_JOB_SQL = _DAILY_SQL + """
SELECT d.series, (DATE '2026-01-01' + d.t::INTEGER) AS day, d.t::INTEGER AS t, d.events,
       CASE WHEN d.t < s.s_mode THEN s.early_rate ELSE s.late_rate END AS rate
FROM dense d JOIN summary s USING (series)
"""

DAILY_INCIDENTS_ON_TIME_SQL = """
SELECT series, CAST(timezone('UTC', occurred_at) AS DATE) AS day, count(DISTINCT incident_id)::BIGINT AS events
FROM incidents
WHERE occurred_at IS NOT NULL AND reported_at - occurred_at <= INTERVAL 7 DAYS
GROUP BY ALL
"""


def late_reports(spark: SparkSession, base_dir: str, max_delay_days: int = 7) -> DataFrame:
    """Reports without an incident time, or filed more than ``max_delay_days`` after it.

    These are the rows the daily counts set aside; listing them lets a
    team follow up the sources that report late.
    """
    rows = load_table(spark, base_dir, TABLE)
    delay = F.col("reported_at") - F.col("occurred_at")
    late = F.col("occurred_at").isNull() | (delay > F.expr(f"INTERVAL {max_delay_days} DAYS"))
    return rows.filter(late).select("incident_id", "series", "occurred_at", "reported_at", "severity")


LATE_REPORTS_SQL = """
SELECT incident_id, series, timezone('UTC', occurred_at) AS occurred_at, timezone('UTC', reported_at) AS reported_at, severity
FROM incidents
WHERE occurred_at IS NULL OR reported_at - occurred_at > INTERVAL 7 DAYS
"""

SMOOTH_TREND_SQL = _DAILY_SQL + """, pairs AS (
  SELECT a.series, a.t AS t0, b.t, b.events::DOUBLE AS y, abs(b.t - a.t)::DOUBLE AS d,
         row_number() OVER (PARTITION BY a.series, a.t ORDER BY abs(b.t - a.t), b.t) AS rk
  FROM dense a JOIN dense b ON a.series = b.series
), near AS (SELECT * FROM pairs WHERE rk <= 273),
dd AS (SELECT series, t0, max(d) AS dmax FROM near GROUP BY series, t0),
wv AS (
  SELECT n.series, n.t0, n.y, pow(1 - pow(CASE WHEN dd.dmax > 0 THEN n.d / dd.dmax ELSE 0 END, 3), 3) AS w,
         CASE WHEN dd.dmax > 0 THEN (n.t - n.t0) / dd.dmax ELSE 0 END AS v
  FROM near n JOIN dd USING (series, t0)
), mo AS (
  SELECT series, t0, sum(w) AS s0, sum(w * v) AS s1, sum(w * v * v) AS s2, sum(w * v * v * v) AS s3, sum(w * v * v * v * v) AS s4,
         sum(w * y) AS u0, sum(w * v * y) AS u1, sum(w * v * v * y) AS u2,
         sum(w * w) AS q0, sum(w * w * v) AS q1, sum(w * w * v * v) AS q2, sum(w * w * v * v * v) AS q3, sum(w * w * v * v * v * v) AS q4
  FROM wv GROUP BY series, t0
), det AS (
  SELECT *, s0 * (s2 * s4 - s3 * s3) + s1 * (s2 * s3 - s1 * s4) + s2 * (s1 * s3 - s2 * s2) AS dt FROM mo
), coef AS (
  SELECT *, (s2 * s4 - s3 * s3) / dt AS c0, (s2 * s3 - s1 * s4) / dt AS c1, (s1 * s3 - s2 * s2) / dt AS c2 FROM det
), fit AS (
  SELECT c.series, c.t0 AS t, c.c0, c.c0 * c.u0 + c.c1 * c.u1 + c.c2 * c.u2 AS fitted,
         c.c0 * c.c0 * c.q0 + 2 * c.c0 * c.c1 * c.q1 + (2 * c.c0 * c.c2 + c.c1 * c.c1) * c.q2 + 2 * c.c1 * c.c2 * c.q3 + c.c2 * c.c2 * c.q4 AS ss
  FROM coef c
), band AS (
  SELECT f.*, d.events,
         sqrt(sum(pow(d.events - f.fitted, 2)) OVER (PARTITION BY f.series) / greatest(365 - sum(f.c0) OVER (PARTITION BY f.series), 1.0)) AS sigma
  FROM fit f JOIN dense d ON d.series = f.series AND d.t = f.t
)
SELECT series, (DATE '2026-01-01' + t::INTEGER) AS day, t::INTEGER AS t, events, fitted,
       fitted - 1.959964 * sigma * sqrt(greatest(ss, 0)) AS lo, fitted + 1.959964 * sigma * sqrt(greatest(ss, 0)) AS hi
FROM band
"""
