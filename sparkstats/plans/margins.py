"""Ordered jobs over daily campaign margins (table ``margin_days``).

``(campaign_id, day)`` is unique, so a campaign holds at most one row per
day of its span; per-campaign windows stay bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkstats.operators import sequences
from sparkstats.sources import load_table

TABLE = "margin_days"
# Threshold of the mean daily margin, in cents.
K_CENTS = 0


def _margins(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, TABLE)


def _known(spark: SparkSession, base_dir: str) -> DataFrame:
    return _margins(spark, base_dir).filter(F.col("margin_cents").isNotNull())


def longest_run_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per campaign: the longest stretch of consecutive days with mean margin >= k cents."""
    return sequences.longest_run_at_least(
        _known(spark, base_dir), ["campaign_id"], "day", "margin_cents", K_CENTS, label="start_day"
    )


def prefix_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running sum of margin - k per campaign, after a leading zero, in day order."""
    return sequences.prefix_sum(_known(spark, base_dir), ["campaign_id"], "day", "margin_cents", K_CENTS)


def running_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running maximum of the daily margin per campaign in day order."""
    return sequences.running_max(_known(spark, base_dir), ["campaign_id"], "day", "margin_cents").select(
        "campaign_id", "day", "running_max"
    )


def sort_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """All margins by campaign ascending, margin descending (nulls last), day ascending."""
    return sequences.sort_rows(
        _margins(spark, base_dir).select("campaign_id", "day", "margin_cents"),
        [F.col("campaign_id").asc(), F.col("margin_cents").desc_nulls_last(), F.col("day").asc()],
    )


def head_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 100 margin rows in (campaign, day) order."""
    return sequences.head_rows(
        _margins(spark, base_dir).select("campaign_id", "day", "margin_cents"),
        [F.col("campaign_id").asc(), F.col("day").asc()], 100,
    )


def argmax_row(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each campaign's day of highest margin, the earliest on ties."""
    return sequences.argmax_row(_known(spark, base_dir), ["campaign_id"], "day", "margin_cents")


# ---------------------------------------------------------------- equivalent SQL (DuckDB)

_KNOWN_SQL = """
WITH k AS (SELECT campaign_id, day, margin_cents FROM margin_days WHERE margin_cents IS NOT NULL),
pos AS (SELECT campaign_id, day, margin_cents, row_number() OVER (PARTITION BY campaign_id ORDER BY day) AS rn FROM k),
pre AS (
  SELECT campaign_id, 0::BIGINT AS position, 0::BIGINT AS prefix FROM (SELECT DISTINCT campaign_id FROM k)
  UNION ALL
  SELECT campaign_id, rn::BIGINT, sum(margin_cents - 0) OVER (PARTITION BY campaign_id ORDER BY day ROWS UNBOUNDED PRECEDING)::BIGINT FROM pos
)
"""

PREFIX_SUM_SQL = _KNOWN_SQL + "SELECT campaign_id, position, prefix FROM pre"

RUNNING_MAX_SQL = _KNOWN_SQL + """
SELECT campaign_id, day, max(margin_cents) OVER (PARTITION BY campaign_id ORDER BY day ROWS UNBOUNDED PRECEDING) AS running_max FROM k
"""

SORT_ROWS_SQL = "SELECT campaign_id, day, margin_cents FROM margin_days ORDER BY campaign_id, margin_cents DESC NULLS LAST, day"

HEAD_ROWS_SQL = "SELECT campaign_id, day, margin_cents FROM margin_days ORDER BY campaign_id, day LIMIT 100"

ARGMAX_ROW_SQL = _KNOWN_SQL + """
SELECT campaign_id, first(day ORDER BY margin_cents DESC, day) AS day, max(margin_cents) AS margin_cents FROM k GROUP BY campaign_id
"""

# All pairs (i, j) of prefix positions with P_j >= P_i: the brute-force definition of the longest run.
LONGEST_RUN_SQL = _KNOWN_SQL + """, pairs AS (
  SELECT a.campaign_id, a.position AS i, b.position AS j
  FROM pre a JOIN pre b ON a.campaign_id = b.campaign_id AND b.position > a.position AND b.prefix >= a.prefix
), best AS (SELECT campaign_id, first(i ORDER BY j - i DESC, i) AS start_pos, max(j - i) AS length FROM pairs GROUP BY campaign_id)
SELECT c.campaign_id, best.start_pos::BIGINT AS start_pos, pos.day AS start_day, coalesce(best.length, 0)::BIGINT AS length
FROM (SELECT DISTINCT campaign_id FROM k) c
LEFT JOIN best USING (campaign_id)
LEFT JOIN pos ON pos.campaign_id = c.campaign_id AND pos.rn - 1 = best.start_pos
"""
