"""Jobs over raw CSV feed lines (table ``feed_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkstats.operators.clicks import CLICK_LOG_COLUMNS
from sparkstats.sources import feeds, load_table
from sparkstats.sources.storage import run_dir
from sparkstats.sources.text import numbered_lines

TABLE = "feed_lines"
# Placeholder device id searched for by the literal filter job.
PLACEHOLDER_DEVICE = "a99f214a"


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, TABLE)


def line_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines containing 'a' and lines containing 'b', counted in one scan of all lines."""
    return feeds.count_lines_with(_lines(spark, base_dir), {"lines_with_a": "a", "lines_with_b": "b"})


def filter_contains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed lines that contain the placeholder device id, case-sensitively."""
    return feeds.lines_with(_lines(spark, base_dir), PLACEHOLDER_DEVICE).select("file_name", "line_no", "line")


def parsed_feed(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Accepted click records and quarantined lines of the feed."""
    return feeds.parse_feed_lines(_lines(spark, base_dir), CLICK_LOG_COLUMNS)


def accepted_feed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Click records parsed from the feed lines, headers dropped in every file."""
    return parsed_feed(spark, base_dir)[0]


def quarantined_feed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Malformed feed lines with their file name and line number."""
    return parsed_feed(spark, base_dir)[1]


def feed_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Click records of all feed lines, written as a table beside the quarantined lines.

    Both are parsed anew from the current feed into a new run folder (or the new folder ``out_dir``), as ``kind=accepted`` and
    ``kind=quarantine`` below ``lines``, so a run that stopped halfway leaves nothing that a later one would lose or repeat.
    """
    out = out_dir or run_dir(spark, "feed_ingest")
    tagged = feeds.tag_feed_lines(_lines(spark, base_dir), CLICK_LOG_COLUMNS)
    kind = F.when(F.col("accepted"), "accepted").otherwise("quarantine")
    tagged.withColumn("kind", kind).drop("accepted").write.partitionBy("kind").parquet(f"{out}/lines")
    return spark.read.parquet(f"{out}/lines").filter("kind = 'accepted'").drop("line", "kind")


def joined_feed_sections(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Where each click CSV file begins in the large text file at ``path`` that they were joined into, and what it holds.

    The parsed lines are written by kind below ``out_dir``, a new run folder by default: ``lines/kind=malformed`` has those to
    be looked at, with their numbers in the file.
    """
    out = out_dir or run_dir(spark, "joined_feed")
    tagged = feeds.tag_lines(numbered_lines(spark, path), CLICK_LOG_COLUMNS)
    tagged.write.partitionBy("kind").parquet(f"{out}/lines")
    sections = feeds.file_sections(spark.read.parquet(f"{out}/lines"))
    return sections.select("first_line", "lines", "records", "clicks", "malformed", "empty")


# ---------------------------------------------------------------- equivalent SQL (DuckDB)

LINE_COUNT_SQL = """
SELECT count(*) FILTER (WHERE contains(line, 'a'))::BIGINT AS lines_with_a,
       count(*) FILTER (WHERE contains(line, 'b'))::BIGINT AS lines_with_b
FROM feed_lines
"""

FILTER_CONTAINS_SQL = "SELECT file_name, line_no, line FROM feed_lines WHERE contains(line, 'a99f214a')"

_HEADER_SQL = ",".join(CLICK_LOG_COLUMNS)
_FIELD_RE_SQL = '"(?:[^"]|"")*"|[^,"]*'

_PARSED_SQL = f"""
WITH l AS (
  SELECT file_name, line_no, line,
         regexp_full_match(line, '(?:{_FIELD_RE_SQL})(?:,(?:{_FIELD_RE_SQL}))*') AS wf,
         regexp_extract_all(line, '(?:^|,)({_FIELD_RE_SQL})', 1) AS f
  FROM feed_lines
  WHERE line <> '' AND regexp_replace(line, '^\\x{{FEFF}}', '') <> '{_HEADER_SQL}'
), t AS (SELECT *, wf AND len(f) = {len(CLICK_LOG_COLUMNS)} AS ok FROM l)
"""


def _unquoted(i: int) -> str:
    v = f"f[{i + 1}]"
    text = f"CASE WHEN starts_with({v}, '\"') THEN replace({v}[2:-2], '\"\"', '\"') ELSE {v} END"
    return f"nullif({text}, '')"


FEED_INGEST_SQL = _PARSED_SQL + (
    "SELECT file_name, line_no, " + ", ".join(f"{_unquoted(i)} AS {c}" for i, c in enumerate(CLICK_LOG_COLUMNS)) + " FROM t WHERE ok"
)

FEED_QUARANTINE_SQL = _PARSED_SQL + "SELECT file_name, line_no, line FROM t WHERE NOT ok"
