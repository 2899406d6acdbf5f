"""Text-line sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkstats.sources.storage import run_dir

# Splits whose first line numbers every task may hold.
MAX_BROADCAST_SPLITS = 100_000


def read_lines(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """One row per line of the text files at ``path``: ``value string``.

    Lines end with ``line_sep``, or with any of the usual line ends if it isn't given.
    """
    return (spark.read.option("lineSep", line_sep) if line_sep else spark.read).text(path)


def numbered_lines(spark: SparkSession, path: str, line_sep: str | None = "\n") -> DataFrame:
    """``file_name, line_no, line``, numbered from 0 in each file, for files of any size.

    A large file is read in splits by many tasks.  Lines are counted per split, and a line's number is its place in the split after
    the lines of those before it.  The lines are stored once, so that counts and places come from the same reading.
    """
    out = run_dir(spark, "numbered_lines")
    place = ["_metadata.file_path AS file_name", "_metadata.file_block_start AS split", "monotonically_increasing_id() AS row", "value AS line"]
    read_lines(spark, path, line_sep).selectExpr(*place).write.parquet(out)
    stored = spark.read.parquet(out)
    splits = stored.groupBy("file_name", "split").agg(F.count("*").alias("lines"), F.min("row").alias("first"))
    before = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)  # one row for each split
    starts = splits.select("file_name", "split", (F.coalesce(F.sum("lines").over(before), F.lit(0)) - F.col("first")).alias("start"))
    small = starts.count() <= MAX_BROADCAST_SPLITS
    numbered = stored.join(F.broadcast(starts) if small else starts, ["file_name", "split"])
    return numbered.select("file_name", (F.col("start") + F.col("row")).alias("line_no"), "line")


def _numbered(files: DataFrame) -> DataFrame:
    lines = F.split(F.col("value"), "\r?\n", -1)
    return files.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.posexplode(lines).alias("line_no", "line"),
    ).select("file_name", F.col("line_no").cast("long").alias("line_no"), "line")


def file_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, line_no, line`` for every line of the text files at ``path``.

    Each file is read whole, so line numbers are exact positions within
    their file; files are the unit of work, one task per file.
    """
    return _numbered(spark.read.text(path, wholetext=True).select("value", "_metadata"))


def file_lines_stream(spark: SparkSession, path: str, max_files: int = 1) -> DataFrame:
    """The same rows as :func:`file_lines`, as a stream of files arriving at ``path``."""
    files = spark.readStream.option("maxFilesPerTrigger", max_files).text(path, wholetext=True)
    return _numbered(files.select("value", "_metadata"))
