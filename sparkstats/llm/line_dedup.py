"""Removal of lines that many sites share.

For each line, a HyperLogLog sketch counts the sites that have it; sketches of one
line merge by aggregation, so a line that stands in a third of all documents costs a
task no more than any other.  Where the estimate lies too near the threshold to decide, the
line's sites are counted exactly.

A shared line stays in the document with the smallest key and goes from all others, so
no text is lost from the corpus.  Short lines count like all others; only lines without a
word always stay, as they part paragraphs.  Lines are compared by a 64-bit hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkstats.llm.columns import WORD_PATTERN, free_name
from sparkstats.sources.storage import run_dir

SKETCH_BITS = 8  # a standard error of 6.5 %
NEAR = 4 * 1.04 / 2 ** (SKETCH_BITS / 2)  # four standard errors


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def shared_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """``line, keeper`` of each line hash on ``min_sites`` sites or more; ``lines`` has ``line, site, key``."""
    sketched = (
        lines.groupBy("line")
        .agg(F.count("*").alias("n"), F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sketch"), F.min("key").alias("keeper"))
        .filter(F.col("n") >= min_sites)
        .select("line", "keeper", F.hll_sketch_estimate("sketch").alias("sites"))
        .filter(F.col("sites") >= min_sites * (1 - NEAR))
    )
    path = run_dir(lines.sparkSession, "line_sites")
    sketched.write.parquet(path)
    sketched = lines.sparkSession.read.parquet(path)
    sure = F.col("sites") > min_sites * (1 + NEAR)
    # Each site counts once before the join, so a line of many documents on few sites brings few rows to it.
    exact = lines.select("line", "site").distinct().join(sketched.filter(~sure).select("line", "keeper"), "line").groupBy("line", "site").agg(F.first("keeper").alias("keeper"))
    counted = exact.groupBy("line").agg(F.count("*").alias("sites"), F.first("keeper").alias("keeper")).filter(F.col("sites") >= min_sites)
    return sketched.filter(sure).select("line", "keeper").union(counted.select("line", "keeper"))


def remove_shared_lines(
    docs: DataFrame, key: str = "doc_id", site_col: str = "source", text_col: str = "text", min_sites: int = 5, removed_col: str = "lines_removed"
) -> DataFrame:
    """``docs`` without lines that stand on ``min_sites`` sites or more, and the number of lines each row lost.

    Every row stays, repeated ones too, if with an empty text; a null text stays null.  A null site counts as
    one site.  Rows with a null key count as one document, which comes after all others.
    """
    row, text, bad = free_name("row", docs), F.col(text_col), free_name("shared", docs)
    lines = (
        docs.select(F.col(key).alias("key"), F.coalesce(F.col(site_col).cast("string"), F.lit("")).alias("site"), F.explode(_lines(text)).alias("text"))
        .filter(F.col("text").rlike(WORD_PATTERN))
        .select("key", "site", F.xxhash64("text").alias("line"))
    )
    path = run_dir(docs.sparkSession, "shared_lines")
    shared_lines(lines, min_sites).write.parquet(path)
    shared = docs.sparkSession.read.parquet(path)
    found = lines.join(shared, "line").filter(~F.col("key").eqNullSafe(F.col("keeper"))).groupBy(F.col("key").alias(row)).agg(F.collect_set("line").alias(bad))
    left = F.filter(_lines(text), lambda line: ~F.array_contains(F.col(bad), F.xxhash64(line)))
    cleaned = F.when(F.col(bad).isNull(), text).otherwise(F.array_join(left, "\n"))
    lost = F.when(F.col(bad).isNull(), 0).otherwise(F.size(_lines(text)) - F.size(left))
    kept = [cleaned.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns if c.lower() != removed_col.lower()]
    return docs.join(found, F.col(f"`{key}`").eqNullSafe(F.col(row)), "left").select(*kept, lost.cast("long").alias(removed_col))
