"""Row numbers within large groups without putting a whole group in one task.

A plain ``row_number()`` window sorts each partition-by group inside a single
task.  ``blocked_row_number`` first cuts every group into blocks by a block
key that is monotone in the sort order (a value range, a prefix), counts the
rows per block, turns the counts into offsets with a small window over blocks,
and numbers rows inside each block.  A block is a bounded unit of work, and
the offsets table has one row per block.

``ranged_row_number`` needs no block key: blocks are the parts of a range partitioning, which Spark cuts at
quantiles of a sample.  However values are distributed, parts are about equally large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkstats.sources.storage import run_dir


def blocked_row_number(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    block: Column,
    out: str = "rank",
) -> DataFrame:
    """Add ``out``: the 0-based position of each row within ``by`` in ``order``.

    ``block`` must be non-decreasing along ``order`` within a group (for
    example ``floor(day_number / 64)`` for day order, or a prefix of the
    sort key), so block offsets plus in-block row numbers give global ranks.
    """
    by = list(by)
    with_block = df.withColumn("_blk", block)
    counts = with_block.groupBy(*by, "_blk").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.withColumn(
        "_off",
        F.coalesce(
            F.sum("_cnt").over(
                Window.partitionBy(*by).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_cnt")
    in_block = Window.partitionBy(*by, "_blk").orderBy(*order)
    return (
        with_block.join(offsets, on=[*by, "_blk"], how="inner")
        .withColumn(out, (F.col("_off") + F.row_number().over(in_block) - 1).cast("long"))
        .drop("_blk", "_off")
    )


def ranged_row_number(df: DataFrame, by: Sequence[str], order: Sequence[Column], out: str = "rank") -> DataFrame:
    """Add ``out`` as :func:`blocked_row_number` does, with blocks cut at sampled quantiles of ``by`` and ``order``.

    ``order`` should tell all rows of a group apart, or else equal ones share a block.
    """
    path = run_dir(df.sparkSession, "ranked_rows")
    # Written, so that rows and their counts come from the same cuts.
    df.repartitionByRange(*[F.col(c) for c in by], *order).withColumn("_part", F.spark_partition_id()).write.parquet(path)
    return blocked_row_number(df.sparkSession.read.parquet(path), by, order, F.col("_part"), out).drop("_part")
