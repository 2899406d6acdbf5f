"""Approximate distinct counts and heavy hitters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_cardinality(df: DataFrame, columns: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """``column, approx_distinct``: HyperLogLog++ distinct counts of non-null values, one scan.

    Cells are unpivoted to ``(column, value)`` and sketched per column, so
    each aggregation buffer holds one sketch and partial sketches merge
    before the shuffle; memory stays fixed whatever the number of values.
    """
    names = F.array(*[F.lit(c) for c in columns])
    values = F.array(*[F.col(c).cast("string") for c in columns])
    cells = df.select(F.explode(F.arrays_zip(names.alias("column"), values.alias("value"))).alias("_c")).select("_c.column", "_c.value")
    return cells.groupBy("column").agg(F.approx_count_distinct("value", rsd).cast("long").alias("approx_distinct"))


def heavy_hitters(df: DataFrame, key: str, share: float = 0.01) -> DataFrame:
    """``key, approx_rows``: keys carrying at least ``share`` of all rows.

    Counts come from one partially aggregated group-by (exact, so within any
    error bound), compared with the total row count, which is derived from
    the same aggregate and broadcast as a one-row table.  Null keys are not
    reported.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("approx_rows"))
    total = counts.agg(F.sum("approx_rows").alias("_N")).withColumn("_one", F.lit(1))
    keyed = counts.filter(F.col(key).isNotNull()).withColumn("_one", F.lit(1))
    return keyed.join(F.broadcast(total), on="_one", how="inner").filter(
        F.col("approx_rows") >= F.col("_N") * share
    ).select(key, "approx_rows")
