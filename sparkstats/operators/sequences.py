"""Ordered analytics within groups: positions, prefix sums, running maxima, longest runs.

A group is an ordered sequence with a unique order column (for example a
campaign's days).  Windows partition by the group, so a group is processed by
one task; this suits sequences whose length is bounded by their calendar span
(one row per day), as the daily tables here are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_position(df: DataFrame, by: Sequence[str], order: str, out: str = "position") -> DataFrame:
    """Add the 0-based rank of each row within ``by`` in ``order`` (the order column is unique)."""
    w = Window.partitionBy(*by).orderBy(order)
    return df.withColumn(out, (F.row_number().over(w) - 1).cast("long"))


def prefix_sum(
    df: DataFrame, by: Sequence[str], order: str, value: str, k: int | float = 0, out: str = "prefix"
) -> DataFrame:
    """``by..., position, prefix``: running sum of ``value - k`` after a leading zero.

    Position p in 0..m holds the sum over the first p rows; position 0 is the
    leading zero row of every group.
    """
    by = list(by)
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = df.select(
        *by,
        F.row_number().over(Window.partitionBy(*by).orderBy(order)).cast("long").alias("position"),
        F.sum(F.col(value) - F.lit(k)).over(w).alias(out),
    )
    zero = df.select(*by).distinct().select(*by, F.lit(0).cast("long").alias("position"), F.lit(0).cast(rows.schema[out].dataType).alias(out))
    return zero.unionByName(rows)


def running_max(df: DataFrame, by: Sequence[str], order: str, value: str, out: str = "running_max") -> DataFrame:
    """Add the largest ``value`` among rows up to and including this one, in ``order``."""
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.max(value).over(w))


def longest_run_at_least(
    df: DataFrame, by: Sequence[str], order: str, value: str, k: int | float = 0, label: str | None = None
) -> DataFrame:
    """Longest contiguous run whose mean ``value`` is at least ``k``, per group.

    With P the prefix sums of ``value - k`` (P_0 = 0), a run [i, j) qualifies
    when P_j >= P_i.  Ordering prefix rows by (P desc, position desc), the
    running maximum of position at row i is the last j with P_j >= P_i, so
    the best run from i has length ``runmax - i``; the longest wins, the
    earliest start on ties.  Two windows and one aggregate, no pairs.

    Returns ``by..., start_pos, [start label], length``; with no qualifying
    run ``start_pos`` is null and ``length`` 0.  Use integer values so the
    comparisons are exact.
    """
    by = list(by)
    pre = prefix_sum(df, by, order, value, k)
    w = Window.partitionBy(*by).orderBy(F.col("prefix").desc(), F.col("position").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    reach = pre.withColumn("_reach", F.max("position").over(w)).withColumn("_len", F.col("_reach") - F.col("position"))
    best = reach.groupBy(*by).agg(F.max(F.struct(F.col("_len"), -F.col("position"))).alias("_b"))
    out = best.select(
        *by,
        F.when(F.col("_b._len") > 0, -F.col("_b.col2")).cast("long").alias("start_pos"),
        F.col("_b._len").cast("long").alias("length"),
    )
    if label is None:
        return out
    labels = with_position(df.select(*by, order), by, order, "_pos").select(*by, F.col("_pos").alias("start_pos"), F.col(order).alias(label))
    return out.join(labels, on=[*by, "start_pos"], how="left").select(*by, "start_pos", label, "length")


def argmax_row(df: DataFrame, by: Sequence[str], order: str, value: str) -> DataFrame:
    """Per group, the row with the largest ``value``; the earliest in ``order`` on ties."""
    by = list(by)
    key = F.struct(F.col(value), (-F.unix_date(F.col(order))) if _is_date(df, order) else -F.col(order))
    best = df.filter(F.col(value).isNotNull()).groupBy(*by).agg(F.max_by(F.struct(order, value), key).alias("_r"))
    return best.select(*by, F.col(f"_r.{order}").alias(order), F.col(f"_r.{value}").alias(value))


def _is_date(df: DataFrame, col: str) -> bool:
    return df.schema[col].dataType.typeName() == "date"


def sort_rows(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """All rows in the given total order (range-partitioned sort)."""
    return df.orderBy(*order)


def head_rows(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` (a top-n, planned as TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(n)
