"""Exploration operators: derived measures and faceted panel summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def log_positive(c: Column) -> Column:
    """ln(c), null when c <= 0 or null."""
    return F.when(c > 0, F.log(c))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, null when either is null or den is 0."""
    return F.when(den != 0, num / den)


def derive_measures(df: DataFrame, key: str, x: Column, y: Column, series: Column) -> DataFrame:
    """``key, x, y, series`` projected from raw columns."""
    return df.select(F.col(key), x.alias("x"), y.alias("y"), series.alias("series"))


def facet_wrap(measures: DataFrame, facet: str, x: str = "x", y: str = "y") -> DataFrame:
    """One panel per distinct ``facet`` value (null is its own panel): rows and x/y ranges."""
    return measures.groupBy(facet).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(x).alias("x_min"), F.max(x).alias("x_max"),
        F.min(y).alias("y_min"), F.max(y).alias("y_max"),
    )


def facet_grid(measures: DataFrame, rows_facet: str, cols_facet: str, x: str = "x", y: str = "y") -> DataFrame:
    """Every combination of the two facets' levels (null a level of each), empty panels with rows 0.

    Each facet's distinct levels (a categorical, so a short list) are
    gathered into one array per facet and the two arrays are exploded into
    the panel grid, which has exactly one row per panel to draw.  The
    per-panel aggregate is then joined on null-safe equality.
    """
    panels = facet_wrap(measures.withColumn("_k", F.struct(rows_facet, cols_facet)), "_k", x, y)
    levels = measures.select(rows_facet, cols_facet).distinct().agg(
        F.collect_set(F.struct(F.col(rows_facet).alias("v"))).alias("_r"),
        F.collect_set(F.struct(F.col(cols_facet).alias("v"))).alias("_c"),
    )
    grid = (
        levels.select(F.explode("_r").alias("_r"), "_c")
        .select(F.col("_r.v").alias(rows_facet), F.explode("_c").alias("_c"))
        .select(rows_facet, F.col("_c.v").alias(cols_facet))
    )
    joined = grid.join(
        panels,
        on=(grid[rows_facet].eqNullSafe(panels["_k"][rows_facet])) & (grid[cols_facet].eqNullSafe(panels["_k"][cols_facet])),
        how="left",
    )
    return joined.select(
        grid[rows_facet], grid[cols_facet],
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        "x_min", "x_max", "y_min", "y_max",
    )

