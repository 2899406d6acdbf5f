"""Path resolution and per-path rollups of request logs.

A path is split on '/', keeping empty segments, and folded left to right
over a stack held in an array: '..' pops the top when the stack holds more
than one segment and is pushed otherwise; every other segment ('.' and empty
ones included) is pushed.  The stack joined with '/' is the resolved path.
This keeps a leading empty segment (the root) from being popped, so '/..'
stays '/..' while '/a/..' becomes ''.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def resolve_dots(path: Column) -> Column:
    """Resolved form of ``path`` (null stays null)."""
    segments = F.split(path, "/", -1)
    stack = F.aggregate(
        segments,
        F.array().cast("array<string>"),
        lambda acc, seg: F.when(
            (seg == "..") & (F.size(acc) > 1), F.slice(acc, 1, F.size(acc) - 1)
        ).otherwise(F.concat(acc, F.array(seg))),
    )
    return F.when(path.isNotNull(), F.array_join(stack, "/"))


def rollup_by_path(requests: DataFrame, path: str = "path") -> DataFrame:
    """``path, requests, spellings``: requests and distinct raw spellings per resolved path.

    Requests are first counted per raw spelling, with partial aggregation, so
    a very popular path costs one row; each distinct spelling is resolved
    once, and the spellings are then rolled up by resolved path.
    """
    raw = requests.filter(F.col(path).isNotNull()).groupBy(F.col(path).alias("_raw")).agg(F.count(F.lit(1)).alias("_n"))
    resolved = raw.select(resolve_dots(F.col("_raw")).alias("path"), "_n")
    return resolved.groupBy("path").agg(
        F.sum("_n").cast("long").alias("requests"), F.count(F.lit(1)).alias("spellings")
    )
