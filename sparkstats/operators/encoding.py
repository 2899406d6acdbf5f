"""Categorical encoding of a table of string columns.

Every column gets a dictionary that numbers its distinct values from 0 in
string order, by UTF-16 code units (the order of ``encode(value, 'UTF-16BE')``
as bytes), so ``'10'`` sorts before ``'2'`` and case matters.  Cells are then
replaced by their codes.  Dictionaries stay DataFrames: a small one goes to all tasks.  Of a large one only the values that
many rows share do; the other rows are joined with a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkstats.operators.ranking import ranged_row_number
from sparkstats.sources.storage import run_dir

# Values of a column's dictionary that every task may hold.
SMALL_DICTIONARY = 10_000
# A value in one of so many rows, or more, is hot: it doesn't take part in a shuffle by value.
HOT_SHARE = 1_000


def _cell(col: str) -> Column:
    return F.coalesce(F.col(col).cast("string"), F.lit(""))


def unpivot_cells(
    df: DataFrame, columns: Sequence[str] | None = None, key: str | None = "id", null_as_empty: bool = False
) -> DataFrame:
    """One row per cell: ``key, position, value`` (0-based position among ``columns``).

    Null cells stay null unless ``null_as_empty``.
    """
    columns = list(columns or df.columns)
    cells = [(_cell(c) if null_as_empty else F.col(c).cast("string")) for c in columns]
    keep = [F.col(key)] if key else []
    return df.select(*keep, F.posexplode(F.array(*cells)).alias("position", "value")).withColumn(
        "position", F.col("position").cast("int")
    )


def utf16_order_key(value: Column) -> Column:
    """Binary sort key whose byte order is the UTF-16 code-unit order of ``value``."""
    return F.encode(value, "UTF-16BE")


def category_dictionary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column, value, code``: distinct values per column numbered from 0 in string order.

    Nulls count as the empty string.  A column's values are ranked in blocks between sampled quantiles, so many tasks
    number a column with a huge number of them.
    """
    names = F.array(*[F.lit(c) for c in columns])
    cells = df.select(
        F.explode(F.arrays_zip(names.alias("column"), F.array(*[_cell(c) for c in columns]).alias("value"))).alias("_c")
    ).select("_c.column", "_c.value")
    distinct = cells.distinct().withColumn("_key", utf16_order_key(F.col("value")))
    return ranged_row_number(distinct, ["column"], [F.col("_key")], out="code").select("column", "value", "code")


def category_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column, distinct_values``: exact distinct count per column, null counted as ''."""
    names = F.array(*[F.lit(c) for c in columns])
    cells = df.select(
        F.explode(F.arrays_zip(names.alias("column"), F.array(*[_cell(c) for c in columns]).alias("value"))).alias("_c")
    ).select("_c.column", "_c.value")
    return cells.distinct().groupBy("column").agg(F.count(F.lit(1)).alias("distinct_values"))


def _hot_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column, value`` of the values in one of ``HOT_SHARE`` rows or more; so many for each column at most."""
    names = F.array(*[F.lit(c) for c in columns])
    cells = F.arrays_zip(names.alias("column"), F.array(*[_cell(c) for c in columns]).alias("value"))
    counts = df.select(F.explode(cells).alias("_c")).groupBy("_c.column", "_c.value").agg(F.count("*").alias("_rows"))
    path = run_dir(df.sparkSession, "hot_values")
    counts.filter(F.col("_rows") >= df.count() / HOT_SHARE).select("column", "value").write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _with_codes(rows: DataFrame, value: str, codes: DataFrame, code: str, hot: DataFrame | None) -> DataFrame:
    """``rows`` with column ``value`` replaced by its ``code`` from ``codes`` (``value, code``), or null if it has none.

    All tasks get ``codes``, or only those of ``hot`` values if these are given.  Rows with these go through the shuffle under a
    random key, evenly, and meet no partner there.
    """
    if hot is None:
        return rows.join(F.broadcast(codes), value, "left").drop(value)
    hot_codes = codes.join(F.broadcast(hot), value).select(value, F.col(code).alias("_hot"))
    marked = rows.join(F.broadcast(hot_codes), value, "left")
    cold = F.col("_hot").isNull()
    keyed = marked.select(
        *[c for c in marked.columns if c != value],
        F.when(cold, F.col(value)).alias(value),
        F.when(cold, F.xxhash64(value)).otherwise((F.rand(0) * (1 << 53)).cast("long")).alias("_spread"),
    )
    joined = keyed.join(codes.withColumn("_spread", F.xxhash64(value)), [value, "_spread"], "left")
    return joined.withColumn(code, F.coalesce("_hot", code)).drop(value, "_spread", "_hot")


def replace_values(df: DataFrame, columns: Sequence[str], dictionary: DataFrame, keep: Sequence[str], code: str = "code") -> DataFrame:
    """``keep..., codes``: each row with its cells replaced by their ``code`` in ``dictionary`` (``column, value, code``), in column order.

    A value that the dictionary lacks has a null code.  Repeated rows are kept.
    """
    columns, keep = list(columns), list(keep)
    spark, path = df.sparkSession, run_dir(df.sparkSession, "dictionary")
    dictionary.select("value", code, "column").write.partitionBy("column").parquet(path)
    dictionary = spark.read.schema(f"value string, `{code}` {dict(dictionary.dtypes)[code]}, column string").parquet(path)
    sizes = {r["column"]: r["count"] for r in dictionary.groupBy("column").count().collect()}
    large = [c for c in columns if sizes.get(c, 0) > SMALL_DICTIONARY]
    hot = _hot_values(df, large) if large else None
    out = df.select(*keep, *[_cell(c).alias(f"_value_{i}") for i, c in enumerate(columns)])
    for i, c in enumerate(columns):
        codes = dictionary.filter(F.col("column") == c).select(F.col("value").alias(f"_value_{i}"), F.col(code).alias(f"_code_{i}"))
        out = _with_codes(out, f"_value_{i}", codes, f"_code_{i}", hot.filter(F.col("column") == c).select(F.col("value").alias(f"_value_{i}")) if c in large else None)
    return out.select(*keep, F.array(*[f"_code_{i}" for i in range(len(columns))]).alias("codes"))


def ordinal_encode(
    df: DataFrame, columns: Sequence[str], key: str = "id", dictionary: DataFrame | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """``key, keep..., codes``: each row with its cells replaced by dictionary codes, in column order; repeated rows are kept."""
    return replace_values(df, columns, category_dictionary(df, columns) if dictionary is None else dictionary, [key, *keep])


def rate_dictionary(df: DataFrame, columns: Sequence[str], label: str = "label", min_rows: int = 20) -> tuple[DataFrame, list[float]]:
    """``column, value, rate``: the mean 0/1 label of each value, so that an order of the numbers is one of the categories.

    Values in fewer than ``min_rows`` rows have no number of their own, as it would only repeat their few labels.  Together they have
    the rate that is returned for each column beside the table; where there are none, it is that of all rows.
    """
    names = F.array(*[F.lit(c) for c in columns])
    cells = F.arrays_zip(names.alias("column"), F.array(*[_cell(c) for c in columns]).alias("value"))
    path = run_dir(df.sparkSession, "value_rates")
    rated = df.select(F.explode(cells).alias("_c"), F.col(label).alias("_label")).groupBy("_c.column", "_c.value")
    rated.agg(F.count("*").alias("n"), F.sum("_label").alias("x")).write.parquet(path)
    rated = df.sparkSession.read.parquet(path)
    rare = F.col("n") < min_rows
    pooled = rated.groupBy("column").agg(
        F.coalesce(F.try_divide(F.sum(F.when(rare, F.col("x"))), F.sum(F.when(rare, F.col("n")))), F.sum("x") / F.sum("n")).alias("rate")
    )
    rates = {r["column"]: r["rate"] for r in pooled.collect()}  # a row for each column
    return rated.filter(~rare).select("column", "value", (F.col("x") / F.col("n")).alias("rate")), [rates.get(c, 0.0) for c in columns]


def assemble_features(encoded: DataFrame, key: str = "id", codes: str = "codes") -> DataFrame:
    """``key, label, features``: the first code as a double label, the rest as a dense double array."""
    arr = F.col(codes)
    return encoded.select(
        F.col(key),
        F.element_at(arr, 1).cast("double").alias("label"),
        F.transform(F.slice(arr, 2, F.size(arr) - 1), lambda c: c.cast("double")).alias("features"),
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """``value, rows``: frequency of each value of ``column``, null being its own value."""
    return df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
