"""Raw CSV feed lines parsed into click records.

A feed line is one line of a delivered CSV file, identified by its file
name and 0-based line number.  Header lines (the column names joined by
commas, a leading byte-order mark ignored) are dropped in every file, as are
empty lines.  Fields are split by commas with standard CSV quoting: a
double-quoted field may hold commas and doubled quotes, which are unquoted.
A line with exactly the expected number of fields becomes a record whose
fields are kept unchanged (an empty field is null); every other line goes
to the quarantine.  Parsing is per line, with regular expressions evaluated
inside Spark, so it needs no ordering and no per-file grouping.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# One CSV field: a quoted field with doubled quotes inside, or an unquoted run without quotes or commas.
# Possessive quantifiers keep the regex engine from backtracking on very long fields.
_FIELD = '"(?:[^"]++|"")*+"|[^,"]*+'
_LINE_RE = f"^(?:{_FIELD})(?:,(?:{_FIELD}))*+$"
_FIELDS_RE = f",({_FIELD})"
_BOM = "\ufeff"


def csv_fields(line: Column) -> Column:
    """The raw (still quoted) fields of a well-formed CSV line.

    With a comma put in front, every field has one before it, so each match takes one up even where the field is empty.
    """
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELDS_RE), 1)


def tag_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``file_name, line_no, line, kind`` and the fields of every line; a ``kind`` is header, empty, record or malformed.

    Only records have fields.
    """
    columns = list(columns)
    line = F.col("line")
    bare = F.when(F.startswith(line, F.lit(_BOM)), F.substring(line, F.lit(2), F.length(line) - 1)).otherwise(line)
    rows = lines.select("file_name", F.col("line_no").cast("long").alias("line_no"), "line")
    fields = F.when((line != "") & (bare != ",".join(columns)) & line.rlike(_LINE_RE), csv_fields(line))
    kind = (
        F.when(F.coalesce(line, F.lit("")) == "", "empty")
        .when(bare == ",".join(columns), "header")
        .when(F.coalesce(F.size("_fields") == len(columns), F.lit(False)), "record")
        .otherwise("malformed")
    )
    tagged = rows.withColumn("_fields", fields).withColumn("kind", kind)

    def value(i: int) -> Column:
        raw = F.when(F.col("kind") == "record", F.element_at(F.col("_fields"), i + 1))
        quoted = F.startswith(raw, F.lit('"'))
        text = F.when(quoted, F.regexp_replace(F.substring(raw, F.lit(2), F.length(raw) - 2), '""', '"')).otherwise(raw)
        return F.when(text != "", text)

    return tagged.select("file_name", "line_no", "line", "kind", *[value(i).alias(c) for i, c in enumerate(columns)])


def tag_feed_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``file_name, line_no, line, accepted`` and the fields of every line that is neither empty nor a header.

    The fields of a malformed line are null.
    """
    tagged = tag_lines(lines, columns).filter(F.col("kind").isin("record", "malformed"))
    return tagged.select("file_name", "line_no", "line", (F.col("kind") == "record").alias("accepted"), *columns)


def parse_feed_lines(lines: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split feed lines into ``(accepted, quarantine)``.

    ``accepted`` has ``file_name, line_no`` and one string column per name in
    ``columns``; ``quarantine`` has ``file_name, line_no, line`` for malformed
    lines.  Headers and empty lines appear in neither.
    """
    tagged = tag_feed_lines(lines, columns)
    return tagged.filter("accepted").drop("line", "accepted"), tagged.filter("NOT accepted").select("file_name", "line_no", "line")


def read_click_csv(spark, path: str, columns: Sequence[str]) -> DataFrame:
    """Click records from CSV files with a header line each, every column read as a string.

    Standard CSV quoting applies; an empty field is null.  Use
    :func:`parse_feed_lines` instead when malformed lines must be quarantined
    rather than coerced.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE").csv(path)


def lines_with(lines: DataFrame, needle: str, line_col: str = "line") -> DataFrame:
    """Lines containing ``needle`` as a literal, case-sensitive substring."""
    return lines.filter(F.col(line_col).contains(needle))


def count_lines_with(lines: DataFrame, needles: dict[str, str], line_col: str = "line") -> DataFrame:
    """One row: for each output name, the number of lines containing its substring, in one scan."""
    return lines.agg(*[F.count_if(F.col(line_col).contains(s)).alias(name) for name, s in needles.items()])


def file_sections(tagged: DataFrame, block_lines: int = 100_000) -> DataFrame:
    """``file_name, first_line, lines, records, clicks, malformed, empty`` of the parts that header lines begin in each file.

    ``tagged`` has ``file_name, line_no, kind, click``.  Lines before the first header form a part too.  Headers are counted
    per block of lines first, so no task needs a whole file.
    """
    header = (F.col("kind") == "header").cast("int")
    rows = tagged.select("file_name", "line_no", "kind", "click", F.floor(F.col("line_no") / block_lines).alias("_block"))
    blocks = rows.groupBy("file_name", "_block").agg(F.sum(header).alias("_headers"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("file_name", "_block", F.coalesce(F.sum("_headers").over(earlier), F.lit(0)).alias("_before"))
    so_far = Window.partitionBy("file_name", "_block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    parts = rows.join(starts, ["file_name", "_block"]).withColumn("_part", F.col("_before") + F.sum(header).over(so_far))
    return parts.groupBy("file_name", "_part").agg(
        F.min("line_no").alias("first_line"),
        F.count("*").alias("lines"),
        F.count_if(F.col("kind") == "record").alias("records"),
        F.count_if((F.col("kind") == "record") & (F.col("click") == "1")).alias("clicks"),
        F.count_if(F.col("kind") == "malformed").alias("malformed"),
        F.count_if(F.col("kind") == "empty").alias("empty"),
    ).drop("_part")
