"""Benchmark passages in documents, found again after numbers, names or units have changed.

A text is a list of words in lower case, and a template of the same length: a number is ``<number>``, a unit after a number
``<unit>``, and a word with a capital letter ``<name>``.  Windows of ``WINDOW`` words of both lists are hashed and joined with those
of the benchmark.  A document needs only every ``STEP``-th of its windows for that, as the benchmark has them all: any common
passage of ``LEAST`` words has one.

Around each common window the item is laid on the document.  The match is as long as words are equal or have
the same placeholder, and its slots must be consistent: the same value in the item is always the same value in the document.
Different ones may become equal.  A match counts if it is the whole item.  A part of one counts if it has a window that no
other item has, and is ``MOST`` of the item or ``LONG`` words; items often begin alike.

An item of fewer than ``LEAST`` words is only found as a whole and unchanged.  Items of one or two words are no passages, and
are not searched.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkstats.llm.columns import free_name
from sparkstats.sources.storage import run_dir

WINDOW, STEP = 5, 4
LEAST = WINDOW + STEP - 1
SHORTEST = 3
MIN_LITERALS = 2  # words of a template window that are no placeholders
MOST, LONG = 0.7, 13
BLOCK_WINDOWS = 1_000_000  # windows of the benchmark that are sent to all tasks at once
#: Units of measure and currencies that may follow a number.
UNITS = (
    "mm cm m km in inch inches ft foot feet yd yard yards mile miles mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons "
    "ml l liter liters litre litres gallon gallons s sec second seconds min minute minutes h hour hours day days week weeks month months year years "
    "mph kmh kph percent dollar dollars cent cents euro euros usd eur gbp"
).split()


def split_words(text: Column) -> Column:
    """Runs of letters, marks and digits; ``1,000.5`` is one word, and ``12kg`` is two."""
    joined = F.regexp_replace(text, r"[.,](?<=\d.)(?=\d)", "")
    return F.regexp_extract_all(F.regexp_replace(joined, r"(\d)(?=\p{L})", "$1 "), F.lit(r"[0-9A-Za-z\p{L}\p{M}\p{N}]+"), 0)


def _is_number(word: Column) -> Column:
    return (word >= "0") & (word < ":")  # by its first character; letters never follow a digit


def template(raw: Column, small: Column) -> Column:
    """The words ``small`` with a placeholder for each that may change; ``raw`` has them as they were written."""

    def slot(word: Column, i: Column) -> Column:
        unit = word.isin(UNITS) & (i > 0) & _is_number(F.get(small, i - 1))
        return F.when(_is_number(word), "<number>").when(unit, "<unit>").when(F.get(raw, i) != word, "<name>").otherwise(word)

    return F.transform(small, slot)


def _texts(rows: DataFrame, key: str, text_col: str, name: str) -> DataFrame:
    """``name, words, template`` of each row with a key."""
    raw = rows.filter(F.col(key).isNotNull()).select(F.col(key).alias(name), split_words(F.col(text_col)).alias("raw"))
    small = raw.select(name, "raw", F.transform("raw", F.lower).alias("words"))
    return small.select(name, "words", template(F.col("raw"), F.col("words")).alias("template"))


def _windows(texts: DataFrame, size: int, step: int) -> DataFrame:
    """``texts`` with ``at, window``: the place and hash of every ``step``-th window of ``size`` words, in one or both lists."""
    last = F.size("words") - size
    starts = F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(step)))
    hashes = F.transform(starts, lambda i: F.struct(i.alias("at"), *[F.xxhash64(F.slice(c, i + 1, size)).alias(c) for c in ("words", "template")]))
    each = texts.select("*", F.explode(hashes).alias("_w"))
    both = F.array(F.col("_w.words"), F.when(F.col("_w.template") != F.col("_w.words"), F.col("_w.template")))
    return each.select(*texts.columns, F.col("_w.at").alias("at"), F.explode(both).alias("window")).filter("window IS NOT NULL")


def benchmark_windows(items: DataFrame) -> DataFrame:
    """``item, size, step, item_at, window, own`` for each searched window of ``items``; no other text has an ``own`` one."""
    length = F.size("words")
    sized = items.withColumn("size", F.least(length, F.lit(WINDOW))).withColumn("step", F.least(length, F.lit(LEAST)) - F.col("size") + 1)
    places = sized.filter(length >= SHORTEST).select("*", F.explode(F.sequence(F.lit(0), length - F.col("size"))).alias("item_at"))
    part = {c: F.slice(c, F.col("item_at") + 1, F.col("size")) for c in ("words", "template")}
    literals = F.size(F.filter(part["template"], lambda w: ~w.startswith("<")))
    changed = F.when((length >= LEAST) & (literals >= MIN_LITERALS), F.xxhash64(part["template"]))
    each = places.select("item", "size", "step", "item_at", F.xxhash64("words").alias("text"), F.explode(F.array_distinct(F.array(F.xxhash64(part["words"]), changed))).alias("window"))
    each = each.filter("window IS NOT NULL")
    owners = each.groupBy("window").agg(F.min("text").alias("first"), F.max("text").alias("last"))
    return each.join(owners, "window").select("item", "size", "step", "item_at", "window", (F.col("first") == F.col("last")).alias("own"))


def _laid_on(matches: DataFrame) -> DataFrame:
    """``doc, item, shift, own, first, end, whole``: each match as far as it goes; ``first`` and ``end`` are places in the item."""
    before = F.least("at", "item_at")
    length = before + F.least(F.size("words") - F.col("at"), F.size("item_words") - F.col("item_at"))
    lists = {"words": "at", "template": "at", "item_words": "item_at", "item_template": "item_at"}
    laid = matches.select("doc", "item", "own", "at", "item_at", before.alias("before"), F.size("item_words").alias("size"), *[F.slice(c, F.col(at) - before + 1, length).alias(c) for c, at in lists.items()])
    pairs = F.arrays_zip("words", "template", "item_words", "item_template")
    equal = F.array_join(F.transform(pairs, lambda p: F.when((p["words"] == p["item_words"]) | (p["template"] == p["item_template"]), "1").otherwise("0")), "")
    laid = laid.withColumn("pairs", pairs).withColumn("equal", equal)
    left = F.length(F.regexp_extract(F.substring("equal", F.lit(1), F.col("before")), "1*$", 0))
    right = F.length(F.regexp_extract(F.substring("equal", F.col("before") + 1, F.length("equal")), "^1*", 0))
    run = laid.withColumn("left", left).withColumn("run", F.slice("pairs", F.col("before") - left + 1, left + right))
    slots = F.filter("run", lambda p: p["item_template"].startswith("<"))
    values = F.array_distinct(F.transform(slots, lambda p: F.struct(p["item_words"], p["words"])))
    consistent = F.size(values) == F.size(F.array_distinct(F.transform(values, lambda v: v["item_words"])))
    exact = F.forall("run", lambda p: p["words"] == p["item_words"])
    matched = F.size("run")
    kept = run.filter(consistent & F.when(F.col("size") < LEAST, exact & (matched == F.col("size"))).otherwise(matched >= LEAST))
    return kept.select("doc", "item", (F.col("at") - F.col("item_at")).alias("shift"), "own", "size", matched.alias("matched"))


def contaminated_pairs(docs: DataFrame, items: DataFrame, key: str = "doc_id", text_col: str = "text", item_key: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``key, item_key, matched_words``: each document with each benchmark item it holds, and the longest match in words.

    Null and empty texts match nothing.  Rows with a null key can't be told apart and match nothing either.  Repeated
    rows count once.  A large benchmark is searched in blocks of about ``BLOCK_WINDOWS`` windows, each in all documents.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "decontamination")
    _texts(items, item_key, item_text_col, "item").distinct().write.parquet(f"{path}/items")
    texts = spark.read.parquet(f"{path}/items")
    benchmark_windows(texts).write.parquet(f"{path}/windows")
    wanted = spark.read.parquet(f"{path}/windows")
    groups = [tuple(r) for r in wanted.groupBy("size", "step").count().collect()]  # one, and one for each length of short items
    held, found = _texts(docs, key, text_col, "doc"), []
    laid_out = texts.select("item", F.col("words").alias("item_words"), F.col("template").alias("item_template"))
    for size, step, count in groups:
        blocks = -(-count // BLOCK_WINDOWS)
        for block in range(blocks):
            own_block = F.pmod(F.xxhash64("item"), F.lit(blocks)) == block
            some = wanted.filter((F.col("size") == size) & (F.col("step") == step) & own_block).drop("size", "step")
            hits = _windows(held, size, step).join(F.broadcast(some), "window").join(F.broadcast(laid_out.filter(own_block)), "item")
            found.append(_laid_on(hits))
    if not found:
        types = {key: docs.schema[key].dataType, item_key: items.schema[item_key].dataType, "matched_words": T.LongType()}
        return spark.createDataFrame([], T.StructType([T.StructField(c, t) for c, t in types.items()]))
    matches = reduce(DataFrame.union, found).groupBy("doc", "item", "shift").agg(F.max("matched").alias("matched"), F.max("own").alias("own"), F.first("size").alias("size"))
    whole = F.col("matched") == F.col("size")
    telling = F.col("own") & ((F.col("matched") >= MOST * F.col("size")) | (F.col("matched") >= LONG))
    pairs = matches.filter(whole | telling).groupBy("doc", "item").agg(F.max("matched").cast("long").alias("matched_words"))
    return pairs.select(F.col("doc").alias(key), F.col("item").alias(item_key), "matched_words")


def remove_contaminated(docs: DataFrame, items: DataFrame, key: str = "doc_id", **columns: str) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item; columns and other rows stay as they are."""
    found = contaminated_pairs(docs, items, key, **columns)
    bad = free_name("contaminated", docs)
    return docs.join(found.select(F.col(key).alias(bad)).distinct(), F.col(f"`{key}`") == F.col(bad), "left_anti")
