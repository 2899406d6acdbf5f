"""The best matching documents of each query text, by shared terms, with a dual-tree search.

A document is a vector with a value for each term, and so is an item (a query text); their product is the
score.  Every value is a whole number and none is negative.  Both sides form hierarchies whose nodes hold the largest value of
each coordinate below them, so the product of two nodes bounds every score between their members.  Where it is
less than the weakest of the items' scores that are last in their lists so far, the whole batch of pairs is left out,
and nothing is lost.

A first search over a part of the documents finds scores that each item's list is sure to reach.  With these in hand, the tasks
of the search over all documents pass on few rows that don't stay.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkstats.llm.columns import ascii_lower
from sparkstats.sources.storage import run_dir

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# What stands for each byte of a text: terms in lower case, and a space between them.
_BYTES = bytes(b | 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
ITEM_ENTRIES = 16_384  # terms of items that are searched at once
CHUNK = 1024  # documents in a tree
DOCUMENT_LEAF, ITEM_LEAF, FAN = 4, 1, 4  # small leaves: maxima over unlike texts bound little
FIRST_PART = 32  # one document in so many takes part in the first search


def terms(text: bytes) -> list[bytes]:
    """All terms of a text in UTF-8, in their order."""
    return text.translate(_BYTES).split()


@dataclass(frozen=True)
class Items:
    """Some query texts: for each of their terms' entries the item's number, the term's number and its repeats."""

    keys: list
    vocabulary: dict[bytes, int]
    item: np.ndarray
    term: np.ndarray
    repeats: np.ndarray


def item_blocks(items: DataFrame, item_key: str, text_col: str) -> Iterator[Items]:
    """All items with their terms, about ``ITEM_ENTRIES`` entries at a time."""
    found = F.regexp_extract_all(ascii_lower(F.col(text_col)), F.lit(TERM_PATTERN), 0)
    rows = items.select(F.col(item_key).alias("key"), F.col(text_col).alias("text")).distinct()
    rows = rows.select("key", F.xxhash64("key", "text").alias("row"), found.alias("terms")).filter(F.size("terms") > 0)
    path = run_dir(items.sparkSession, "search_items")
    rows.write.parquet(path)
    rows = items.sparkSession.read.parquet(path)
    blocks = math.ceil((rows.agg(F.sum(F.size("terms"))).first()[0] or 0) / ITEM_ENTRIES)
    for block in range(blocks):
        some = sorted(rows.filter(F.pmod("row", F.lit(blocks)) == block).collect(), key=lambda r: r.row)
        vocabulary: dict[bytes, int] = {}
        entries = [(i, vocabulary.setdefault(t.encode(), len(vocabulary)), n) for i, r in enumerate(some) for t, n in Counter(r.terms).items()]
        if entries:
            yield Items([r.key for r in some], vocabulary, *np.array(entries, np.int64).T)


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``key, n, terms, counts`` of each document with a term: all its terms, and those in ``vocabulary`` with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, len(whole), CHUNK):
                batch = whole.slice(first, CHUNK)
                sizes, numbers, counts = [], [], []
                for text in batch["text"].cast(pa.binary()):
                    words = terms(text.as_py() or b"")
                    known = [(vocabulary[t], n) for t, n in Counter(words).items() if t in vocabulary]
                    sizes.append(len(words))
                    numbers.append([t for t, _ in known])
                    counts.append([n for _, n in known])
                yield pa.record_batch({"key": batch["key"], "n": pa.array(sizes, pa.int64()), "terms": pa.array(numbers, pa.list_(pa.int32())), "counts": pa.array(counts, pa.list_(pa.int64()))})

    return docs.mapInArrow(count, f"key {dict(docs.dtypes)['key']}, n long, terms array<int>, counts array<long>").filter("n > 0")


def pooled(values: np.ndarray, size: int, pick: Callable = np.max, fill: float = 0) -> np.ndarray:
    """``pick`` over every ``size`` rows of ``values``, the last ones filled up with ``fill``."""
    missing = -len(values) % size
    filled = np.concatenate([values, np.full((missing, *values.shape[1:]), fill, values.dtype)]) if missing else values
    return pick(filled.reshape(-1, size, *values.shape[1:]), axis=1)


def hierarchy(rows: np.ndarray, leaf: int) -> list[np.ndarray]:
    """Coordinate maxima of the nodes of each level, from the leaves (``leaf`` rows each) to the root."""
    levels = [pooled(rows, leaf)]
    while len(levels[-1]) > 1:
        levels.append(pooled(levels[-1], FAN))
    return levels


def by_strongest(rows: np.ndarray) -> np.ndarray:
    """An order of ``rows`` in which those with the same largest coordinate are neighbours."""
    return np.argsort(rows.argmax(1), kind="stable")


class Search:
    """The best documents of some items among those seen so far."""

    def __init__(self, items: np.ndarray, top: int, least: np.ndarray):
        self.order, self.top = by_strongest(items), top
        self.items, self.least = items[self.order], least[self.order]
        self.levels = hierarchy(self.items, ITEM_LEAF)
        self.columns = [np.flatnonzero(leaf) for leaf in self.levels[0]]
        self.scores = [np.zeros(0, np.int64) for _ in items]
        self.keys = [np.zeros(0, np.int64) for _ in items]
        self.compared = 0  # pairs whose scores were computed

    def _add(self, item: int, scores: np.ndarray, keys: np.ndarray) -> None:
        near = scores >= self.least[item]
        if not near.any():
            return
        scores, keys = np.concatenate([self.scores[item], scores[near].astype(np.int64)]), np.concatenate([self.keys[item], keys[near]])
        best = np.lexsort((keys, -scores))[: self.top]
        self.scores[item], self.keys[item] = scores[best], keys[best]
        if len(best) == self.top:
            self.least[item] = max(self.least[item], scores[best[-1]])

    def near_leaves(self, documents: list[np.ndarray]) -> np.ndarray:
        """Bound of each pair of a document leaf and an item leaf, or -1 where a pair of nodes above them rules it out."""
        least = [pooled(self.least, ITEM_LEAF, np.min, np.iinfo(np.int64).max)]
        for _ in self.levels[1:]:
            least.append(pooled(least[-1], FAN, np.min, np.iinfo(np.int64).max))
        bounds = np.zeros((1, 1))
        for level in range(max(len(documents), len(self.levels)) - 1, -1, -1):
            d, i = min(level, len(documents) - 1), min(level, len(self.levels) - 1)
            if level < len(documents) - 1:
                bounds = bounds.repeat(FAN, 0)[: len(documents[d])]
            if level < len(self.levels) - 1:
                bounds = bounds.repeat(FAN, 1)[:, : len(self.levels[i])]
            rows, columns = (np.flatnonzero((bounds >= 0).any(axis)) for axis in (1, 0))
            alive, bounds = bounds >= 0, np.full(bounds.shape, -1.0)
            if len(rows):
                bounds[np.ix_(rows, columns)] = documents[d][rows] @ self.levels[i][columns].T
            bounds[~alive | (bounds < least[i])] = -1
        return bounds

    def add(self, documents: np.ndarray, keys: np.ndarray) -> None:
        """Search up to ``CHUNK`` documents, the most promising leaves first."""
        order = by_strongest(documents)
        documents, keys = documents[order], keys[order]
        bounds = self.near_leaves(hierarchy(documents, DOCUMENT_LEAF))
        for leaf, columns in enumerate(self.columns):
            items = range(leaf * ITEM_LEAF, min((leaf + 1) * ITEM_LEAF, len(self.items)))
            wanted = self.items[items.start : items.stop, columns].T
            promising = np.argsort(-bounds[:, leaf])
            for first in range(0, len(promising), FAN):
                some = promising[first : first + FAN]
                some = some[bounds[some, leaf] >= max(0, self.least[items.start : items.stop].min())]
                if not len(some):
                    break
                rows = (some[:, None] * DOCUMENT_LEAF + np.arange(DOCUMENT_LEAF)).ravel()
                rows = rows[rows < len(documents)]
                scores = documents[np.ix_(rows, columns)] @ wanted
                self.compared += scores.size
                for number, item in enumerate(items):
                    self._add(item, scores[:, number], keys[rows])


def best_documents(counted: DataFrame, items: Items, weights: np.ndarray, n_docs: int, n_terms: int, top: int, least: np.ndarray) -> DataFrame:
    """``item, key, score``: the ``top`` documents of each item in each task, if they reach the item's ``least``."""
    # Products of floating-point numbers are faster, and exact as long as they are below 2**53.
    totals = np.bincount(items.item, items.repeats * weights[items.term]) * 1_000_000
    kind = np.float64 if totals.max() < 1 << 53 else np.int64
    matrix = np.zeros((len(items.keys), len(weights)), kind)
    matrix[items.item, items.term] = items.repeats * weights[items.term]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Search(matrix, top, least.copy())
        for whole in batches:
            for first in range(0, len(whole), CHUNK):
                batch = whole.slice(first, CHUNK)
                row = np.repeat(np.arange(len(batch)), batch["terms"].value_lengths().to_numpy())
                size = 75 + 25 * batch["n"].to_numpy() * n_docs // n_terms
                term, count = (batch[c].flatten().to_numpy() for c in ("terms", "counts"))
                documents = np.zeros((len(batch), len(weights)), kind)
                documents[row, term] = 1_000_000_000 * count // (1000 * count + 12 * size[row])
                found.add(documents, batch["key"].to_numpy())
        for number, scores, keys in zip(found.order.tolist(), found.scores, found.keys):
            if len(keys):
                yield pa.record_batch({"item": pa.array(np.full(len(keys), number, np.int32)), "key": keys, "score": scores})

    return counted.select("key", "n", "terms", "counts").mapInArrow(search, "item int, key long, score long")


def _search_block(docs: DataFrame, items: Items, top: int) -> DataFrame:
    """``item, rank, key, score`` of the items of one block."""
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "search")
    count_terms(docs, items.vocabulary).write.parquet(f"{path}/counted")
    counted = spark.read.parquet(f"{path}/counted")
    n_docs, n_terms = (x or 0 for x in counted.select(F.count("*"), F.sum("n")).first())
    holding = np.zeros(len(items.vocabulary), np.int64)
    for term, rows in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # a row for each of the items' terms
        holding[term] = rows
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    named = counted.filter(F.col("key").isNotNull() & (F.size("terms") > 0))

    def best(rows: DataFrame, least: np.ndarray) -> DataFrame:
        order = Window.partitionBy("item").orderBy(F.desc("score"), "key")
        found = best_documents(rows, items, weights, n_docs, max(n_terms, 1), top, least)
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)

    least = np.ones(len(items.keys), np.int64)
    for item, score in best(named.filter(F.pmod(F.xxhash64("key"), F.lit(FIRST_PART)) == 0), least).filter(F.col("rank") == top).select("item", "score").collect():
        least[item] = max(1, score)
    best(named, least).write.parquet(f"{path}/found")
    return spark.read.parquet(f"{path}/found")


def search(docs: DataFrame, items: DataFrame, key: str = "doc_id", text_col: str = "text", item_key: str = "item_id", item_text_col: str = "text", top: int = 20) -> DataFrame:
    """``item_key, rank, key, score``: the ``top`` documents with the highest scores above 0 for each item, equal ones by key.

    A term's weight is floor(1000 ln((2 N + 2) / (2 df + 1))), for N documents with terms of which df hold it.  It counts
    once for each time that the item has it, times 10**9 tf // (1000 tf + 12 m) for its tf occurrences in the document, where m is
    75 and 25 times the document's length in terms of the mean one, rounded down.

    Keys of documents are integers.  Null and empty texts have no terms.  Repeated documents take a rank each; those with a null key count in
    N and df, but have no rank.  Repeated items count once; different texts under one item key have a list each.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text_col).alias("text"))
    item_type = dict(items.dtypes)[item_key]
    result = spark.createDataFrame([], f"`{item_key}` {item_type}, rank int, `{key}` long, score long")
    for block in item_blocks(items, item_key, item_text_col):
        keys = spark.createDataFrame(list(enumerate(block.keys)), f"item int, item_key {item_type}")
        found = _search_block(texts, block, top).join(keys, "item")
        result = result.union(found.select("item_key", "rank", "key", "score"))
    return result
