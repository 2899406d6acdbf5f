"""SimHash near-duplicate groups, with links found by BK-trees.

A 64-bit fingerprint has a bit set where more than half of the text's shingle hashes
have it.  Fingerprints within ``MAX_BITS`` bits of each other are linked, and linked
documents form a group.

Two fingerprints that differ in at most 3 bits agree on at least two of five blocks of
bits.  Every distinct fingerprint therefore goes to ten shards, one for each pair of
blocks with their values, and only fingerprints of one shard are compared.  A BK-tree
in each shard keys a node's children by their Hamming distance to it; a search
follows only the edges whose distance is within the radius of its own.  Trees hold
``TREE_SIZE`` fingerprints at most: a larger shard has several, and all its
fingerprints search each.  A task streams one shard after the other, and keeps a
spanning set of links instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkstats.llm.columns import LOWER, WORDS, free_name
from sparkstats.llm.components import smallest_reachable
from sparkstats.sources.storage import run_dir

SHINGLE = 3
MAX_BITS = 3
SEED = 42
TREE_SIZE = 20_000
BLOCK_BITS = (13, 13, 13, 13, 12)  # MAX_BITS + 2 blocks


def fingerprint(text: str | None, size: int = SHINGLE) -> int:
    """SimHash of a whole text; 0 for a text without words."""
    words = WORDS.findall((text or "").translate(LOWER))
    if not words:
        return 0
    if len(words) < size:
        shingles = [" ".join(words)]
    else:
        shingles = map(" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65536):
        part = hashes[start : start + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, size: int = SHINGLE) -> Column:
    """:func:`fingerprint` of a column, as a signed long with the same bits."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), size) for t in texts], np.uint64).view(np.int64))

    return simhash(text)


class BKTree:
    """Distinct fingerprints; the children of a node are keyed by their Hamming distance to it."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.children: list[dict[int, int]] = [{} for _ in values]
        waiting = [np.arange(len(values))] if len(values) else []
        while waiting:
            node, *rest = (members := waiting.pop())[:1], members[1:]
            rest = rest[0]
            distance = np.bitwise_count(values[rest] ^ values[node[0]])
            for d in np.unique(distance):
                child = rest[distance == d]
                self.children[node[0]][int(d)] = int(child[0])
                waiting.append(child)

    def search(self, queries: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """For each node that has some: the node and the numbers of the ``queries`` within ``radius`` of it."""
        waiting = [(0, np.arange(len(queries)))] if len(self.values) else []
        while waiting:
            node, at = waiting.pop()
            distance = np.bitwise_count(queries[at] ^ self.values[node]).astype(np.int16)
            if len(near := at[distance <= radius]):
                yield node, near
            for d, child in self.children[node].items():
                if len(follow := at[np.abs(distance - d) <= radius]):
                    waiting.append((child, follow))


def spanning_links(tree: BKTree, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same fingerprints into groups as all links between tree and queries do; at most one for each."""
    values = np.concatenate([tree.values, queries])
    group = np.arange(len(values))
    for node, near in tree.search(queries, radius):
        joined = group[near + len(tree.values)]
        if (joined != group[node]).any():
            joined = np.unique(np.append(joined, group[node]))
            group[np.isin(group, joined)] = joined[0]
    linked = np.flatnonzero((group != np.arange(len(values))) & (values != values[group]))
    return values[linked], values[group[linked]]


def shard_keys(value: Column) -> Column:
    """The ten shards of a fingerprint: a pair of blocks, and the bits of both."""
    keys = []
    starts = np.cumsum([0, *BLOCK_BITS])
    for pair, (i, j) in enumerate(combinations(range(len(BLOCK_BITS)), 2)):
        a, b = (F.shiftrightunsigned(value, int(starts[k])).bitwiseAND(F.lit((1 << BLOCK_BITS[k]) - 1)) for k in (i, j))
        keys.append(F.shiftleft(F.lit(pair).cast("long"), 26) + F.shiftleft(a, 13) + b)
    return F.array(*keys)


def near_links(values: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """``a, b``: enough pairs of near values to join every group; ``values`` has one column of distinct longs, ``value``."""
    if radius > MAX_BITS:
        raise ValueError(f"the shards find pairs of up to {MAX_BITS} differing bits, not {radius}")
    sharded = values.select("value", F.explode(shard_keys(F.col("value"))).alias("shard"))
    trees = sharded.groupBy("shard").agg(F.count("*").alias("n")).filter("n > 1").select("shard", F.ceil(F.col("n") / TREE_SIZE).alias("trees"))
    placed = sharded.join(trees, "shard").withColumn("own", F.pmod(F.xxhash64("value"), F.col("trees")))
    # Each fingerprint searches its own tree and those before it, so each pair of trees meets once.
    searches = placed.select("shard", "value", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("own"))).alias("tree"))
    ordered = searches.select("shard", "tree", (F.col("own") > F.col("tree")).alias("guest"), "value")
    # A fixed number of partitions: these rows are few bytes but much work, and by their size alone would share a task.
    ordered = ordered.repartition(int(values.sparkSession.conf.get("spark.sql.shuffle.partitions")), "shard", "tree")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree, queries in tree_blocks(batches):
            a, b = spanning_links(tree, queries, radius)
            if len(a):
                yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})

    return ordered.sortWithinPartitions("shard", "tree", "guest").mapInArrow(search, "a long, b long")


def tree_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[BKTree, np.ndarray]]:
    """Each tree with the fingerprints that search it: first its own, then guests in blocks of ``TREE_SIZE``."""
    current, members, guests, tree = None, [], [], None

    def flush():
        nonlocal members, guests, tree
        if members:
            tree = BKTree(np.concatenate(members))
            members = []
            if len(tree.values) > 1:
                yield tree, tree.values
        if guests and tree is not None:  # by chance, a tree may have no members
            yield tree, np.concatenate(guests)
        guests = []

    for batch in batches:
        shard, number = (batch[c].to_numpy() for c in ("shard", "tree"))
        guest, value = batch["guest"].to_numpy(zero_copy_only=False), batch["value"].to_numpy().view(np.uint64)
        change = (shard[1:] != shard[:-1]) | (number[1:] != number[:-1]) | (guest[1:] != guest[:-1])
        cuts = np.concatenate([[0], np.flatnonzero(change) + 1, [len(shard)]])
        for i, j in zip(cuts[:-1], cuts[1:]):
            if i == j:
                continue
            if (shard[i], number[i]) != current:
                yield from flush()
                current, tree = (shard[i], number[i]), None
            (guests if guest[i] else members).append(value[i:j])
            if guest[i] and sum(map(len, guests)) >= TREE_SIZE:
                yield from flush()
    yield from flush()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text_col: str = "text", size: int = SHINGLE, radius: int = MAX_BITS) -> DataFrame:
    """``key, fingerprint, component_id`` of each row: the smallest key that its links reach.

    ``fingerprint`` is a long.  Texts without words share fingerprint 0 and so form one group.  Repeated rows stay; a
    null key has its own fingerprint's group, whose id is null only where all its keys are.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "simhash")
    docs.select(F.col(key).alias("key"), fingerprint_column(F.col(text_col), size).alias("value")).write.parquet(f"{path}/fingerprints")
    prints = spark.read.parquet(f"{path}/fingerprints")
    classes = prints.groupBy("value").agg(F.min("key").alias("first"))
    classes.write.parquet(f"{path}/classes")
    classes = spark.read.parquet(f"{path}/classes")
    links = near_links(classes.select("value"), radius)
    groups = smallest_reachable(links, classes.select(F.col("value").alias("node"), F.col("first").alias("label")), f"{path}/groups")
    named = groups.select(F.col("node").alias("value"), F.col("label").alias("component_id"))
    return prints.join(named, "value").select(F.col("key").alias(key), F.col("value").alias("fingerprint"), "component_id")
