from functools import reduce

import numpy as np
import pytest
import xxhash

from sparkstats.llm import simhash
from sparkstats.llm.components import smallest_reachable


def test_fingerprint_is_the_majority_of_each_bit():
    words = "a b c a b c d".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(5)]
    assert simhash.fingerprint("A b\nc a  B c d") == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 5)
    assert simhash.fingerprint("One two") == xxhash.xxh64_intdigest("one two", 42)
    assert simhash.fingerprint(" \n") == simhash.fingerprint(None) == 0


def _planted(n=600, seed=5):
    """Random values, with chains of neighbours a few bits apart."""
    rng = np.random.default_rng(seed)
    values = [int(v) for v in rng.integers(0, 1 << 63, n)]
    for _ in range(n):
        base = values[rng.integers(0, len(values))]
        values.append(reduce(lambda v, b: v ^ (1 << int(b)), rng.integers(0, 64, rng.integers(1, 6)), base))
    return np.unique(np.array(values, np.uint64))


def _groups(values, radius):
    """Smallest member of each value's group, by comparing all pairs."""
    group = np.arange(len(values))
    for i in range(len(values)):
        for j in np.flatnonzero(np.bitwise_count(values ^ values[i]) <= radius):
            group[group == max(group[i], group[j])] = min(group[i], group[j])
    return group


def test_tree_finds_all_neighbours():
    values = _planted(200)
    found = {(int(node), int(q)) for node, near in simhash.BKTree(values).search(values, 3) for q in near}
    distance = np.bitwise_count(values[:, None] ^ values[None, :])
    assert found == {tuple(map(int, p)) for p in np.argwhere(distance <= 3)}


@pytest.mark.parametrize("tree_size", [simhash.TREE_SIZE, 2])
def test_groups_equal_those_of_all_pairs(spark, scratch, monkeypatch, tree_size):
    monkeypatch.setattr(simhash, "TREE_SIZE", tree_size)
    values = _planted()
    signed = [int(v) for v in values.view(np.int64)]
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "value long"))
    nodes = spark.createDataFrame(list(zip(signed, range(len(signed)))), "node long, label long")
    got = {r.node: r.label for r in smallest_reachable(links, nodes, f"{scratch}/groups").collect()}
    assert [got[v] for v in signed] == list(_groups(values, 3))


def test_odd_rows(odd_docs, no_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert {r.component_id for r in rows if r.doc_id in (2, 3, 5)} == {2}
    assert [r.component_id for r in rows if r.doc_id == 1] == [1, 1]
    assert [r.component_id for r in rows if r.doc_id is None] == [None]
    assert simhash.near_duplicates(no_docs).count() == 0


def test_a_radius_beyond_the_shards_is_refused(odd_docs):
    with pytest.raises(ValueError):
        simhash.near_duplicates(odd_docs, radius=simhash.MAX_BITS + 1)
