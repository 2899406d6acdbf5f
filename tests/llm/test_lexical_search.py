import math
import random
import re
from collections import Counter

import numpy as np

from sparkstats.llm import lexical_search, queries

TERM = re.compile(lexical_search.TERM_PATTERN)
LOWER = {c: c + 32 for c in range(65, 91)}


def _terms(text):
    return TERM.findall((text or "").translate(LOWER))


def brute_force(docs, items, top=20):
    """``(item, rank, doc, score)`` of all pairs, for (key, text) rows."""
    held = [(key, terms, Counter(terms)) for key, text in docs if (terms := _terms(text))]
    n_docs, n_terms = len(held), sum(len(terms) for _, terms, _ in held)
    df = Counter(t for _, _, counts in held for t in counts)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in df.items()}
    found = set()
    for item, text in items:
        scored = []
        for key, terms, tf in held:
            m = 75 + 25 * len(terms) * n_docs // n_terms
            score = sum(weight[t] * (1_000_000_000 * tf[t] // (1000 * tf[t] + 12 * m)) for t in _terms(text) if t in tf)
            if score > 0 and key is not None:
                scored.append((-score, key))
        found |= {(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scored)[:top], 1)}
    return found


def _found(result):
    rows = [tuple(r) for r in result.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_the_given_documents(spark, data_root):
    base = f"{data_root}/sf0.01"
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{base}/{t}.parquet").select(k, "text").collect()] for t, k in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert _found(queries.ranked_documents(spark, base)) == brute_force(docs, items)


def test_ties_copies_and_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "ITEM_ENTRIES", 40)
    random.seed(3)
    words = [f"w{i}" for i in range(30)] + ["Ä", "ä", "x_y", "it's", "N B"]
    docs = [(i, " ".join(random.choices(words, range(1, 36), k=random.randint(1, 20)))) for i in range(300)]
    docs += [(1000 + i, docs[7][1]) for i in range(300)] + [docs[8]]
    items = [(i, " ".join(random.choices(words, k=6))) for i in range(30)] + [(99, "nowhere"), (98, None), (97, "?!")]
    got = lexical_search.search(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items + items[:3], "item_id int, text string"), top=5)
    assert _found(got) == brute_force(docs, items, 5)


def test_most_pairs_are_left_out():
    random.seed(1)
    rng = np.random.default_rng(1)
    documents = (rng.random((4096, 400)) < 0.02) * rng.integers(1, 100, (4096, 400)).astype(float)
    items = (rng.random((64, 400)) < 0.01) * rng.integers(1, 100, (64, 400)).astype(float)
    search = lexical_search.Search(items, 3, np.ones(64, np.int64))
    for first in range(0, 4096, 1024):
        search.add(documents[first : first + 1024], np.arange(first, first + 1024))
    scores = documents @ items.T
    for item, got in zip(search.order, search.scores):
        assert got.tolist() == [s for s in np.sort(scores[:, item])[::-1][:3] if s > 0]
    assert search.compared < scores.size / 2


def test_odd_rows(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "the same word", 5), (None, "naïve ZOë", 5)], "item_id long, text string, score int")
    docs = [(r.doc_id, r.text) for r in odd_docs.collect()]
    rows = [tuple(r) for r in lexical_search.search(odd_docs, items).collect()]
    assert {(i, k, s) for i, _, k, s in rows} == {(i, k, s) for i, _, k, s in brute_force(docs, [(1, "the same word"), (None, "naïve ZOë")])}
    assert sorted(r[1] for r in rows if r[0] == 1) == [1, 2, 3]
    assert lexical_search.search(no_docs, items).count() == lexical_search.search(odd_docs, items.limit(0)).count() == 0
