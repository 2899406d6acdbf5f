import math
from fractions import Fraction

import numpy as np
import pytest

from sparkstats.llm import queries, whitening

SCHEMA = "vec_id long, embedding array<float>, component string"


def _expected(vectors):
    """Usable vectors as whole numbers, their distinct count, exact sums and exact covariances."""
    usable = [(i, v) for i, v in vectors if v and all(c is not None and math.isfinite(c) for c in v)]
    whole = [(i, tuple(math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v)) for i, v in usable]
    fit = sorted({x for _, x in whole})
    n, size = len(fit), len(fit[0])
    sums = [sum(x[a] for x in fit) for a in range(size)]
    cov = [[float(sum(Fraction(n * x[a] - sums[a]) * (n * x[b] - sums[b]) for x in fit) / n**3) for b in range(size)] for a in range(size)]
    return whole, n, sums, np.array(cov)


def _check(rows, vectors, components=16):
    whole, n, sums, cov = _expected(vectors)
    values, axes = np.linalg.eigh(cov)
    values, axes = values[::-1], axes[:, ::-1]
    k = min(components, len(sums))
    assert len(rows) == len(whole) * k
    got = {}
    for r in rows:
        got.setdefault((r.vec_id, r.deviation), {})[r.component] = r
    for key, x in whole:
        deviation = sum((n * c - s) ** 2 for c, s in zip(x, sums))
        mine = got[key, deviation]
        for c in range(1, k + 1):
            expected = sum(float(Fraction(n * v - s, n)) * a for v, s, a in zip(x, sums, axes[:, c - 1])) / values[c - 1] ** 0.5
            assert abs(mine[c].whitened) == pytest.approx(abs(expected), abs=1e-7)
            assert mine[c].explained == pytest.approx(values[c - 1] / values.sum(), rel=1e-9) and mine[c].n == n
            assert mine[c].identity_error < 1e-9


def test_equals_exact_fractions(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, [float(np.float32(c)) for c in rng.normal(3, 1, 5) * [1, 2, 4, 8, 1000]]) for i in range(60)]
    # Made-up odd rows: repeats, and vectors that are null, empty or hold what can't be used.
    odd = [(1, vectors[1][1]), (None, vectors[2][1]), (70, None), (71, []), (72, [1.0, None, 1.0, 1.0, 1.0]), (73, [float("inf")] * 5), (74, [float("nan")] * 5)]
    rows = spark.createDataFrame([(*v, "x") for v in vectors + odd], SCHEMA)
    _check(whitening.whitened_vectors(rows, components=3).collect(), vectors + odd, 3)


def test_the_given_vectors(spark, data_root):
    base = f"{data_root}/sf0.001"
    vectors = [tuple(r) for r in spark.read.parquet(f"{base}/embeddings.parquet").select("vec_id", "embedding").collect()]
    _check(queries.whitened_embeddings(spark, base).collect(), vectors)


def test_sizes_beyond_64_bits_stay_exact(spark):
    rows = spark.createDataFrame([(i, [c, 1.0], "x") for i, c in enumerate([3e9, -3e9, 1e38, 0.0])], SCHEMA)
    got = whitening.whitened_vectors(rows).collect()
    assert {r.component for r in got} == {1} and max(r.identity_error for r in got) < 1e-9
    assert {r.vec_id for r in got if r.deviation is None} == {0, 1, 2, 3}


def test_nothing_to_whiten(spark):
    for vectors in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whitening.whitened_vectors(spark.createDataFrame([(*v, "x") for v in vectors], SCHEMA)).collect() == []
