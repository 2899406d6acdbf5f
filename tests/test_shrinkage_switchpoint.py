import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkstats.functions.distributions import log_beta
from sparkstats.operators import shrinkage, switchpoint

TRIALS = [int(v) for v in """20 20 20 20 20 20 20 19 19 19 19 18 18 17 20 20 20 20 19 19 18 18
25 24 23 20 20 20 20 20 20 10 49 19 46 27 17 49 47 20 20 13 48 50
20 20 20 20 20 20 20 48 19 19 19 22 46 49 20 20 23 19 22 20 20 20
52 47 46 24""".split()]
SUCCESSES = [int(v) for v in """0 0 0 0 0 0 0 0 0 0 0 0 0 0 1 1 1 1 1 1 1 1 2 2 2 2 2 2 2 2
2 1 5 2 5 3 2 7 7 3 3 2 9 10 4 4 4 4 4 4 4 10 4 4 4 5 11 12
5 5 6 5 6 6 6 6 16 15 15 9""".split()]
COUNTS = [int(v) for v in """4 5 4 0 1 4 3 4 0 6 3 3 4 0 2 6 3 3 5 4 5 3 1 4 4 1 5 5 3 4 2 5
2 2 3 4 2 1 3 2 2 1 1 1 1 3 0 0 1 0 1 1 0 0 3 1 0 3 2 2 0 1 1 1
0 1 0 1 0 0 0 2 1 0 0 0 1 1 0 2 3 3 1 1 2 1 1 1 1 2 4 2 0 0 1 4
0 0 0 1 0 0 0 0 0 1 0 0 1 0 1""".split()]


def test_seventy_unit_study(spark):
    rows = [(1, i, n, x) for i, (n, x) in enumerate(zip(TRIALS, SUCCESSES))]
    units = spark.createDataFrame(rows, "study_id long, unit_id long, n long, x long").cache()
    summary = shrinkage.rate_summary(units).first()
    assert (summary.units, summary.trials, summary.successes) == (70, 1725, 263)
    assert summary.pooled_rate == pytest.approx(0.152464, abs=1e-6)
    assert summary.mean_rate == pytest.approx(0.136007, abs=1e-6)
    fit = shrinkage.fit_rate_prior(units).first()
    assert (fit.a_mean, fit.b_mean) == pytest.approx((2.042351, 12.217146), abs=1e-6)
    assert 0 < fit.edge_mass < 1
    shrunk = {r.unit_id: r.shrunk_rate for r in shrinkage.shrink_rates(units).collect()}
    assert shrunk[0] == pytest.approx(0.059249, abs=1e-6)
    assert shrunk[69] == pytest.approx(0.289152, abs=1e-6)


def test_grouped_fit_equals_separate_fits(spark):
    rows = [(g, i, n, x) for g in (1, 2) for i, (n, x) in enumerate(zip(TRIALS, SUCCESSES)) if g == 1 or i % 2 == 0]
    units = spark.createDataFrame(rows, "study_id long, unit_id long, n long, x long")
    both = {r.study_id: r for r in shrinkage.fit_rate_prior(units).collect()}
    alone = shrinkage.fit_rate_prior(units.filter("study_id = 2")).first()
    assert (both[2].a_mean, both[2].b_mean) == pytest.approx((alone.a_mean, alone.b_mean), rel=1e-12)


def test_weights_sum_to_one(spark):
    rows = [(1, i, n, x) for i, (n, x) in enumerate(zip(TRIALS, SUCCESSES))]
    units = spark.createDataFrame(rows, "study_id long, unit_id long, n long, x long")
    w = shrinkage.prior_grid_weights(units).agg(F.sum("w").alias("s"), F.count("*").alias("c")).first()
    assert w.s == pytest.approx(1.0) and w.c == 56 * 56


def test_grids_of_many_studies_do_not_share_a_task(spark):
    rows = [(g, i, n, x) for g in range(40) for i, (n, x) in enumerate(zip(TRIALS, SUCCESSES))]
    units = spark.createDataFrame(rows, "study_id long, unit_id long, n long, x long")
    grids = shrinkage.prior_grid_weights(units).groupBy("study_id", F.spark_partition_id().alias("task")).count().collect()
    assert sorted((r.study_id, r["count"]) for r in grids) == [(g, 56 * 56) for g in range(40)]
    assert len({r.task for r in grids}) > 4


def test_study_of_several_batches(spark):
    n = 10 + np.arange(25_000) % 13
    x = np.arange(25_000) % 7
    rows = [(s, i, int(n[i]), int(x[i])) for i in range(25_000) for s in ((1, 2) if i < 100 else (1,))]
    fit = shrinkage.fit_rate_prior(spark.createDataFrame(rows, "study_id long, unit_id long, n long, x long")).orderBy("study_id").collect()
    mid = 1 + (np.arange(56) + 0.5) / 4
    a, b = mid[:, None, None], mid[None, :, None]
    for row, count in zip(fit, (25_000, 100)):
        pairs, times = np.unique(np.stack([n[:count], x[:count]]), axis=1, return_counts=True)
        log_w = ((log_beta(a + pairs[1], b + pairs[0] - pairs[1]) - log_beta(a, b)) * times).sum(axis=2)
        w = np.exp(log_w - log_w.max())
        assert row.units == count
        assert (row.a_mean, row.b_mean) == pytest.approx(((w * a[..., 0]).sum() / w.sum(), (w * b[..., 0]).sum() / w.sum()), rel=1e-6)


def test_switchpoint_fixture(spark):
    rows = [("s", t, c) for t, c in enumerate(COUNTS)]
    dense = spark.createDataFrame(rows, "series string, t int, events long")
    r = switchpoint.poisson_switchpoint(dense, "series").first()
    assert (r.periods, r.total) == (111, 191)
    assert r.s_mode == 41
    assert r.s_prob == pytest.approx(0.240150, abs=1e-6)
    assert r.s_mean == pytest.approx(40.002758, abs=1e-6)
    assert r.early_rate == pytest.approx(3.066227, abs=1e-6)
    assert r.late_rate == pytest.approx(0.936064, abs=1e-6)
    steps = {row.t: row.rate for row in switchpoint.step_rate(dense, switchpoint.poisson_switchpoint(dense, "series"), "series").collect()}
    assert steps[40] == pytest.approx(r.early_rate) and steps[41] == pytest.approx(r.late_rate)


def test_dense_counts_fill_gaps_and_keep_null_series(spark):
    counts = spark.createDataFrame([("a", 1, 3), (None, 0, 2)], "series string, t int, events long")
    dense = switchpoint.dense_counts(counts, counts.select("series"), "series", 3)
    got = sorted((r.series or "", r.t, r.events) for r in dense.collect())
    assert got == [("", 0, 2), ("", 1, 0), ("", 2, 0), ("a", 0, 0), ("a", 1, 3), ("a", 2, 0)]
