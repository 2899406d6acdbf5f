import math

import numpy as np
import pytest

from sparkstats.functions import distributions as D
from sparkstats.operators import intervals

SAMPLE = [32.0, 34.0, 36.0, 36.0, 38.0, 40.0]


def _stats(spark, rows):
    df = spark.createDataFrame(rows, "sample_id long, seq int, value double, true_mean double")
    return intervals.sample_stats(df, carry=("true_mean",))


def test_sample_intervals_fixture(spark):
    rows = [(1, i, v, 36.0) for i, v in enumerate(SAMPLE)]
    rows += [(1, 0, SAMPLE[0], 36.0)]  # a repeated (sample, seq) copy counts once
    rows += [(2, 0, None, 5.0), (3, 0, 7.0, 7.0), (3, 1, 7.0, 7.0)]  # all-null and constant samples
    stats = _stats(spark, rows).cache()
    m = {r.sample_id: r for r in stats.collect()}
    assert m[1].n == 6 and m[1].mean == pytest.approx(36.0) and m[1].sd_pop == pytest.approx(2.581989, abs=1e-6)
    assert m[2].n == 0 and m[2].mean is None
    z = {r.sample_id: r for r in intervals.mean_ci_z(stats).collect()}
    assert (z[1].lo, z[1].hi) == pytest.approx((33.934017, 38.065983), abs=1e-6)
    assert z[2].lo is None and z[3].lo is None
    t = {r.sample_id: r for r in intervals.mean_ci_t(stats).collect()}
    assert (t[1].lo, t[1].hi) == pytest.approx((33.290369, 38.709631), abs=1e-6)
    b = {r.sample_id: r for r in intervals.normal_posterior(stats).collect()}
    assert (b[1].mu_lo, b[1].mu_hi) == pytest.approx((33.031748, 38.968252), abs=1e-6)
    assert b[1].sigma_lo < b[1].sigma_mean < b[1].sigma_hi
    assert b[3].mu_lo is None and b[3].sigma_mean is None


def test_sigma_posterior_mass_and_equal_density():
    n, s2 = np.array([6.0, 30.0, 100.0]), np.array([8.0, 2.5, 16.0])
    mean, lo, hi = D.sigma_posterior(n, s2)
    k, a = (n - 1) / 2, (n - 1) * s2 / 2
    mass = (1 - D.gammainc(k, a / hi**2)) - (1 - D.gammainc(k, a / lo**2))
    assert mass == pytest.approx(0.95, abs=1e-9)

    def logpdf(u):
        return -n * np.log(u) - a / u**2

    assert logpdf(lo) == pytest.approx(logpdf(hi), abs=1e-8)
    # mean by numerical integration
    for i in range(3):
        grid = np.linspace(1e-3, 50 * math.sqrt(s2[i]), 400001)
        dens = np.exp(-n[i] * np.log(grid) - a[i] / grid**2 - (-n[i] * np.log(grid) - a[i] / grid**2).max())
        assert mean[i] == pytest.approx((grid * dens).sum() / dens.sum(), rel=1e-4)


def _units(spark, pairs):
    rows = [(i, n, x) for i, (n, x) in enumerate(pairs)]
    return spark.createDataFrame(rows, "unit_id long, n long, x long")


def test_wald_and_t_intervals(spark):
    units = _units(spark, [(30, 29), (30, 30), (1, 0)])
    norm = {r.unit_id: r for r in intervals.proportion_ci_normal(units).collect()}
    assert (norm[0].lo, norm[0].hi) == pytest.approx((0.902433, 1.030901), abs=1e-6)
    assert norm[1].lo is None and norm[2].lo is None
    t = {r.unit_id: r for r in intervals.proportion_ci_t(units).collect()}
    assert (t[0].lo, t[0].hi) == pytest.approx((0.899638, 1.033695), abs=1e-6)


def test_likelihood_grid_fixture(spark):
    units = _units(spark, [(30, 20), (30, 28), (30, 29), (30, 30), (10, 0), (2_000_000, 1_000_000)])
    prof = intervals.likelihood_profile(units).cache()
    sums = {(r.n, r.x): r.s for r in prof.groupBy("n", "x").agg({"mass": "sum"}).withColumnRenamed("sum(mass)", "s").collect()}
    assert all(abs(v - 1.0) < 1e-9 for v in sums.values())
    assert prof.filter("mass is null").count() == 0
    est = {(r.n, r.x): r for r in intervals.likelihood_estimates(prof).collect()}
    assert (est[(30, 20)].most_likely, est[(30, 20)].expected) == pytest.approx((0.666667, 0.656250), abs=1e-6)
    assert (est[(30, 30)].most_likely, est[(30, 30)].expected) == pytest.approx((1.0, 0.969232), abs=1e-6)
    # an even split ties two mirror points; the smaller p wins
    assert est[(2_000_000, 1_000_000)].most_likely == pytest.approx(499 / 999)
    ci = {r.unit_id: r for r in intervals.proportion_ci_likelihood(units).collect()}
    assert (ci[0].lo, ci[0].hi, ci[0].mass) == pytest.approx((0.493493, 0.813814, 0.950692), abs=1e-6)
    assert (ci[1].lo, ci[1].hi, ci[1].mass) == pytest.approx((0.806807, 0.987988, 0.950050), abs=1e-6)
    assert (ci[2].lo, ci[2].hi, ci[2].mass) == pytest.approx((0.854855, 0.997998, 0.951333), abs=1e-6)
    assert (ci[3].lo, ci[3].hi, ci[3].mass) == pytest.approx((0.907908, 1.0, 0.951568), abs=1e-6)


def test_exact_and_bayes_intervals(spark):
    units = _units(spark, [(30, 29), (30, 0), (30, 30), (1000, 123), (3_000_000, 7)])
    ex = {r.unit_id: r for r in intervals.proportion_ci_exact(units).collect()}
    assert (ex[0].lo, ex[0].hi) == pytest.approx((0.8278305, 0.9991564), abs=1e-7)
    assert ex[1].lo == 0.0 and ex[2].hi == 1.0
    by = {r.unit_id: r for r in intervals.proportion_ci_bayes(units).collect()}
    assert by[1].lo == 0.0 and by[2].hi == 1.0
    for uid, (n, x) in enumerate([(30, 29), (30, 0), (30, 30), (1000, 123), (3_000_000, 7)]):
        a, b = x + 1.0, n - x + 1.0
        r = by[uid]
        assert r.mean == pytest.approx(a / (a + b))
        assert D.betainc(a, b, r.median)[0] == pytest.approx(0.5, abs=1e-9)
        mass = D.betainc(a, b, r.hi)[0] - D.betainc(a, b, r.lo)[0]
        assert mass == pytest.approx(0.95, abs=1e-8)
        if 0 < x < n:
            assert D.beta_logpdf(r.lo, a, b) == pytest.approx(D.beta_logpdf(r.hi, a, b), abs=1e-6)


def test_unit_counts_skip_invalid_and_repeated_rows(spark):
    rows = [(1, 9, 10, 3), (1, 9, 10, 3), (1, 9, 5, 1), (2, 9, None, 1), (3, 9, 0, 0), (4, 9, 3, 4), (5, 9, 4, -1)]
    df = spark.createDataFrame(rows, "unit_id long, study_id long, trials long, successes long")
    got = {r.unit_id: (r.n, r.x) for r in intervals.unit_counts(df).collect()}
    assert got == {1: (15, 4)}


def test_t_quantiles_known_values():
    got = D.t_quantile(0.975, [1, 5, 29, 99, 1000, 1e7])
    want = [12.706205, 2.570582, 2.045230, 1.984217, 1.962339, 1.959964]
    assert got == pytest.approx(want, abs=2e-6)
