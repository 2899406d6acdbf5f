import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkstats.operators import explore, paths, regression, smoothing


@pytest.mark.parametrize(
    "raw,want",
    [("/a/b/c/d/../../e", "/a/b/e"), ("/..", "/.."), ("/../..", ""), ("a/..", "a/.."), ("/a/..", ""),
     ("/a/./..", "/a"), ("/a//../b", "/a/b"), ("/a/b/", "/a/b/"), ("/files/résumé/../x", "/files/x")],
)
def test_resolve_dots(spark, raw, want):
    assert spark.createDataFrame([(raw,)], "p string").select(paths.resolve_dots(F.col("p")).alias("r")).first().r == want


def test_rollup_counts_requests_and_spellings(spark):
    rows = [("/a/../b",), ("/b",), ("/b",), (None,), ("/x/./y",)]
    got = {r.path: (r.requests, r.spellings) for r in paths.rollup_by_path(spark.createDataFrame(rows, "path string")).collect()}
    assert got == {"/b": (3, 2), "/x/./y": (1, 1)}


def test_ols_fixture(spark):
    df = spark.createDataFrame([("g", 0.0, 1.0), ("g", 1.0, 3.0), ("g", 2.0, 4.0), ("g", 3.0, 8.0), ("one", 1.0, 1.0)], "g string, x double, y double")
    got = {r.g: r for r in regression.ols(regression.line_stats(df, ["g"]), ["g"]).collect()}
    assert (got["g"].slope, got["g"].intercept) == pytest.approx((2.2, 0.7))
    assert got["one"].slope is None


def test_bayes_line_close_to_ols_on_clean_data(spark):
    import numpy as np

    rng = np.random.default_rng(0)
    x = rng.uniform(-3, 3, 400)
    y = 1.5 + 0.8 * x + rng.normal(0, 0.3, 400)
    df = spark.createDataFrame([("g", float(a), float(b)) for a, b in zip(x, y)], "g string, x double, y double")
    stats = regression.line_stats(df, ["g"])
    fit = regression.bayes_linear_fit(stats, ["g"]).first()
    slope, intercept = np.polyfit(x, y, 1)
    assert fit.beta_mean == pytest.approx(slope, abs=2e-3)
    assert fit.alpha_mean == pytest.approx(intercept, abs=2e-3)
    assert fit.beta_lo < slope < fit.beta_hi
    assert fit.sigma_mean == pytest.approx(0.3, abs=0.05)
    band = regression.regression_band(regression.bayes_line_posterior(stats, ["g"]), ["g"]).collect()
    assert len(band) == 10 and all(b.lo <= b.mean <= b.hi for b in band)


def test_loess_reproduces_a_quadratic(spark):
    rows = [("s", t, 3.0 + 0.5 * t - 0.01 * t * t) for t in range(120)]
    df = spark.createDataFrame(rows, "s string, t int, y double")
    out = smoothing.loess(df, ["s"], "t", "y").collect()
    for r in out:
        assert r.fitted == pytest.approx(3.0 + 0.5 * r.t - 0.01 * r.t * r.t, abs=1e-8)
        assert r.lo <= r.fitted <= r.hi


def test_loess_matches_direct_weighted_fit(spark):
    import numpy as np

    rng = np.random.default_rng(2)
    ts = np.sort(rng.choice(400, size=60, replace=False))
    ys = rng.normal(size=60)
    df = spark.createDataFrame([("s", int(t), float(y)) for t, y in zip(ts, ys)], "s string, t int, y double")
    got = {r.t: r.fitted for r in smoothing.loess(df, ["s"], "t", "y", band=False).collect()}
    q = int(math.floor(0.75 * 60))
    for t0 in ts[::7]:
        order = sorted(range(60), key=lambda i: (abs(ts[i] - t0), ts[i]))[:q]
        d = np.abs(ts[order] - t0).astype(float)
        w = (1 - (d / d.max()) ** 3) ** 3
        X = np.vstack([np.ones(q), ts[order] - t0, (ts[order] - t0) ** 2]).T
        beta = np.linalg.solve(X.T @ (w[:, None] * X), X.T @ (w * ys[order]))
        assert got[int(t0)] == pytest.approx(beta[0], abs=1e-8)


def test_loess_of_a_long_series_has_the_right_band():
    rng = np.random.default_rng(4)
    t = np.sort(rng.choice(5000, size=1500, replace=False)) + 10**9
    y = 1e5 + rng.normal(size=1500)
    fitted, own, squares = smoothing.local_quadratic(t, y, 0.75)
    for i in range(0, 1500, 149):
        near = np.lexsort((t, np.abs(t - t[i])))[: int(0.75 * 1500)]
        v = (t[near] - t[i]) / np.abs(t[near] - t[i]).max()
        w = (1 - np.abs(v) ** 3) ** 3
        X = np.vstack([np.ones(len(v)), v, v * v]).T
        smoother = np.linalg.solve(X.T @ (w[:, None] * X), X.T * w)[0]
        assert fitted[i] == pytest.approx(smoother @ y[near], rel=1e-12)
        assert own[i] == pytest.approx(smoother[0], rel=1e-9) and squares[i] == pytest.approx(smoother @ smoother, rel=1e-9)


def test_loess_of_too_few_points_is_null(spark):
    df = spark.createDataFrame([("a", 0, 1.0), ("a", 1, 2.0), ("b", 5, None), (None, 5, 0.0)], "s string, t int, y double")
    rows = smoothing.loess(df, ["s"], "t", "y").collect()
    assert sorted((str(r.s), r.t, r.fitted, r.lo, r.hi) for r in rows) == [("None", 5, None, None, None), ("a", 0, None, None, None), ("a", 1, None, None, None)]


def test_facets_keep_null_and_empty_panels(spark):
    rows = [(1, "herbi", "lc", 1.0, 0.2), (2, None, "lc", 2.0, None), (3, "carni", None, 0.0, 0.1)]
    df = spark.createDataFrame(rows, "id long, vore string, conservation string, x double, y double")
    wrap = {r.vore: r.rows for r in explore.facet_wrap(df, "vore").collect()}
    assert wrap == {"herbi": 1, None: 1, "carni": 1}
    grid = {(r.conservation, r.vore): r.rows for r in explore.facet_grid(df, "conservation", "vore").collect()}
    assert len(grid) == 6 and grid[("lc", "carni")] == 0 and grid[(None, "carni")] == 1


def test_derived_measures_guard_bad_inputs(spark):
    df = spark.createDataFrame([(1, 0.0, 1.0, 0.0), (2, 2.0, None, 10.0), (3, 1.0, 2.0, 8.0)], "id long, bodywt double, rem double, total double")
    out = {r.id: (r.x, r.y) for r in explore.derive_measures(
        df, "id", explore.log_positive(F.col("bodywt")), explore.safe_ratio(F.col("rem"), F.col("total")), F.lit("s")
    ).collect()}
    assert out[1] == (None, None) and out[2] == (pytest.approx(math.log(2.0)), None) and out[3] == (0.0, 0.25)
