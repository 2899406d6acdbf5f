import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkstats.operators import draws, sequences


def brute_longest(values, k):
    best = (None, 0)
    for i in range(len(values)):
        for j in range(i + 1, len(values) + 1):
            if sum(values[i:j]) >= k * (j - i) and j - i > best[1]:
                best = (i, j - i)
    return best


def _series(spark, groups):
    rows = [(g, dt.date(2025, 1, 1) + dt.timedelta(days=3 * p), v) for g, vals in groups.items() for p, v in enumerate(vals)]
    return spark.createDataFrame(rows, "campaign_id long, day date, margin_cents long")


def test_longest_run_fixture(spark):
    cases = {1: ([1, 5, 2, 0, 6], 3, (1, 4)), 2: ([3, 3, 3], 3, (0, 3)), 3: ([5, 0, 0, 5], 4, (0, 1)), 4: ([1, 1], 3, (None, 0))}
    for gid, (vals, k, want) in cases.items():
        out = sequences.longest_run_at_least(_series(spark, {gid: vals}), ["campaign_id"], "day", "margin_cents", k, label="start_day").first()
        assert (out.start_pos, out.length) == want
        assert (out.start_day is None) == (want[0] is None)


def test_longest_run_equals_all_pairs(spark):
    rng = np.random.default_rng(8)
    groups = {i: rng.integers(-5, 6, rng.integers(1, 10)).tolist() for i in range(300)}
    df = _series(spark, groups)
    for k in (-2, 1):
        got = {r.campaign_id: (r.start_pos, r.length) for r in sequences.longest_run_at_least(df, ["campaign_id"], "day", "margin_cents", k).collect()}
        assert got == {i: brute_longest(g, k) for i, g in groups.items()}


@pytest.mark.parametrize("block", [16, 65_536])
def test_autocorrelations_equal_the_definition(spark, monkeypatch, block):
    monkeypatch.setattr(draws, "LAG_BLOCK", block)
    rng = np.random.default_rng(9)
    chains = {0: rng.normal(size=150).cumsum() * 0.1 + rng.normal(size=150), 1: np.full(5, 2.0), 2: np.array([1.0]), 3: np.array([0.0, 1.0, 0.0, 1.0]), 4: np.arange(90.0)}
    rows = [(1, "theta", i, t, float(v)) for i, values in chains.items() for t, v in enumerate(values)]
    got = {r.idx: r for r in draws.autocorrelations(spark.createDataFrame(rows, "run_id long, param string, idx int, kept long, value double")).collect()}
    for i in (0, 3, 4):
        v = chains[i] - chains[i].mean()
        r = [float(v[: len(v) - k] @ v[k:] / (v @ v)) for k in range(len(v))]
        positive = r[1 : next(k for k in range(1, len(r) + 1) if k == len(r) or r[k] <= 0)]
        assert got[i].lags == pytest.approx(r[:101], abs=1e-12) and got[i].n == len(v)
        assert got[i].effective_draws == pytest.approx(len(v) / (1 + 2 * sum(positive)))
    assert [(got[i].n, got[i].lags, got[i].effective_draws) for i in (1, 2)] == [(5, None, None), (1, None, None)]


def test_prefix_sum_and_running_max(spark):
    df = _series(spark, {7: [1, 5, 2, 0, 6]}).repartition(3)
    pre = [r.prefix for r in sequences.prefix_sum(df, ["campaign_id"], "day", "margin_cents", 3).orderBy("position").collect()]
    assert pre == [0, -2, 0, -1, -4, -1]
    runmax = [r.running_max for r in sequences.running_max(df, ["campaign_id"], "day", "margin_cents").orderBy("day").collect()]
    assert runmax == [1, 5, 5, 5, 6]


def test_argmax_earliest_on_ties(spark):
    df = _series(spark, {1: [3, 9, 9, 1]})
    r = sequences.argmax_row(df, ["campaign_id"], "day", "margin_cents").first()
    assert r.margin_cents == 9 and r.day == dt.date(2025, 1, 4)


def _draws(spark, values, chain=(1, "theta", 0)):
    rows = [(*chain, i, float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "run_id long, param string, idx int, draw long, value double")


def test_histogram_and_percentile_bins_fixture(spark):
    kept = _draws(spark, [0, 1, 1, 2, 2, 2, 3, 3])
    stats = draws.chain_stats(kept)
    got = sorted((r.bin, r.centre, r["count"], r.pct) for r in draws.percentile_bins_1d(kept, stats, bins=3).collect())
    assert got == [(1, 0.5, 1, 12.5), (2, 1.5, 2, 37.5), (3, 2.5, 5, 100.0)]
    flat = _draws(spark, [4, 4, 4])
    one = draws.density_histogram(flat, draws.chain_stats(flat), bins=10).collect()
    assert len(one) == 1 and one[0]["count"] == 3 and one[0].density is None


def test_thinning_drops_warmup_and_keeps_every_tenth(spark):
    df = _draws(spark, range(1000)).unionByName(_draws(spark, range(55), chain=(2, "alpha", 0)))
    kept = draws.kept_draws(df)
    a = [r.draw for r in kept.filter("run_id = 1").orderBy("draw").collect()]
    assert a == list(range(100, 1000, 10))
    b = [r.draw for r in kept.filter("run_id = 2").orderBy("draw").collect()]
    assert b == list(range(5, 55, 10))


def test_hpd_quantiles_and_batch_means_match_numpy(spark):
    rng = np.random.default_rng(4)
    vals = rng.gamma(2.0, 1.0, size=1234)
    kept = _draws(spark, vals).withColumn("kept", F.col("draw"))
    stats = draws.chain_stats(kept)
    summary = draws.draws_summary(kept).first()
    srt = np.sort(vals)
    m = int(np.floor(0.95 * len(vals)))
    widths = srt[m:] - srt[: len(vals) - m]
    i = int(np.argmin(widths))
    assert (summary.hpd_lo, summary.hpd_hi) == pytest.approx((srt[i], srt[i + m]))
    for q, name in draws.SUMMARY_QUANTILES:
        assert summary[name] == pytest.approx(np.percentile(vals, 100 * q), rel=1e-12)
    b = len(vals) // 100
    means = vals[: 100 * b].reshape(100, b).mean(axis=1)
    assert summary.mc_error == pytest.approx(means.std() / 10.0)
    assert summary.sd == pytest.approx(vals.std())
    approx = {r.q: r.value for r in draws.approx_quantiles(kept, [0.025, 0.5, 0.975]).collect()}
    for q, v in approx.items():
        rank = np.searchsorted(srt, v)
        assert abs(rank - q * len(vals)) <= 0.001 * len(vals) + 1
    _ = stats


def test_percentile_bins_2d_regions(spark):
    rng = np.random.default_rng(1)
    rows = [(1, i, float(x), float(y)) for i, (x, y) in enumerate(rng.normal(size=(500, 2)))]
    pairs = spark.createDataFrame(rows, "run_id long, draw long, x double, y double")
    cells = draws.percentile_bins_2d(pairs, ["run_id"], "x", "y").collect()
    assert len(cells) == 400
    assert sum(c["count"] for c in cells) == 500
    assert max(c.pct for c in cells) == pytest.approx(100.0)
    assert {c.region for c in cells} <= {"inner", "outer", "none"}
