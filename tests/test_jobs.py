"""Jobs that write tables, and inputs that the shared tables do not hold."""

import glob
import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkstats.operators import encoding, models, regression
from sparkstats.operators.clicks import CLICK_LOG_COLUMNS
from sparkstats.plans import click_models, draws, feeds, incidents, samples, sites
from sparkstats.sources.feeds import parse_feed_lines
from sparkstats.streaming import jobs


def _table(df, base, name):
    df.coalesce(1).write.parquet(f"{base}/_{name}")
    os.makedirs(base, exist_ok=True)
    shutil.copy(glob.glob(f"{base}/_{name}/*.parquet")[0], f"{base}/{name}.parquet")


def test_empty_fields_keep_their_place(spark):
    lines = [",b,c", ",,", '"a,1",,"say ""x"""', "a,b", 'a"b,c,d', " ", "", "x,y,z", "﻿x,y,z"]
    df = spark.createDataFrame([("f", i, t) for i, t in enumerate(lines)], "file_name string, line_no long, line string")
    accepted, quarantine = parse_feed_lines(df, ["x", "y", "z"])
    assert {r.line_no: tuple(r)[2:] for r in accepted.collect()} == {0: (None, "b", "c"), 1: (None, None, None), 2: ("a,1", None, 'say "x"')}
    assert sorted(r.line_no for r in quarantine.collect()) == [3, 4, 5]


def test_narrowest_interval_does_not_snap_to_the_grid():
    stats = (40.0, 0.3, 1.2, 55.0, 30.0, 40.0)
    coarse, fine = (regression._posterior_one(*stats, -100.0, 100.0, 0.95, grid_b=n)[3:5] for n in (2001, 16001))
    assert coarse == pytest.approx(fine, abs=5e-6)


def test_a_fit_that_has_not_converged_is_an_error(spark):
    rng = np.random.default_rng(2)
    rows = [([int(b) for b in rng.choice(20, 4, replace=False)], float(rng.random() < 0.3)) for _ in range(400)]
    vectors = models.bucket_vectors(spark.createDataFrame(rows, "buckets array<int>, label double"), 20)
    with pytest.raises(RuntimeError, match="converged"):
        models.fit_logistic(vectors, max_iter=2)


def test_large_and_small_dictionaries_encode_alike(spark, monkeypatch):
    df = spark.createDataFrame([(i, f"v{i % 7}", None if i % 3 else "x") for i in range(50)], "id long, f string, g string")
    small = sorted(map(tuple, encoding.ordinal_encode(df, ["f", "g"]).collect()))
    monkeypatch.setattr(encoding, "SMALL_DICTIONARY", 1)
    assert small == sorted(map(tuple, encoding.ordinal_encode(df, ["f", "g"]).collect()))
    assert small[3] == (3, [3, 1]) and small[8] == (8, [1, 0])


def test_jobs_write_their_tables(spark, data_root, scratch):
    base = f"{data_root}/sf0.001"
    rates = incidents.switchpoint_job(spark, base, f"{scratch}/switch")
    assert spark.read.parquet(f"{scratch}/switch/switches").count() * 365 == rates.count() == spark.read.parquet(f"{scratch}/switch/daily_rates").count()
    chains = draws.chain_mixing_job(spark, base, f"{scratch}/mixing")
    assert spark.read.parquet(f"{scratch}/mixing/autocorrelations").filter("lag = 0").count() == chains.filter("lag1 IS NOT NULL").count()
    losses = {r.split: r for r in click_models.click_model_job(spark, base, f"{scratch}/clicks").collect()}
    assert set(losses) == {"train", "test"} and losses["train"].log_loss < 0.6931
    assert spark.read.parquet(f"{scratch}/clicks/train_bucket_profile").count() > 0
    scored = click_models.feed_scoring_job(spark, base, f"{scratch}/feed")
    totals = scored.agg(F.sum("labelled"), F.sum("accepted"), F.sum("expected_clicks")).first()
    assert totals[0] == spark.read.parquet(f"{scratch}/feed/scores").count()
    assert totals[1] == feeds.accepted_feed_rows(spark, base).count() and 0 < totals[2] < totals[0]


def test_rate_coverage_counts_values_above_the_true_mean(spark, scratch):
    rng = np.random.default_rng(3)
    rows = [(i, j, float(rng.normal()), 0.0) for i in range(80) for j in range(30)] + [(0, 0, 5.0, 0.0), (99, 0, 0.0, 0.0), (99, 1, None, 0.0)]
    _table(spark.createDataFrame(rows, "sample_id long, seq int, value double, true_mean double"), scratch, "measurements")
    got = {r.method: r for r in samples.rate_coverage_job(spark, scratch).collect()}
    assert len(got) == 5 and {r.samples for r in got.values()} == {80} and all(r.coverage > 0.85 for r in got.values())


def test_interval_coverage_counts_samples_per_method(spark, scratch):
    # Six values with mean 0 and deviation 1: half widths are 0.80 (normal), 1.05 (t) and 1.15 (posterior).
    true_means = [0.1, -0.9, 1.1, 3.0]
    rows = [(i, j, (-1.0) ** j, m) for i, m in enumerate(true_means) for j in range(6)]
    rows += [(9, 0, None, 0.0), (0, 0, 1.0, 0.1)]  # a sample without values, and a repeated row
    _table(spark.createDataFrame(rows, "sample_id long, seq int, value double, true_mean double"), scratch, "measurements")
    found = {r.method: (r.samples, r.covered, r.coverage) for r in samples.interval_coverage_job(spark, scratch).collect()}
    assert found == {"z": (5, 1, 0.2), "t": (5, 2, 0.4), "bayes": (5, 3, 0.6)}


def test_every_category_has_a_switch_even_without_an_hour_in_the_span(spark, scratch):
    row = lambda category, hour: ["1", "1", hour, "s", "d", category, *["x"] * 8]
    log = spark.createDataFrame([row("in", "26030105"), row("out", "25010101")], ", ".join(f"{c} string" for c in CLICK_LOG_COLUMNS))
    _table(log, scratch, "ad_impressions")
    assert {r.site_category: r.total for r in sites.hourly_click_switchpoint(spark, scratch).collect()} == {"in": 1, "out": 0}


def test_a_replaced_feed_is_ingested_anew(spark, scratch):
    # Made-up lines of fourteen fields.
    lines = spark.createDataFrame([("f", i, ",".join([str(i)] * 14)) for i in range(30)], "file_name string, line_no long, line string")
    _table(lines.filter("line_no < 10"), f"{scratch}/one", "feed_lines")
    _table(lines, f"{scratch}/two", "feed_lines")
    for ingest in (feeds.feed_ingest, jobs.feed_ingest):
        shutil.copy(f"{scratch}/one/feed_lines.parquet", f"{scratch}/feed_lines.parquet")
        assert ingest(spark, scratch).count() == 10
        shutil.copy(f"{scratch}/two/feed_lines.parquet", f"{scratch}/feed_lines.parquet")
        assert ingest(spark, scratch).count() == 30
