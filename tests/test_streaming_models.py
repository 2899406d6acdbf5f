import glob
import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sparkstats.operators import clicks, metrics, models
from sparkstats.plans import clicks as click_plans
from sparkstats.plans import feeds as feed_plans
from sparkstats.plans import incidents as incident_plans
from sparkstats.plans import units as unit_plans
from sparkstats.streaming import jobs


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _split_table(spark, src_dir, name, out_dir, parts, order):
    """Deliver one table as ``parts`` files under out_dir/name.parquet, one after another in ``order``.

    The stream source takes files by modification time, so each part is
    written (and its time set) after the one before it.
    """
    df = spark.read.parquet(f"{src_dir}/{name}.parquet").withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    target = f"{out_dir}/{name}.parquet"
    staging = f"{out_dir}/_staging_{name}"
    df.write.partitionBy("_part").parquet(staging)
    os.makedirs(target)
    for i in range(1, parts + 1):
        for k, f in enumerate(sorted(glob.glob(f"{staging}/_part={i}/*.parquet"))):
            dest = f"{target}/part-{i:03d}-{k:03d}.parquet"
            shutil.copy(f, dest)
            os.utime(dest, (1_700_000_000 + 60 * i, 1_700_000_000 + 60 * i))
    return target


def test_streaming_bucket_rates_equal_batch_and_survive_restart(spark, data_root, scratch):
    base = f"{data_root}/sf0.001"
    work = f"{scratch}/b"
    first = jobs.bucket_click_rates(spark, base, work)
    assert _rows(first.select("bucket", "negatives", "positives")) == _rows(click_plans.bucket_label_rate(spark, base).select("bucket", "negatives", "positives"))
    again = jobs.bucket_click_rates(spark, base, work)  # restart from the checkpoint: nothing new, nothing repeated
    assert _rows(again) == _rows(first)


def test_streaming_study_rates_over_many_files(spark, data_root, scratch):
    base = f"{data_root}/odd"
    _split_table(spark, base, "trial_counts", scratch, 4, "recorded_on")
    got = jobs.study_rates(spark, scratch, f"{scratch}/s")
    want = unit_plans.rate_summary(spark, base)
    g = {r.study_id: r for r in got.collect()}
    for w in want.collect():
        r = g[w.study_id]
        assert (r.units, r.trials, r.successes) == (w.units, w.trials, w.successes)
        assert r.mean_rate == pytest.approx(w.mean_rate, rel=1e-12)
    assert len(g) == want.count()


def test_streaming_incident_counts_match_batch_on_time_rows(spark, data_root, scratch):
    base = f"{data_root}/odd"
    _split_table(spark, base, "incidents", scratch, 5, "reported_at")
    got = jobs.incident_daily_counts(spark, scratch, f"{scratch}/i")
    rows = spark.read.parquet(f"{base}/incidents.parquet")
    on_time = rows.filter(F.col("occurred_at").isNotNull() & ((F.col("reported_at") - F.col("occurred_at")) <= F.expr("INTERVAL 7 DAYS")))
    from sparkstats.functions.time import utc_day

    want = on_time.groupBy("series", utc_day(F.col("occurred_at")).alias("day")).agg(F.count_distinct("incident_id").alias("events"))
    assert _rows(got) == _rows(want)
    side = jobs.set_aside_reports(spark, scratch, f"{scratch}/i")
    assert side.count() == rows.count() - on_time.count()


def test_streaming_feed_ingest_exactly_once(spark, data_root, scratch):
    base = f"{data_root}/sf0.001"
    want = feed_plans.accepted_feed_rows(spark, base)
    # deliver the same feed twice: the second copy adds nothing
    src = f"{scratch}/landing"
    os.makedirs(src)
    table = f"{base}/feed_lines.parquet"
    os.makedirs(f"{src}/feed_lines.parquet")
    shutil.copy(table, f"{src}/feed_lines.parquet/part-0.parquet")
    first = jobs.feed_ingest(spark, src, f"{scratch}/f")
    shutil.copy(table, f"{src}/feed_lines.parquet/part-1.parquet")
    second = jobs.feed_ingest(spark, src, f"{scratch}/f")
    assert _rows(first) == _rows(want.select(*first.columns))
    assert _rows(second) == _rows(first)
    assert _rows(jobs.quarantined_lines(spark, src, f"{scratch}/f")) == _rows(feed_plans.quarantined_feed_lines(spark, base))


def test_logistic_beats_base_rate_on_planted_label(spark):
    import numpy as np

    rng = np.random.default_rng(3)
    rows = []
    for i in range(4000):
        site = f"s{rng.integers(0, 20)}"
        p = 0.8 if site in ("s1", "s2", "s3") else 0.1
        rows.append((str(i), "1" if rng.random() < p else "0", site, f"d{rng.integers(0, 50)}"))
    df = spark.createDataFrame(rows, "id string, click string, site_id string, device string")
    hashed = clicks.hash_features(df, features=["site_id", "device"], keep=("id",))
    vectors = models.bucket_vectors(hashed, 1000).cache()
    model = models.fit_logistic(vectors)
    scored = models.score_probability(model, vectors, keep=["id"])
    loss = metrics.log_loss(scored).first().log_loss
    base = vectors.agg(F.avg("label")).first()[0]
    base_loss = -(base * np.log(base) + (1 - base) * np.log(1 - base))
    assert loss < base_loss - 0.1


def test_linear_fit_on_one_hot_predicts_category_means(spark):
    rows = [("1", "1", "a"), ("2", "0", "a"), ("3", "1", "a"), ("4", "0", "b"), ("5", "0", "b"), ("6", "1", "c")]
    df = spark.createDataFrame(rows, "id string, click string, f string")
    hashed = clicks.hash_features(df, features=["f"], keep=("id",))
    vectors = models.bucket_vectors(hashed, 1000)
    model = models.fit_linear(vectors)
    pred = {r.id: r.prediction for r in model.transform(vectors).collect()}
    assert pred["1"] == pytest.approx(2 / 3, abs=1e-6) and pred["4"] == pytest.approx(0.0, abs=1e-6) and pred["6"] == pytest.approx(1.0, abs=1e-6)


def test_incident_daily_counts_fill_the_year(spark, data_root):
    daily = incident_plans.daily_counts(spark.read.parquet(f"{data_root}/odd/incidents.parquet"))
    per_series = daily.groupBy("series").count().collect()
    assert all(r["count"] == 365 for r in per_series)


def test_model_fits_reach_their_optimum(spark, data_root):
    import numpy as np

    from sparkstats.plans import click_models
    from sparkstats.sources import load_table

    base = f"{data_root}/sf0.001"
    rows = clicks.hash_features(load_table(spark, base, "ad_impressions"), keep=()).collect()
    X = np.zeros((len(rows), 1000))
    y = np.array([r.label for r in rows])
    for i, r in enumerate(rows):
        X[i, r.buckets] = 1.0
    lin = {r.bucket: r.weight for r in click_models.fit_linear(spark, base).collect()}
    beta = np.array([lin.get(j, 0.0) for j in range(1000)])
    best = np.linalg.lstsq(X, y, rcond=None)[0]
    assert np.mean((X @ beta - y) ** 2) <= 1.001 * np.mean((X @ best - y) ** 2)
    log = {r.bucket: r.weight for r in click_models.fit_logistic(spark, base).collect()}
    b = np.array([log.get(j, 0.0) for j in range(1000)])

    def loss(v):
        p = np.clip(1 / (1 + np.exp(-(X @ v))), 1e-15, 1 - 1e-15)
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    # a few damped Newton steps from the fitted weights can only lower the loss by a little
    v = b.copy()
    for _ in range(20):
        p = 1 / (1 + np.exp(-(X @ v)))
        grad = X.T @ (p - y)
        hess = X.T @ (X * (p * (1 - p))[:, None]) + 1e-6 * np.eye(1000)
        v = v - np.linalg.solve(hess, grad)
    assert loss(b) <= min(loss(v), loss(b)) + 0.001
