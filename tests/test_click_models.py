"""Fits on the click log: planted categories, error bounds, models over time."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkstats.functions.distributions import beta_exceeds
from sparkstats.operators import models
from sparkstats.operators.clicks import CLICK_LOG_COLUMNS
from sparkstats.plans import click_models, sites


def _log(spark, base, rows):
    """A made-up click log below ``base``: ``rows`` give values of some columns, all others are 'x'."""
    full = [tuple(str(r.get(c, "x")) for c in CLICK_LOG_COLUMNS) for r in rows]
    spark.createDataFrame(full, ", ".join(f"{c} string" for c in CLICK_LOG_COLUMNS)).write.parquet(f"{base}/ad_impressions.parquet")


def test_a_planted_category_decides_the_forest(spark, scratch):
    # Every other of 40 devices clicks: no order of their names separates them, that of their click rates does.
    rows = [{"id": i, "click": (i % 40) % 2, "hour": 26030100 + i % 24, "device_model": f"m{i % 40:02d}", "device_ip": f"ip{i}"} for i in range(8000)]
    _log(spark, scratch, rows)
    errors = {r.split: r.error_rate for r in click_models.fit_categorical_forest(spark, scratch).collect()}
    assert set(errors) == {"train", "test"} and max(errors.values()) < 0.01


def test_the_hashed_forest_is_no_worse_than_never_clicking(spark, data_root, monkeypatch):
    monkeypatch.setattr(click_models, "FOREST_ROWS", 5000)
    base = f"{data_root}/sf0.01"
    rows = {r.split: r for r in click_models.fit_hashed_forest(spark, base).collect()}
    valid = spark.read.parquet(f"{base}/ad_impressions.parquet").filter("click IN ('0', '1')")
    assert sum(r.rows for r in rows.values()) == valid.count()
    assert rows["test"].error_rate <= valid.agg(F.avg(F.col("click").cast("double"))).first()[0] + 0.02


def test_samples_keep_the_shares_of_labels(spark):
    df = spark.range(50_000).withColumn("label", (F.col("id") % 10 == 0).cast("double"))
    got = {r.label: r["count"] for r in models.bounded_sample(df, 5000).groupBy("label").count().collect()}
    assert got[1.0] == pytest.approx(500, rel=0.2) and got[0.0] == pytest.approx(4500, rel=0.1)
    assert models.bounded_sample(df, 50_000).count() == 50_000 and models.bounded_sample(df.limit(0), 10).count() == 0


def test_beta_exceeds_equals_a_sum():
    # With whole parameters the probability is a finite sum of Beta functions.
    def exact(a1, b1, a2, b2):
        def log_b(a, b):
            return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

        return sum(math.exp(log_b(a1 + i, b1 + b2) - math.log(b2 + i) - log_b(1 + i, b2) - log_b(a1, b1)) for i in range(a2))

    cases = np.array([(1, 1, 1, 1), (5, 9, 5, 9), (2, 1000, 40, 7), (301, 701, 330, 672), (20, 90001, 3, 11), (1, 4, 4, 1), (900, 100, 90, 10)], float)
    got = beta_exceeds(*cases.T)
    assert got == pytest.approx([exact(*map(int, c)) for c in cases], abs=1e-6)
    assert beta_exceeds(*cases[:, [2, 3, 0, 1]].T) == pytest.approx(1 - got, abs=1e-12)


def test_weeks_of_sites(spark, scratch):
    hours = {"26030105": (30, 3), "26030823": (20, 10), "26022801": (9, 9)}
    rows = [{"id": f"{h}-{i}", "click": int(i < x), "hour": h, "site_id": "a"} for h, (n, x) in hours.items() for i in range(n)]
    rows += [{"id": i, "click": 1, "hour": "26031400", "site_id": "b"} for i in range(4)]
    _log(spark, scratch, rows)
    a, b = sorted(sites.site_rate_change(spark, scratch).collect())
    assert tuple(a)[:5] == ("a", 30, 3, 20, 10) and a.change == pytest.approx(0.4) and a.rise_probability > 0.99
    assert tuple(b)[:6] == ("b", 0, 0, 4, 4, None) and b.rise_probability == pytest.approx(5 / 6, abs=1e-6)


def test_a_model_ages_by_the_day(spark, scratch):
    rng = np.random.default_rng(3)
    rows = []
    for day in range(1, 15):
        for i in range(300):
            # Site s1 is clicked more often until day 10; then both sites change places.
            site = int(rng.random() < 0.5)
            rate = 0.7 if site == (day <= 10) else 0.1
            rows.append({"id": f"{day}-{i}", "click": int(rng.random() < rate), "hour": f"2603{day:02d}{i % 24:02d}", "site_id": f"s{site}"})
    _log(spark, scratch, rows)
    days = sorted(click_models.model_ageing_job(spark, scratch).collect())
    assert [d.day for d in days] == [f"2603{d:02d}" for d in range(8, 15)] and all(d.rows == 300 for d in days)
    assert all((d.log_loss < d.base_log_loss) == (d.day <= "260310") for d in days)
    _log(spark, f"{scratch}/late", [r for r in rows if r["hour"] >= "260308"])
    assert all(d.log_loss is None and d.clicks > 0 for d in click_models.model_ageing_job(spark, f"{scratch}/late").collect())
