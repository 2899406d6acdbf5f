import pytest
from pyspark.sql import functions as F

from sparkstats.functions.hashing import feature_bucket, string_hash
from sparkstats.operators import clicks


def java_hash(s: str) -> int:
    data = s.encode("utf-16-be")
    h = 0
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


@pytest.mark.parametrize(
    "value,jvm_hash,bucket",
    [("", 0, 0), ("abc", 96354, 354), ("1fbe01fe", -1565131816, 816), ("é😀", 1996812, 812), ("polygenelubricants", -2147483648, 648)],
)
def test_hash_edge_cases(spark, value, jvm_hash, bucket):
    row = spark.createDataFrame([(value,)], "v string").select(
        string_hash("v").alias("h"), feature_bucket(F.col("v"), 0).alias("b")
    ).first()
    assert row.h == jvm_hash
    assert row.b == bucket


def test_hash_matches_python_fold_on_odd_strings(spark):
    # made-up strings for the test: control characters, surrogates, long text
    values = ["a" * 3000, "\u0000x", "Ω≈ç√", "🎉🎉", " padded ", "MiXeD", "日本語テキスト"]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select("v", string_hash("v").alias("h")).collect()
    for r in rows:
        assert r.h == java_hash(r.v)


def test_bucket_sets_and_rates_small_log(spark):
    # four rows shaped like the click CSV; f0 at position 0, f1 at position 1
    rows = [("1", "a", "b"), ("0", "b", "a"), ("0", "a", "a"), ("1", "b", "b")]
    df = spark.createDataFrame(rows, "click string, f0 string, f1 string")
    hashed = clicks.hash_features(df, features=["f0", "f1"], keep=())
    got = [r.buckets for r in hashed.orderBy(F.col("click").desc(), F.col("buckets")).collect()]
    assert sorted(map(tuple, got)) == sorted([(97, 99), (98,), (97, 98), (98, 99)])
    rates = {r.bucket: r.rate for r in clicks.bucket_label_rate(hashed).collect()}
    assert rates == pytest.approx({97: 0.5, 98: 1 / 3, 99: 1.0})


def test_invalid_labels_are_not_used(spark):
    rows = [("1",), ("0",), (None,), ("",), ("2",), ("1.0",), (" 1",)]
    df = spark.createDataFrame(rows, "click string")
    assert clicks.valid_clicks(df).count() == 2
    assert clicks.invalid_clicks(df).count() == 5


def test_split_is_repeatable_and_by_key(spark):
    ids = [(str(i),) for i in range(20000)] + [("7",)] * 5
    df = spark.createDataFrame(ids, "id string")
    a = clicks.train_test_split(df).repartition(7)
    b = clicks.train_test_split(df.orderBy(F.rand(3)))
    pa = {r.id: r.part for r in a.collect()}
    pb = {r.id: r.part for r in b.collect()}
    assert pa == pb
    assert len({r.part for r in a.filter("id = '7'").collect()}) == 1
    share = sum(1 for p in pa.values() if p == "train") / len(pa)
    assert abs(share - 0.7) < 0.01


def test_reflect_hash_equals_sql_fold(spark):
    from sparkstats.functions.hashing import string_hash_fold, string_hash_unsigned

    # made-up values for the test, including supplementary characters and padding
    values = ["", "abc", "é😀", "polygenelubricants", "x" * 2000, " Mixed Case ", "🎉a🎉", None]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select(
        string_hash_unsigned("v").alias("a"), string_hash_fold("v").alias("b")
    ).collect()
    assert all(r.a == r.b for r in rows)


def test_drop_positions_ignores_out_of_range(spark):
    df = spark.createDataFrame([("i", "1", "a", "b", "c")], "id string, click string, f0 string, f1 string, f2 string")
    assert clicks.drop_positions(df, [3, 10, 99]).columns == ["id", "click", "f0", "f2"]
