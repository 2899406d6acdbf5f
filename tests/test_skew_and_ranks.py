"""Encoding and ranking where one value, prefix or outlier dominates a table."""

import pytest
from pyspark.sql import functions as F

from sparkstats.operators import draws, encoding, ranking


@pytest.fixture()
def plain_joins(spark):
    """Shuffles as planned: no broadcast by size, no merging or splitting of partitions at run time."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def _rows_by_part(df):
    return sorted(r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect())


def test_a_value_in_most_rows_is_spread_over_tasks(spark, monkeypatch, plain_joins):
    monkeypatch.setattr(encoding, "SMALL_DICTIONARY", 1)
    df = spark.range(20_000).select("id", F.when(F.col("id") % 10 > 0, "often").otherwise(F.col("id").cast("string")).alias("f"))
    coded = encoding.ordinal_encode(df, ["f"])
    sizes = _rows_by_part(coded)
    assert len(sizes) == 8 and sizes[-1] < 1.3 * sizes[0]
    order = {v: i for i, v in enumerate(sorted({"often", *map(str, range(0, 20_000, 10))}))}
    assert all(r.codes == [order["often" if r.id % 10 else str(r.id)]] for r in coded.collect())


def test_values_with_one_prefix_are_numbered_by_many_tasks(spark, monkeypatch):
    blocks = []
    plain = ranking.blocked_row_number
    monkeypatch.setattr(ranking, "blocked_row_number", lambda df, by, order, block, out: (blocks.append(df), plain(df, by, order, block, out))[1])
    df = spark.range(5000).select(F.format_string("www.%06d", "id").alias("f"))
    assert {r.value: r.code for r in encoding.category_dictionary(df, ["f"]).collect()} == {f"www.{i:06d}": i for i in range(5000)}
    sizes = [r["count"] for r in blocks[0].groupBy("_part").count().collect()]
    assert len(sizes) > 1 or spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true"


def test_an_outlier_does_not_put_a_chain_in_one_block(spark, monkeypatch, plain_joins):
    blocks = []
    plain = ranking.blocked_row_number
    monkeypatch.setattr(ranking, "blocked_row_number", lambda df, by, order, block, out: (blocks.append(df), plain(df, by, order, block, out))[1])
    value = F.when(F.col("id") == 7, 1e12).otherwise(F.pmod(F.col("id") * 7919, F.lit(8000)).cast("double"))
    kept = spark.range(8000).select(F.lit(1).alias("run_id"), F.lit("a").alias("param"), F.lit(0).alias("idx"), F.col("id").alias("draw"), value.alias("value"))
    ranked = sorted((r.value, r.draw, r.vrank) for r in draws.value_ranks(kept).collect())
    assert [r[2] for r in ranked] == list(range(8000))
    sizes = sorted(r["count"] for r in blocks[0].groupBy("_part").count().collect())
    assert len(sizes) == 8 and sizes[-1] < 2 * 8000 / 8
