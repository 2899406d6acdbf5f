import corpus_pipeline
from pyspark.sql import functions as F


def test_each_stage_takes_what_the_last_one_kept(spark, data_root, scratch):
    base = f"{data_root}/sf0.001"
    docs = raw = spark.read.parquet(f"{base}/documents.parquet")
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, base)
        if number < len(corpus_pipeline.STAGES) - 1:
            assert out.dtypes == raw.dtypes, name
        out.write.parquet(f"{scratch}/{number}")
        out = spark.read.parquet(f"{scratch}/{number}")
        assert 0 < out.count() <= docs.count()
        docs = out
    assert docs.filter(F.size("token_ids") == 0).count() <= 1
    labels = spark.read.parquet(f"{base}/labels.parquet")
    assert docs.join(labels.filter("quality = 0"), "doc_id").count() == 0
    assert corpus_pipeline.run(spark, base).count() == docs.count()


def test_stages_take_empty_and_odd_tables(spark, data_root):
    base = f"{data_root}/sf0.001"
    kind = spark.read.parquet(f"{base}/documents.parquet").schema
    odd = [(1, None, None, None, None), (1, None, None, None, None), (2, "", "en", "a", 0), (3, "One line.\n" * 9, None, "b", 90)]
    for rows in ([], odd):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, spark.createDataFrame(rows, kind), base).count() <= len(rows)


def test_rows_delivered_twice_stay_once(spark):
    # Made-up texts.
    rows = [(1, "A first text about ships."), (1, "A first text about ships."), (None, "Another one on bees."), (None, "Another one on bees."), (None, "Rain fell all day.")]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r.text for r in kept.collect()) == ["A first text about ships.", "Another one on bees.", "Rain fell all day."]
