"""Model-fitting jobs over the click log: logistic, linear and forest fits on hashed or coded features."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkstats.operators import clicks, encoding, metrics, models
from sparkstats.plans.sites import FIRST_WEEK, SECOND_WEEK
from sparkstats.sources import feeds, load_table
from sparkstats.sources.storage import run_dir

TABLE = "ad_impressions"
WIDTH = clicks.DEFAULT_WIDTH
# Training rows that a forest is fitted on at most; its learner holds every feature of each in memory.
FOREST_ROWS = 200_000
# Rows in each leaf of the deep forest at least: smaller ones only repeat the labels of the training rows.
LEAF_ROWS = 100


def _stored_vectors(hashed: DataFrame) -> DataFrame:
    """Hashed rows as vectors, read from a table, so that the passes of a fit don't hash them again."""
    path = run_dir(hashed.sparkSession, "hashed_clicks")
    hashed.write.parquet(path)
    return models.bucket_vectors(hashed.sparkSession.read.parquet(path), WIDTH)


def _hashed_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stored_vectors(clicks.train_test_split(clicks.hash_features(load_table(spark, base_dir, TABLE), keep=("id",))))


def fit_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weights of a logistic regression without intercept or penalty on all valid rows."""
    vectors = _hashed_vectors(spark, base_dir)
    model = models.fit_logistic(vectors)
    reached = vectors.select(F.explode("buckets").alias("bucket"))
    return models.weights_table(spark, model.coefficients, reached)


def score_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Click probability of each valid test row from a logistic model fitted on the train part."""
    vectors = _hashed_vectors(spark, base_dir)
    model = models.fit_logistic(vectors.filter(F.col("part") == "train"))
    return models.score_probability(model, vectors.filter(F.col("part") == "test"), keep=["id"])


def fit_linear(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares weights (no intercept) of the click label on the bucket vector."""
    vectors = _hashed_vectors(spark, base_dir)
    model = models.fit_linear(vectors)
    reached = vectors.select(F.explode("buckets").alias("bucket"))
    return models.weights_table(spark, model.coefficients, reached)


def _split_errors(model, vectors: DataFrame) -> DataFrame:
    scored = model.transform(vectors).select("part", "prediction", "label")
    return metrics.error_rate(scored, threshold=None, by=["part"]).withColumnRenamed("part", "split")


def fit_hashed_forest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train and test error of a 100-tree, depth-4 forest on the hashed vectors; saves the forest and its text dump.

    It is fitted on at most about ``FOREST_ROWS`` of the training rows; all rows are scored.
    """
    vectors = _hashed_vectors(spark, base_dir)
    model = models.fit_forest(models.bounded_sample(vectors.filter(F.col("part") == "train"), FOREST_ROWS), trees=100, depth=4, bins=30)
    out = out_dir or run_dir(spark, "fit_hashed_forest")
    model.save(f"{out}/model")
    spark.createDataFrame([(model.toDebugString,)], "trees string").write.text(f"{out}/trees")
    return _split_errors(model, vectors).select("split", "rows", "error_rate")


def fit_categorical_forest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train and test error of a 3-tree, depth-30 forest on categories (4,000 bins).

    A category's number is its click rate among the training rows, so a split on the number parts categories that are
    clicked more from those clicked less.  The forest is fitted on at most about ``FOREST_ROWS`` of the training rows; all
    rows are scored.  The numbers (``rates``), the forest (``model``) and the numbered rows (``rows``) stay below ``out_dir``.
    """
    log = clicks.train_test_split(clicks.valid_clicks(load_table(spark, base_dir, TABLE)))
    out = out_dir or run_dir(spark, "fit_categorical_forest")
    rates, others = encoding.rate_dictionary(log.filter(F.col("part") == "train"), clicks.HASHED_FEATURES)
    rates.write.parquet(f"{out}/rates")
    numbered = encoding.replace_values(log, clicks.HASHED_FEATURES, spark.read.parquet(f"{out}/rates"), ["id", "part", "label"], "rate")
    features = F.array(*[F.coalesce(F.col("codes")[i], F.lit(rate)) for i, rate in enumerate(others)])
    numbered.select("id", "part", "label", array_to_vector(features).alias("features")).write.parquet(f"{out}/rows")
    data = spark.read.parquet(f"{out}/rows")
    model = models.fit_forest(models.bounded_sample(data.filter(F.col("part") == "train"), FOREST_ROWS), trees=3, depth=30, bins=4000, leaf_rows=LEAF_ROWS)
    model.save(f"{out}/model")
    return _split_errors(model, data).select("split", "rows", "error_rate")


def click_model_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole click job: quarantine bad labels, hash, split 70/30, profile train buckets, fit, report losses.

    Writes the quarantined rows, the per-bucket label profile of the training
    rows and the fitted model below ``out_dir`` (a new run folder by default)
    and returns ``split, rows, log_loss``.
    """
    out = out_dir or run_dir(spark, "click_model_job")
    log = load_table(spark, base_dir, TABLE)
    clicks.invalid_clicks(log).write.parquet(f"{out}/quarantine")
    vectors = _hashed_vectors(spark, base_dir)
    train = vectors.filter(F.col("part") == "train")
    clicks.bucket_label_rate(train).write.parquet(f"{out}/train_bucket_profile")
    model = models.fit_logistic(train)
    model.save(f"{out}/model")
    scored = models.score_probability(model, vectors, keep=["part"])
    return metrics.log_loss(scored, by=["part"]).select(F.col("part").alias("split"), "rows", "log_loss")


def feed_scoring_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score newly delivered click CSV files with a model of the whole click log: expected and real clicks per file.

    Below ``out_dir``, a new run folder by default, it writes the feed as text files (``files``), their parsed lines with the
    malformed ones marked (``lines``), the model (``model``) and the click probability of each labelled line (``scores``).
    """
    out = out_dir or run_dir(spark, "feed_scoring_job")
    feed = load_table(spark, base_dir, "feed_lines").select("file_name", "line_no", "line")
    ordered = feed.repartition("file_name").sortWithinPartitions("file_name", "line_no").select("file_name", "line")
    ordered.write.partitionBy("file_name").option("lineSep", "\n").text(f"{out}/files")
    delivered = spark.read.schema("line string, file_name string").option("lineSep", "\n").text(f"{out}/files")
    tagged = feeds.tag_feed_lines(delivered.withColumn("line_no", F.lit(None)), clicks.CLICK_LOG_COLUMNS)
    tagged.drop("line_no").write.parquet(f"{out}/lines")
    accepted = spark.read.parquet(f"{out}/lines").filter("accepted")

    models.fit_logistic(_stored_vectors(clicks.hash_features(load_table(spark, base_dir, TABLE), keep=()))).save(f"{out}/model")
    model = LogisticRegressionModel.load(f"{out}/model")
    labelled = models.bucket_vectors(clicks.hash_features(accepted, keep=("file_name", "id")), WIDTH)
    models.score_probability(model, labelled, keep=["file_name", "id"]).write.parquet(f"{out}/scores")
    scores = spark.read.parquet(f"{out}/scores")

    per_file = scores.groupBy("file_name").agg(
        F.count("*").alias("labelled"), F.sum("label").cast("long").alias("clicks"), F.sum("prediction").alias("expected_clicks")
    )
    losses = metrics.log_loss(scores, by=["file_name"]).select("file_name", "log_loss")
    # Every delivered file has a row, also one without any accepted line.
    files = feed.groupBy("file_name").agg(F.lit(0).alias("none")).drop("none")
    counts = accepted.groupBy("file_name").agg(F.count("*").alias("accepted"))
    joined = files.join(counts, "file_name", "left").join(per_file, "file_name", "left").join(losses, "file_name", "left")
    return joined.fillna(0, ["accepted", "labelled", "clicks", "expected_clicks"]).select(
        "file_name", "accepted", "labelled", "clicks", "expected_clicks", "log_loss"
    )


def model_ageing_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """How well a click model of the log's first week predicts each day of the second.

    Dates don't recur, so of the hour only that of the day is a feature.  Beside the model's log loss stands that of giving every row the
    first week's share of clicks.  The model stays below ``out_dir``, a new run folder by default.
    """
    out = out_dir or run_dir(spark, "model_ageing_job")
    log = load_table(spark, base_dir, TABLE).withColumn("day", F.substring("hour", 1, 6)).withColumn("hour", F.substring("hour", -2, 2))
    weeks = log.filter(F.col("day").between(FIRST_WEEK[0], SECOND_WEEK[1]))
    vectors = _stored_vectors(clicks.hash_features(weeks, keep=("day",)))
    first, second = (vectors.filter(F.col("day").between(*week)) for week in (FIRST_WEEK, SECOND_WEEK))
    share = first.agg(F.avg("label")).first()[0]
    per_day = second.groupBy("day").agg(F.count("*").alias("rows"), F.sum("label").cast("long").alias("clicks"))
    if share is None:
        return per_day.select("*", *[F.lit(None).cast("double").alias(c) for c in ("expected_clicks", "log_loss", "base_log_loss")])
    model = models.fit_logistic(first)
    model.save(f"{out}/model")
    scored = models.score_probability(model, second, keep=["day"])
    base = metrics.clipped_log_loss(F.lit(share), F.col("label"))
    return scored.groupBy("day").agg(
        F.count("*").alias("rows"),
        F.sum("label").cast("long").alias("clicks"),
        F.sum("prediction").alias("expected_clicks"),
        F.avg(metrics.clipped_log_loss(F.col("prediction"), F.col("label"))).alias("log_loss"),
        F.avg(base).alias("base_log_loss"),
    )
