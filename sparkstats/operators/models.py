"""Classifiers and regressions on hashed or dictionary-coded click features (``pyspark.ml``).

Bucket sets become sparse 0/1 vectors with ``CountVectorizerModel`` over the
bucket numbers as tokens, which runs in the JVM and never densifies.  Fitting
is the only eager step; scoring and evaluation stay lazy DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel, RandomForestClassifier
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def bucket_vectors(hashed: DataFrame, width: int, buckets: str = "buckets", out: str = "features") -> DataFrame:
    """Add ``out``: the 0/1 sparse vector of width ``width`` set at the row's buckets."""
    model = CountVectorizerModel.from_vocabulary(
        [str(i) for i in range(width)], inputCol="_tokens", outputCol=out, binary=True
    )
    tokens = hashed.withColumn("_tokens", F.transform(F.col(buckets), lambda b: b.cast("string")))
    return model.transform(tokens).drop("_tokens")


def fit_logistic(vectors: DataFrame, features: str = "features", label: str = "label", max_iter: int = 2000, tol: float = 1e-6) -> LogisticRegressionModel:
    """Maximum-likelihood logistic regression without intercept or penalty (L-BFGS).

    It ends when the mean log loss improves by less than ``tol`` of itself.  A fit that has not got there after
    ``max_iter`` iterations is an error.
    """
    lr = LogisticRegression(
        featuresCol=features, labelCol=label, fitIntercept=False, regParam=0.0, elasticNetParam=0.0,
        maxIter=max_iter, tol=tol, standardization=False, family="binomial",
    )
    model = lr.fit(vectors)
    if model.summary.totalIterations >= max_iter:
        raise RuntimeError(f"the logistic fit has not converged after {max_iter} iterations")
    return model


def fit_linear(vectors: DataFrame, features: str = "features", label: str = "label"):
    """Least squares without intercept (normal equations, falling back to L-BFGS when singular)."""
    lr = LinearRegression(featuresCol=features, labelCol=label, fitIntercept=False, regParam=0.0, solver="auto", standardization=False, maxIter=500, tol=1e-12)
    return lr.fit(vectors)


def weights_table(spark: SparkSession, coefficients, reached: DataFrame, bucket: str = "bucket") -> DataFrame:
    """``bucket, weight`` for the buckets in ``reached`` (one weight per hash bucket, so bounded by the width)."""
    rows = [(i, float(w)) for i, w in enumerate(coefficients.toArray())]
    table = spark.createDataFrame(rows, "bucket int, weight double")
    return reached.select(F.col(bucket).cast("int").alias("bucket")).distinct().join(table, on="bucket", how="inner")


def score_probability(model, vectors: DataFrame, keep: Sequence[str], label: str = "label") -> DataFrame:
    """``keep..., prediction, label`` with prediction = P(label = 1)."""
    scored = model.transform(vectors)
    return scored.select(*keep, vector_to_array("probability")[1].alias("prediction"), F.col(label).alias("label"))


def bounded_sample(df: DataFrame, rows: int, key: str = "id", label: str = "label") -> DataFrame:
    """About ``rows`` rows of ``df``, or all if it has no more, with the same share of each label; a fixed choice by key."""
    counts = {r[label]: r["count"] for r in df.groupBy(label).count().collect()}  # a row for each class
    share = min(1.0, rows / max(1, sum(counts.values())))
    # Within a class, keys are as good as random; a class of few rows keeps one at least by a share rounded up.
    shares = F.create_map(*[F.lit(x) for c, n in counts.items() for x in (c, -(-n * share // 1) / n)]) if counts else F.lit(None)
    u = F.pmod(F.xxhash64(F.lit("fit"), F.col(key)), F.lit(1 << 53)) / float(1 << 53)
    return df.filter(u < shares[F.col(label)]) if share < 1 else df


def fit_forest(vectors: DataFrame, trees: int, depth: int, bins: int, features: str = "features", label: str = "label", seed: int = 0, leaf_rows: int = 1):
    """Two-class random forest with gini impurity; each leaf has ``leaf_rows`` rows at least."""
    rf = RandomForestClassifier(
        featuresCol=features, labelCol=label, numTrees=trees, maxDepth=depth, maxBins=bins, impurity="gini",
        featureSubsetStrategy="auto", seed=seed, minInstancesPerNode=leaf_rows, maxMemoryInMB=1024, cacheNodeIds=depth > 10,
    )
    return rf.fit(vectors)
