"""Evaluation metrics of scored rows ``prediction, label``.

Every metric accepts an optional ``weight`` column so that pre-aggregated
scored rows (one row per distinct score and label with a row count) give the
same answer as the raw rows, with one small aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Probabilities are clipped to [EPS, 1 - EPS] before taking logs.
EPS = 1e-15


def _w(weight: str | None) -> Column:
    return F.col(weight).cast("double") if weight else F.lit(1.0)


def clipped_log_loss(prediction: Column, label: Column, eps: float = EPS) -> Column:
    """Per-row ``-(y ln p + (1-y) ln(1-p))`` with p clipped to [eps, 1-eps]."""
    p = F.least(F.greatest(prediction, F.lit(eps)), F.lit(1.0 - eps))
    return -(label * F.log(p) + (1.0 - label) * F.log(1.0 - p))


def log_loss(
    df: DataFrame,
    prediction: str = "prediction",
    label: str = "label",
    weight: str | None = None,
    by: Sequence[str] = (),
    eps: float = EPS,
) -> DataFrame:
    """Mean clipped log loss: ``by..., rows, log_loss``.  No row is skipped."""
    w = _w(weight)
    loss = clipped_log_loss(F.col(prediction), F.col(label), eps)
    return df.groupBy(*by).agg(
        F.sum(w).cast("long").alias("rows"), (F.sum(w * loss) / F.sum(w)).alias("log_loss")
    )


def predicted_class(prediction: Column, threshold: float = 0.5) -> Column:
    """1.0 when the score reaches ``threshold``, else 0.0."""
    return F.when(prediction >= threshold, F.lit(1.0)).otherwise(F.lit(0.0))


def confusion_counts(
    df: DataFrame, prediction: str = "prediction", label: str = "label", weight: str | None = None,
    threshold: float | None = 0.5,
) -> DataFrame:
    """Rows per (predicted class, label): ``prediction, label, rows``.

    With ``threshold=None`` the prediction column already holds classes.
    """
    cls = F.col(prediction) if threshold is None else predicted_class(F.col(prediction), threshold)
    return (
        df.select(cls.alias("prediction"), F.col(label).cast("double").alias("label"), _w(weight).alias("_w"))
        .groupBy("prediction", "label")
        .agg(F.sum("_w").cast("long").alias("rows"))
    )


def error_rate(
    df: DataFrame, prediction: str = "prediction", label: str = "label", weight: str | None = None,
    threshold: float | None = 0.5, by: Sequence[str] = (),
) -> DataFrame:
    """Share of rows whose predicted class differs from the label: ``by..., rows, error_rate``."""
    cls = F.col(prediction) if threshold is None else predicted_class(F.col(prediction), threshold)
    w = _w(weight)
    wrong = F.when(cls != F.col(label), w).otherwise(F.lit(0.0))
    return df.groupBy(*by).agg(
        F.sum(w).cast("long").alias("rows"), (F.sum(wrong) / F.sum(w)).alias("error_rate")
    )


def mean_absolute_error(
    df: DataFrame, prediction: str = "prediction", label: str = "label", weight: str | None = None
) -> DataFrame:
    """Mean of |prediction - label|: ``rows, mae``."""
    w = _w(weight)
    return df.agg(
        F.sum(w).cast("long").alias("rows"),
        (F.sum(w * F.abs(F.col(prediction) - F.col(label))) / F.sum(w)).alias("mae"),
    )
