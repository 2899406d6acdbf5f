"""Click-log operators: label validation, feature hashing, bucket profiles, splits.

The click log has one string column per CSV field.  A row takes part in
modelling only when its label is exactly ``'0'`` or ``'1'``.  Features are
hashed into a fixed number of buckets, salted by their position, so that a
row becomes the sorted set of its distinct buckets (a sparse 0/1 vector).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkstats.functions.hashing import feature_bucket

# Columns of the click log, in CSV order.
CLICK_LOG_COLUMNS = [
    "id", "click", "hour", "site_id", "site_domain", "site_category", "app_id",
    "app_category", "device_id", "device_ip", "device_model", "device_type",
    "conn_type", "banner_pos",
]
# Features that are hashed, at positions 0 to 9 (device_type and conn_type are dropped).
HASHED_FEATURES = [
    "hour", "site_id", "site_domain", "site_category", "app_id", "app_category",
    "device_id", "device_ip", "device_model", "banner_pos",
]
# Columns of the categorical encoding, label first (id, device_type and conn_type are left out).
ENCODED_COLUMNS = ["click"] + HASHED_FEATURES
# Number of hash buckets.
DEFAULT_WIDTH = 1000
# Label spellings accepted as valid.
VALID_LABELS = ("0", "1")


def is_valid_label(click: str = "click") -> Column:
    """True when the raw label is exactly '0' or '1' (null is not valid)."""
    return F.coalesce(F.col(click).isin(*VALID_LABELS), F.lit(False))


def valid_clicks(df: DataFrame, click: str = "click", label: str = "label") -> DataFrame:
    """Rows with a valid label, with ``label`` added as a 0.0/1.0 double.

    The filter is a plain ``IN`` list (a null label fails it), so it is
    pushed down to the Parquet scan.
    """
    return df.filter(F.col(click).isin(*VALID_LABELS)).withColumn(label, F.col(click).cast("double"))


def invalid_clicks(df: DataFrame, click: str = "click") -> DataFrame:
    """Rows whose label is null or any text other than '0' and '1' (the quarantine)."""
    return df.filter(~is_valid_label(click))


def drop_positions(df: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Drop columns by 0-based position; positions out of range are ignored."""
    names = [c for i, c in enumerate(df.columns) if i in set(positions)]
    return df.drop(*names)


def feature_value(col: str) -> Column:
    """A feature cell as hashed: null is the empty string."""
    return F.coalesce(F.col(col), F.lit(""))


def bucket_set(features: Sequence[str] = HASHED_FEATURES, width: int = DEFAULT_WIDTH) -> Column:
    """Ascending distinct buckets of a row's features (``array<int>``)."""
    return F.array_sort(
        F.array_distinct(F.array(*[feature_bucket(feature_value(c), i, width) for i, c in enumerate(features)]))
    )


def hash_buckets(
    df: DataFrame, features: Sequence[str] = HASHED_FEATURES, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Bucket of every distinct (position, value) feature pair: ``position, value, bucket``.

    Values are made distinct before hashing, so the string fold runs once per
    value rather than once per row.
    """
    cells = df.select(
        F.posexplode(F.array(*[feature_value(c) for c in features])).alias("position", "value")
    ).distinct()
    return cells.select(
        F.col("position").cast("int").alias("position"),
        "value",
        feature_bucket(F.col("value"), F.col("position"), width).alias("bucket"),
    )


def hash_features(
    df: DataFrame,
    features: Sequence[str] = HASHED_FEATURES,
    width: int = DEFAULT_WIDTH,
    keep: Sequence[str] = ("id",),
) -> DataFrame:
    """Each valid row as ``keep..., label, buckets``; repeated rows are kept."""
    return valid_clicks(df).select(*keep, "label", bucket_set(features, width).alias("buckets"))


def bucket_label_rate(hashed: DataFrame, buckets: str = "buckets", label: str = "label") -> DataFrame:
    """Per reached bucket: negatives, positives and the positive share.

    Each row counts once in every bucket of its bucket set.  The aggregation is
    partial per task before the shuffle, so hot buckets cost no more than cold ones.
    """
    return (
        hashed.select(F.explode(buckets).alias("bucket"), F.col(label).alias("_label"))
        .groupBy("bucket")
        .agg(
            F.count_if(F.col("_label") == 0.0).alias("negatives"),
            F.count_if(F.col("_label") == 1.0).alias("positives"),
        )
        .withColumn("rate", F.col("positives") / (F.col("negatives") + F.col("positives")))
    )


def split_part(key: str = "id", train_fraction: float = 0.7, seed: int = 0) -> Column:
    """'train' or 'test', a fixed function of ``seed`` and the key.

    The key is hashed with xxhash64 and the low 53 bits are read as a uniform
    number in [0, 1), so equal keys always share a part whatever the
    partitioning or row order.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 53)) / float(1 << 53)
    return F.when(u < train_fraction, F.lit("train")).otherwise(F.lit("test"))


def train_test_split(
    df: DataFrame, key: str = "id", train_fraction: float = 0.7, seed: int = 0, part: str = "part"
) -> DataFrame:
    """Add ``part`` ('train' or 'test') chosen repeatably from the key."""
    return df.withColumn(part, split_part(key, train_fraction, seed))


def group_rate_scores(valid: DataFrame, group: str = "site_id", label: str = "label") -> DataFrame:
    """Stand-in scores: each row's prediction is its group's positive share.

    Returns weighted scored rows ``prediction, label, rows`` (at most two per
    group) instead of one row per input row: every metric of such scores is a
    weighted aggregate, so no row-level join back to the groups is needed.
    """
    per_group = valid.groupBy(group).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col(label)).cast("long").alias("_x")
    )
    return (
        per_group.select(
            (F.col("_x") / F.col("_n")).alias("prediction"),
            F.explode(
                F.array(
                    F.struct(F.lit(1.0).alias("label"), F.col("_x").alias("rows")),
                    F.struct(F.lit(0.0).alias("label"), (F.col("_n") - F.col("_x")).alias("rows")),
                )
            ).alias("_s"),
        )
        .select("prediction", "_s.label", "_s.rows")
        .filter(F.col("rows") > 0)
    )


def label_audit(df: DataFrame, key: str = "id", click: str = "click") -> DataFrame:
    """Data-quality counts of a click log: ``check, rows``.

    Checks: all rows, valid / null / other labels, exact repeats (rows minus
    distinct rows) and ids that occur in two or more distinct rows.
    """
    c = F.col(click)
    totals = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_valid_label(click)).alias("valid_label"),
        F.count_if(c.isNull()).alias("null_label"),
        F.count_if(c.isNotNull() & ~is_valid_label(click)).alias("other_label"),
    )
    distinct_rows = df.distinct()
    per_id = distinct_rows.groupBy(key).agg(F.count(F.lit(1)).alias("_versions"))
    repeats = per_id.agg(
        F.coalesce(F.sum("_versions"), F.lit(0)).alias("_distinct_rows"),
        F.count_if(F.col("_versions") >= 2).alias("conflicting_ids"),
    )

    def as_checks(frame: DataFrame, names: list[str]) -> DataFrame:
        cells = [F.struct(F.lit(n).alias("check"), F.col(n).cast("long").alias("rows")) for n in names]
        return frame.select(F.explode(F.array(*cells)).alias("_c")).select("_c.check", "_c.rows")

    label_checks = as_checks(totals, ["rows", "valid_label", "null_label", "other_label"])
    repeat_checks = as_checks(repeats, ["_distinct_rows", "conflicting_ids"])
    # exact repeats = all rows - distinct rows, from the two one-row aggregates
    all_checks = label_checks.unionByName(repeat_checks)
    return all_checks.groupBy().agg(
        *[F.sum(F.when(F.col("check") == n, F.col("rows"))).alias(n) for n in
          ["rows", "valid_label", "null_label", "other_label", "_distinct_rows", "conflicting_ids"]]
    ).withColumn("exact_repeats", F.col("rows") - F.col("_distinct_rows")).transform(
        lambda t: as_checks(t, ["rows", "valid_label", "null_label", "other_label", "exact_repeats", "conflicting_ids"])
    )
