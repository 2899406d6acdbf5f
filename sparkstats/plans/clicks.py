"""Jobs over the ad click log (table ``ad_impressions``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkstats.operators import clicks, encoding, metrics
from sparkstats.sources import load_table

TABLE = "ad_impressions"


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, TABLE)


def hash_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bucket of each distinct (position, feature value) of the click log, all rows counted."""
    return clicks.hash_buckets(_log(spark, base_dir))


def hash_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid click row as its label and sorted distinct bucket set."""
    return clicks.hash_features(_log(spark, base_dir))


def bucket_label_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reached bucket: negative and positive valid rows and the positive share."""
    return clicks.bucket_label_rate(clicks.hash_features(_log(spark, base_dir), keep=()))


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid rows tagged 'train' (about 70%) or 'test' by a seeded hash of their id."""
    valid = clicks.valid_clicks(_log(spark, base_dir)).select("id", "click")
    return clicks.train_test_split(valid, key="id", train_fraction=0.7, seed=0)


def _site_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return clicks.group_rate_scores(clicks.valid_clicks(_log(spark, base_dir)), group="site_id")


def site_rate_log_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clipped log loss of valid rows scored by their site's click rate."""
    return metrics.log_loss(_site_scores(spark, base_dir), weight="rows")


def site_rate_confusion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per (predicted class, label) when each row is classified by its site's rate."""
    return metrics.confusion_counts(_site_scores(spark, base_dir), weight="rows")


def site_rate_error(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of valid rows whose site-rate class differs from the label."""
    return metrics.error_rate(_site_scores(spark, base_dir), weight="rows")


def site_rate_mae(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean absolute difference between the site-rate score and the label."""
    return metrics.mean_absolute_error(_site_scores(spark, base_dir), weight="rows")


def category_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes of the distinct values of each encoded column, in UTF-16 string order."""
    return encoding.category_dictionary(_log(spark, base_dir), clicks.ENCODED_COLUMNS)


def category_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct count of each encoded column."""
    return encoding.category_cardinality(_log(spark, base_dir), clicks.ENCODED_COLUMNS)


def ordinal_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row with its eleven encoded cells replaced by dictionary codes."""
    return encoding.ordinal_encode(_log(spark, base_dir), clicks.ENCODED_COLUMNS, key="id")


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense labelled rows: the click code as label and the ten feature codes."""
    return encoding.assemble_features(ordinal_encode(spark, base_dir), key="id")


def unpivot_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per cell of all 14 columns with its position; nulls kept."""
    return encoding.unpivot_cells(_log(spark, base_dir), clicks.CLICK_LOG_COLUMNS, key="id")


def label_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency of each raw click label spelling."""
    return encoding.value_counts(_log(spark, base_dir), "click")


def click_label_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label validity, exact repeats and conflicting re-sent ids of the click log."""
    return clicks.label_audit(_log(spark, base_dir))


def approx_feature_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct non-null values of each of the 14 columns (HyperLogLog++)."""
    from sparkstats.operators import sketches

    return sketches.approx_cardinality(_log(spark, base_dir), clicks.CLICK_LOG_COLUMNS, rsd=0.01)


def approx_site_heavy_hitters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sites carrying at least 1% of all impressions, with their counts."""
    from sparkstats.operators import sketches

    return sketches.heavy_hitters(_log(spark, base_dir), "site_id", share=0.01)


# ---------------------------------------------------------------- equivalent SQL (DuckDB)

# The hashed features in position order, nulls as ''.
_FEATURE_LIST_SQL = "[" + ", ".join(f"coalesce({c}, '')" for c in clicks.HASHED_FEATURES) + "]"


def _bucket_sql(value: str, position: str) -> str:
    """DuckDB expression: the salted 1,000-way bucket of ``value`` at ``position``."""
    h = (
        f"list_reduce(list_transform(list_filter(string_split({value}, ''), lambda c: c <> ''), lambda c: unicode(c)), "
        "lambda h, cp: CASE WHEN cp > 65535 THEN (((h * 31 + (55296 + (cp - 65536) // 1024)) % 4294967296) * 31 "
        "+ (56320 + (cp - 65536) % 1024)) % 4294967296 ELSE (h * 31 + cp) % 4294967296 END, 0::BIGINT)"
    )
    u = f"(({h}) + {position}) % 4294967296"
    return f"(abs(CASE WHEN {u} >= 2147483648 THEN {u} - 4294967296 ELSE {u} END) % 1000)"


HASH_BUCKETS_SQL = f"""
WITH cells AS (
  SELECT DISTINCT unnest(range(10)) AS position, unnest({_FEATURE_LIST_SQL}) AS value FROM ad_impressions
)
SELECT position::INTEGER AS position, value, {_bucket_sql('value', 'position')}::INTEGER AS bucket FROM cells
"""

BUCKET_LABEL_RATE_SQL = f"""
WITH rows_ AS (
  SELECT row_number() OVER () AS rid, CAST(click AS DOUBLE) AS label, {_FEATURE_LIST_SQL} AS f
  FROM ad_impressions WHERE click IN ('0', '1')
), cells AS (
  SELECT rid, label, unnest(range(10)) AS pos, unnest(f) AS val FROM rows_
), sets AS (
  SELECT DISTINCT rid, label, {_bucket_sql('val', 'pos')} AS bucket FROM cells
)
SELECT bucket::INTEGER AS bucket,
       count(*) FILTER (WHERE label = 0)::BIGINT AS negatives,
       count(*) FILTER (WHERE label = 1)::BIGINT AS positives,
       (count(*) FILTER (WHERE label = 1))::DOUBLE / count(*) AS rate
FROM sets GROUP BY bucket
"""

_SITE_SCORES_SQL = """
WITH v AS (SELECT site_id, CAST(click AS DOUBLE) AS y FROM ad_impressions WHERE click IN ('0', '1')),
s AS (SELECT site_id, sum(y) / count(*) AS p FROM v GROUP BY site_id),
j AS (SELECT v.y, s.p, greatest(least(s.p, 1 - 1e-15), 1e-15) AS pc FROM v JOIN s ON v.site_id IS NOT DISTINCT FROM s.site_id)
"""

SITE_RATE_LOG_LOSS_SQL = _SITE_SCORES_SQL + """
SELECT count(*)::BIGINT AS "rows", avg(-(y * ln(pc) + (1 - y) * ln(1 - pc))) AS log_loss FROM j
"""

SITE_RATE_CONFUSION_SQL = _SITE_SCORES_SQL + """
SELECT CASE WHEN p >= 0.5 THEN 1.0 ELSE 0.0 END::DOUBLE AS prediction, y AS label, count(*)::BIGINT AS "rows" FROM j GROUP BY ALL
"""

SITE_RATE_ERROR_SQL = _SITE_SCORES_SQL + """
SELECT count(*)::BIGINT AS "rows", avg(CASE WHEN (CASE WHEN p >= 0.5 THEN 1.0 ELSE 0.0 END) <> y THEN 1.0 ELSE 0.0 END) AS error_rate FROM j
"""

SITE_RATE_MAE_SQL = _SITE_SCORES_SQL + """
SELECT count(*)::BIGINT AS "rows", avg(abs(p - y)) AS mae FROM j
"""

CATEGORY_CARDINALITY_SQL = (
    "SELECT c AS \"column\", count(DISTINCT v)::BIGINT AS distinct_values FROM (SELECT unnest(["
    + ", ".join(f"'{c}'" for c in clicks.ENCODED_COLUMNS)
    + "]) AS c, unnest(["
    + ", ".join(f"coalesce({c}, '')" for c in clicks.ENCODED_COLUMNS)
    + "]) AS v FROM ad_impressions) GROUP BY c"
)

UNPIVOT_CELLS_SQL = (
    "SELECT id, unnest(range(14))::INTEGER AS position, unnest(["
    + ", ".join(clicks.CLICK_LOG_COLUMNS)
    + "]) AS value FROM ad_impressions"
)

LABEL_VALUE_COUNTS_SQL = 'SELECT click AS value, count(*)::BIGINT AS "rows" FROM ad_impressions GROUP BY click'

CLICK_LABEL_AUDIT_SQL = """
WITH t AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE click IN ('0', '1')) AS valid, count(*) FILTER (WHERE click IS NULL) AS nul
  FROM ad_impressions
), d AS (SELECT DISTINCT * FROM ad_impressions),
ids AS (SELECT id FROM d GROUP BY id HAVING count(*) >= 2)
SELECT 'rows' AS "check", n::BIGINT AS "rows" FROM t
UNION ALL SELECT 'valid_label', valid::BIGINT FROM t
UNION ALL SELECT 'null_label', nul::BIGINT FROM t
UNION ALL SELECT 'other_label', (n - valid - nul)::BIGINT FROM t
UNION ALL SELECT 'exact_repeats', ((SELECT n FROM t) - (SELECT count(*) FROM d))::BIGINT
UNION ALL SELECT 'conflicting_ids', (SELECT count(*) FROM ids)::BIGINT
"""

SITE_HEAVY_HITTERS_SQL = """
SELECT site_id, count(*)::BIGINT AS approx_rows FROM ad_impressions WHERE site_id IS NOT NULL
GROUP BY site_id HAVING count(*) >= (SELECT count(*) FROM ad_impressions) * 0.01
"""

HASH_FEATURES_SQL = f"""
WITH rows_ AS (
  SELECT row_number() OVER () AS rid, id, CAST(click AS DOUBLE) AS label, {_FEATURE_LIST_SQL} AS f
  FROM ad_impressions WHERE click IN ('0', '1')
), cells AS (SELECT rid, id, label, unnest(range(10)) AS pos, unnest(f) AS val FROM rows_)
SELECT id, label, list_sort(list_distinct(list({_bucket_sql('val', 'pos')}::INTEGER))) AS buckets
FROM cells GROUP BY rid, id, label
"""

# A value's UTF-16 code units as a list: lists compare element by element, which is the string order wanted.
_UTF16_KEY_SQL = (
    "flatten(list_transform(list_filter(string_split(value, ''), lambda c: c <> ''), lambda c: CASE WHEN unicode(c) > 65535 "
    "THEN [55296 + (unicode(c) - 65536) // 1024, 56320 + (unicode(c) - 65536) % 1024] ELSE [unicode(c)] END))"
)
_ENCODED_NAMES_SQL = "[" + ", ".join(f"'{c}'" for c in clicks.ENCODED_COLUMNS) + "]"
_ENCODED_VALUES_SQL = "[" + ", ".join(f"coalesce({c}, '')" for c in clicks.ENCODED_COLUMNS) + "]"

_DICTIONARY_SQL = f"""
WITH cells AS (SELECT DISTINCT unnest({_ENCODED_NAMES_SQL}) AS "column", unnest({_ENCODED_VALUES_SQL}) AS value FROM ad_impressions),
keyed AS (SELECT "column", value, {_UTF16_KEY_SQL} AS k FROM cells),
dict AS (SELECT "column", value, (row_number() OVER (PARTITION BY "column" ORDER BY k) - 1)::BIGINT AS code FROM keyed)
"""

CATEGORY_DICTIONARY_SQL = _DICTIONARY_SQL + 'SELECT "column", value, code FROM dict'

_CODES_SQL = _DICTIONARY_SQL + f""", rows_ AS (SELECT row_number() OVER () AS rid, id, {_ENCODED_VALUES_SQL} AS vals FROM ad_impressions),
cells_r AS (SELECT rid, id, unnest(range(11)) AS pos, unnest({_ENCODED_NAMES_SQL}) AS "column", unnest(vals) AS value FROM rows_),
coded AS (
  SELECT c.rid, c.id, list(d.code ORDER BY c.pos) AS codes
  FROM cells_r c JOIN dict d ON d."column" = c."column" AND d.value = c.value GROUP BY c.rid, c.id
)
"""

ORDINAL_ENCODE_SQL = _CODES_SQL + "SELECT id, codes FROM coded"

ASSEMBLE_FEATURES_SQL = _CODES_SQL + """
SELECT id, codes[1]::DOUBLE AS label, list_transform(codes[2:], lambda c: c::DOUBLE) AS features FROM coded
"""
