"""From raw documents to token ids: the stages of a training corpus.

Each stage takes the documents that the one before it kept, as a written table, so a
lost executor or a restart never repeats earlier stages.  All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkstats.llm import bpe, classifier, decontaminate, line_dedup, simhash
from sparkstats.llm.columns import free_name
from sparkstats.llm.queries import vocabulary
from sparkstats.sources.storage import run_dir
from sparkstats.sources.tables import load_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier takes to be of good quality; all labels teach it."""
    model = classifier.fit(docs, load_table(spark, sf_dir, "labels"), "quality", F.lit(True))
    return docs.filter(classifier.quality_score(model, F.col("text")) >= 0.5)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that many sites share; ``n_chars`` follows the text."""
    removed = free_name("lines_removed", docs)
    cleaned = line_dedup.remove_shared_lines(docs, removed_col=removed).drop(removed)
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, once; rows without an id stay once for each text."""
    groups = simhash.near_duplicates(docs)
    first = free_name("first", docs)
    kept = docs.join(groups.select(F.col("component_id").alias(first)).distinct(), F.col("doc_id").eqNullSafe(F.col(first)), "left_semi")
    return kept.withColumn(first, F.when(F.col("doc_id").isNull(), F.col("text"))).dropDuplicates(["doc_id", first]).drop(first)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark item in them."""
    return decontaminate.remove_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids and the text decoded from these."""
    return bpe.encode_decode(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", remove_shared_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents below ``sf_dir``."""
    docs, path = load_table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
