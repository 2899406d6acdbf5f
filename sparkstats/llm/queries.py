"""Jobs that apply the text operators to whole tables: ``job(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkstats.llm import bpe, classifier, decontaminate, lexical_search, line_dedup, line_rules, packing, ppm, simhash, token_files, url_filter, warc, whitening
from sparkstats.sources.storage import run_dir
from sparkstats.sources.tables import load_table

CRAWL_DATE = "2026-01-01T00:00:00Z"
URL_RULES = (
    url_filter.Rule("allow", "org/"),
    url_filter.Rule("block", "example.org/es/"),
    url_filter.Rule("block", "example.org/en/1"),
    url_filter.Rule("allow", "com/fr/"),
    url_filter.Rule("block", "com/de/"),
)


def vocabulary(name: str) -> str:
    """Path of vocabulary file ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of BPE tokens of each document, with digests of its ids and of the text decoded from them."""
    docs = load_table(spark, base_dir, "documents").select("doc_id", "text")
    coded = bpe.encode_decode(docs, vocabulary("word_bpe_49k.json"))
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _first(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` with ``columns`` before all others."""
    return df.select(*columns, *[c for c in df.columns if c not in columns])


def crc32_of(key: str) -> Column:
    """CRC-32 of a key's decimal text; it deals rows to folds."""
    return F.crc32(F.col(key).cast("string"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that each document is of good quality, from a classifier that has seen two of three folds."""
    docs = load_table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = crc32_of("doc_id") % 3 == 1
    model = classifier.fit(docs, load_table(spark, base_dir, "labels"), "quality", ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), classifier.quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def line_rule_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text measures of each document, and whether it stays once failed lines are gone."""
    docs = load_table(spark, base_dir, "documents").select("doc_id", "text")
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return line_rules.clean_documents(docs).select("doc_id", *measures, "base_failed", "kept", "words_kept")


def documents_without_shared_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the lines that five sites or more share."""
    return line_dedup.remove_shared_lines(load_table(spark, base_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint of each document, and the smallest document that its links reach."""
    groups = simhash.near_duplicates(load_table(spark, base_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document that holds a benchmark item, copied or with other numbers, names or units."""
    return decontaminate.contaminated_pairs(load_table(spark, base_dir, "documents"), load_table(spark, base_dir, "benchmark"))


def token_file_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place, length and checksum of each document's token ids, as read back from the files that hold them."""
    docs = load_table(spark, base_dir, "documents")
    index = token_files.write_documents(docs, run_dir(spark, "token_files"), vocabulary("byte_bpe_50k.json"), end_id=0)
    read = token_files.read_documents(index)
    return read.select("doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probability of each document under a PPM model of four of five folds, beside that of single words."""
    docs = load_table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = crc32_of("doc_id") % 5 == 1
    scored = ppm.score_documents(docs, ~held_out).withColumn("held_out", held_out)
    return _first(scored, "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by ``URL_RULES`` or else by its characters."""
    judged = url_filter.judge_urls(load_table(spark, base_dir, "pages").select("page_id", "url"), URL_RULES)
    return _first(judged, "page_id", "host", "path", "rule", "verdict")


def archived_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payload size and digest of each page, as read back from web archives that hold each payload once."""
    records = warc.archived_pages(load_table(spark, base_dir, "pages"), CRAWL_DATE)
    return records.select(
        F.col("key").cast("long").alias("page_id"),
        F.coalesce(F.octet_length("payload"), "payload_bytes").cast("long").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each embedding along the 16 main axes of the distinct ones, scaled to unit variance."""
    white = whitening.whitened_vectors(load_table(spark, base_dir, "embeddings").select("vec_id", "embedding"))
    return white.select("vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by its terms."""
    return lexical_search.search(load_table(spark, base_dir, "documents"), load_table(spark, base_dir, "benchmark"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document's token ids lie in sequences of 2,048, with a checksum of each piece."""
    pieces = packing.cut_documents(load_table(spark, base_dir, "documents"), vocabulary("byte_bpe_50k.json"), end_id=0)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"))
