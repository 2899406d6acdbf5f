"""The incremental jobs: click-rate buckets, daily incident counts, feed ingestion, study rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkstats.operators import clicks, intervals, shrinkage
from sparkstats.operators.clicks import CLICK_LOG_COLUMNS
from sparkstats.sources import feeds
from sparkstats.streaming.runtime import (
    all_snapshots,
    latest_snapshot,
    run_until_caught_up,
    snapshot_writer,
    table_job_dir,
    table_stream,
)

_MICROS_PER_DAY = 86_400_000_000


def bucket_click_rates(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Per-bucket click counts kept up to date as the click log arrives; returns the current table.

    The streaming aggregate keeps one state row per bucket; each micro-batch
    writes the complete bucket table as a snapshot.
    """
    work = work or table_job_dir(spark, "streaming_bucket_click_rates", base_dir, "ad_impressions")
    rows = table_stream(spark, base_dir, "ad_impressions")
    hashed = clicks.hash_features(rows, keep=())
    counts = hashed.select(F.explode("buckets").alias("bucket"), "label").groupBy("bucket").agg(
        F.count_if(F.col("label") == 0.0).alias("negatives"), F.count_if(F.col("label") == 1.0).alias("positives")
    )
    q = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(snapshot_writer(f"{work}/buckets"))
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(q)
    snap = latest_snapshot(spark, f"{work}/buckets", "bucket int, negatives bigint, positives bigint")
    return snap.select("bucket", "negatives", "positives", (F.col("positives") / (F.col("negatives") + F.col("positives"))).alias("rate"))


def incident_daily_counts(spark: SparkSession, base_dir: str, work: str | None = None, max_delay_days: int = 7) -> DataFrame:
    """Distinct incidents per series and UTC day from a stream of reports, late reports set aside.

    A report is late when it arrives more than ``max_delay_days`` after the
    incident; late and undated reports go to a side output.  Because
    reports arrive in report order, a watermark of the delay plus one day on
    the incident day never drops an on-time report.  A day's count is final,
    and goes to the table of closed days, once no on-time report can still
    change it; until then its latest count is provisional.
    """
    work = work or table_job_dir(spark, "streaming_incident_daily_counts", base_dir, "incidents")
    reports = table_stream(spark, base_dir, "incidents")
    delay = F.col("reported_at") - F.col("occurred_at")
    late = F.col("occurred_at").isNull() | (delay > F.expr(f"INTERVAL {max_delay_days} DAYS"))
    side = (
        reports.filter(late).writeStream.format("parquet").outputMode("append")
        .option("path", f"{work}/set_aside").option("checkpointLocation", f"{work}/checkpoint_set_aside")
        .trigger(availableNow=True).start()
    )
    day_ts = F.timestamp_micros(F.floor(F.unix_micros("occurred_at") / _MICROS_PER_DAY) * _MICROS_PER_DAY)
    on_time = reports.filter(~late).select("series", "incident_id", day_ts.alias("day_ts"))
    counts = (
        on_time.withWatermark("day_ts", f"{max_delay_days + 1} days")
        .dropDuplicates(["series", "day_ts", "incident_id"])
        .groupBy("series", "day_ts").agg(F.count(F.lit(1)).alias("events"))
    )
    closed = (
        counts.writeStream.format("parquet").outputMode("append")
        .option("path", f"{work}/closed_days").option("checkpointLocation", f"{work}/checkpoint_closed")
        .trigger(availableNow=True).start()
    )
    provisional = (
        counts.writeStream.outputMode("update").foreachBatch(snapshot_writer(f"{work}/updates"))
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True).start()
    )
    run_until_caught_up(side, closed, provisional)
    schema = "series string, day_ts timestamp, events bigint"
    final = spark.read.schema(schema).parquet(f"{work}/closed_days")
    # Counts only grow, so the latest value of an open day is its largest.
    latest = all_snapshots(spark, f"{work}/updates", schema).groupBy("series", "day_ts").agg(F.max("events").alias("events"))
    days = final.union(latest.join(final, ["series", "day_ts"], "left_anti"))
    return days.select("series", F.date_from_unix_date(F.floor(F.unix_micros("day_ts") / _MICROS_PER_DAY).cast("int")).alias("day"), "events")


def set_aside_reports(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """The late and undated reports written by :func:`incident_daily_counts`."""
    work = work or table_job_dir(spark, "streaming_incident_daily_counts", base_dir, "incidents")
    return spark.read.parquet(f"{work}/set_aside")


_TAGGED_SCHEMA = "file_name string, line_no bigint, line string, " + ", ".join(f"{c} string" for c in CLICK_LOG_COLUMNS) + ", accepted boolean"


def feed_ingest(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Ingest feed lines as they arrive: accepted click records, each line exactly once.

    Each batch is parsed once and written as one table, in which quarantined lines are marked.  Lines of earlier batches,
    as a re-sent file has them, are left out by a join with these tables, so no state grows with the feed.
    A replayed batch writes an equal copy that readers ignore.  Returns the accepted records.
    """
    work = work or table_job_dir(spark, "streaming_feed_ingest", base_dir, "feed_lines")
    key = ["file_name", "line_no"]

    def write(batch: DataFrame, batch_id: int) -> None:
        earlier = all_snapshots(batch.sparkSession, f"{work}/lines", _TAGGED_SCHEMA, before=batch_id)
        new = feeds.tag_feed_lines(batch, CLICK_LOG_COLUMNS).dropDuplicates(key).join(earlier.select(*key), key, "left_anti")
        snapshot_writer(f"{work}/lines")(new, batch_id)

    query = (
        table_stream(spark, base_dir, "feed_lines").writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start()
    )
    run_until_caught_up(query)
    return all_snapshots(spark, f"{work}/lines", _TAGGED_SCHEMA).filter("accepted").drop("line", "accepted")


def quarantined_lines(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """The malformed lines among those that :func:`feed_ingest` has written."""
    work = work or table_job_dir(spark, "streaming_feed_ingest", base_dir, "feed_lines")
    return all_snapshots(spark, f"{work}/lines", _TAGGED_SCHEMA).filter("NOT accepted").select("file_name", "line_no", "line")


_RATE_SCHEMA = "study_id bigint, units bigint, trials bigint, successes bigint, pooled_rate double, mean_rate double"


def study_rates(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Per-study pooled and mean unit rates maintained while unit counts arrive.

    Valid rows are deduplicated with streaming state (identical rows count
    once across batches), summed per (study, unit) in the state store, and
    each batch's complete unit table is rolled up to a study snapshot.
    """
    work = work or table_job_dir(spark, "streaming_study_rates", base_dir, "trial_counts")
    rows = table_stream(spark, base_dir, "trial_counts")
    valid = rows.filter(intervals.valid_trials(rows)).dropDuplicates()
    per_unit = valid.groupBy("study_id", "unit_id").agg(
        F.sum("trials").cast("long").alias("n"), F.sum("successes").cast("long").alias("x")
    )
    q = (
        per_unit.writeStream.outputMode("complete")
        .foreachBatch(snapshot_writer(f"{work}/studies", transform=lambda units: shrinkage.rate_summary(units)))
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(q)
    return latest_snapshot(spark, f"{work}/studies", _RATE_SCHEMA)
