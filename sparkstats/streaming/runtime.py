"""Stream sources and exactly-once sinks shared by the streaming jobs.

Sinks never delete anything.  Append-mode results go to the file sink,
whose commit log makes each micro-batch visible exactly once.  Complete- and
update-mode results go through ``foreachBatch`` into a new folder per batch
and attempt, ``batch=<id>/attempt=<uuid>``; readers take the attempts that
finished (they hold ``_SUCCESS``), so a replayed batch after a failure only
adds an equal copy that readers treat as one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sparkstats.sources.storage import is_directory, job_dir, source_version
from sparkstats.sources.tables import table_path


def table_stream(spark: SparkSession, base_dir: str, name: str, max_files: int = 1000) -> DataFrame:
    """Table ``name`` under ``base_dir`` read as a stream of arriving Parquet files."""
    path = table_path(base_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(path.rsplit("/", 1)[0])


def snapshot_writer(out: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """``foreachBatch`` function writing each batch (optionally transformed) to its own new folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        frame = transform(batch) if transform else batch
        frame.write.parquet(f"{out}/batch={batch_id}/attempt={uuid.uuid4().hex}")

    return write


def table_job_dir(spark: SparkSession, job: str, base_dir: str, name: str) -> str:
    """Folder of a stream's state and tables: the same for each call, until a table that is one file is replaced."""
    path = table_path(base_dir, name)
    return job_dir(spark, job, f"{path}:{source_version(spark, path)}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _finished_attempts(spark: SparkSession, out: str) -> dict[int, str]:
    root, fs = _fs(spark, out)
    found: dict[int, str] = {}
    if not fs.exists(root):
        return found
    for batch in fs.listStatus(root):
        name = batch.getPath().getName()
        if not (batch.isDirectory() and name.startswith("batch=")):
            continue
        done = sorted(
            a.getPath().toString()
            for a in fs.listStatus(batch.getPath())
            if a.isDirectory() and fs.exists(a.getPath().suffix("/_SUCCESS"))
        )
        if done:
            found[int(name.split("=", 1)[1])] = done[0]
    return found


def latest_snapshot(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """The last finished complete-mode snapshot under ``out`` (empty with ``schema`` when none)."""
    attempts = _finished_attempts(spark, out)
    if not attempts:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(attempts[max(attempts)])


def all_snapshots(spark: SparkSession, out: str, schema: str, before: int | None = None) -> DataFrame:
    """Every finished batch under ``out``, or those ``before`` one; one attempt per batch (empty with ``schema`` when none)."""
    attempts = {b: a for b, a in _finished_attempts(spark, out).items() if before is None or b < before}
    if not attempts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[attempts[b] for b in sorted(attempts)])


def run_until_caught_up(*queries: StreamingQuery) -> None:
    """Wait for ``availableNow`` queries to process what has arrived, and surface their errors."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
