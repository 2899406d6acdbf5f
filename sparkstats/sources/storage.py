"""Where jobs write their tables, models and streaming checkpoints.

Jobs write below the shared folder the cluster names in
``spark.checkpoint.dir``.  Only a local session without that setting falls
back to a fresh temporary folder, which is then also set as the session's
checkpoint folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

ROOT = "sparkstats"


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``)."""
    conf = spark.sparkContext.getConf()
    base = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext._jsc.sc().getCheckpointDir()
        base = base.get() if base.isDefined() else None
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="sparkstats-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def job_dir(spark: SparkSession, job: str, key: str) -> str:
    """A stable folder for ``job`` over input ``key``: reruns and restarts find their state here.

    The package version is part of the folder key, so a new release never
    resumes from state written by a different query plan.
    """
    from sparkstats import __version__

    digest = hashlib.sha1(f"{__version__}:{key}".encode("utf-8")).hexdigest()[:16]
    return f"{shared_dir(spark)}/{ROOT}/{job}/{digest}"


def source_version(spark: SparkSession, path: str) -> str:
    """Length and time of a single file, so that work on it starts anew when it is replaced; empty for a folder of files."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    status = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p)
    return "" if status.isDirectory() else f"{status.getLen()}:{status.getModificationTime()}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` (never reused, never cleared)."""
    return f"{shared_dir(spark)}/{ROOT}/{job}/runs/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a new folder and read from there, for tables that several steps of ``job`` read."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder on its file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()
