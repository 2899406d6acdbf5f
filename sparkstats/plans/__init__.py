"""Whole jobs over named tables.

Each job is a function ``job(spark, base_dir) -> DataFrame`` that reads the
tables it needs from ``base_dir`` and returns its result lazily.  Jobs that
must also write tables (quarantines, fitted models, profiles) take an
``out_dir``; by default they write below the session's ``spark.checkpoint.dir``.
"""
