"""sparkstats: statistical analytics on Spark DataFrames.

Operators are plain functions ``op(df, ...) -> DataFrame`` that compose with
``df.transform``.  They aggregate raw rows to sufficient statistics with Spark
SQL expressions, windows and joins, and only then expand parameter grids or
hand the small aggregated tables to vectorised numeric helpers.

Subpackages:

* ``sources``   -- table, text-line and CSV-feed readers.
* ``functions`` -- Column-level helpers: string hashing, log-gamma, Beta
  densities, and Arrow-batched pandas UDFs for distribution quantiles.
* ``operators`` -- the analytics operators, grouped by topic.
* ``plans``     -- whole jobs over named tables, each a function of
  ``(spark, base_dir)`` that returns a DataFrame.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Serialise this package's functions by value into Python UDFs.

    Executors then need only PySpark, NumPy and pandas, not an installed copy
    of this package.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
