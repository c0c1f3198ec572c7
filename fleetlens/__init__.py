"""fleetlens: fleet documents, full-text search, graph, table and vector analytics on Spark.

The library is a set of plain functions over Spark DataFrames:

* ``fleetlens.functions`` – column expressions (tokens, normalisation, text parsing, draws).
* ``fleetlens.sources``   – readers and writers for Parquet tables and JSON-lines documents.
* ``fleetlens.operators`` – reusable operators: version resolution, text index and search,
  aggregations, graph analysis, table reports, vectors and synthetic data.
* ``fleetlens.plans``     – the named fleet jobs, each ``job(spark, data_dir) -> DataFrame``.
* ``fleetlens.streaming`` – Structured Streaming ingest jobs.
"""

__version__ = "0.1.0"


def _ship_functions_by_value() -> None:
    """Let Python tasks run without the package installed on executors.

    Functions of this package that run inside Spark tasks (Pandas UDFs, grouped and stateful
    functions) are pickled with their code instead of by module name.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:  # PySpark is not installed; nothing runs on executors then
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_functions_by_value()
