"""Named fleet jobs.  Every job is ``job(spark, data_dir) -> DataFrame`` over the Parquet tables in ``data_dir``."""
