"""Batch jobs. Each takes a SparkSession and a data directory, and returns its result as a DataFrame.

Jobs that publish tables also take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each ``*_sql`` module reimplements the corresponding job in DuckDB SQL,
as an independent reference that the tests compare against.
"""
