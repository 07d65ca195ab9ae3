"""Batch jobs for the housing tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also accept
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. The ``*_sql``
modules contain the equivalent DuckDB queries that the tests use to verify job results.
"""
