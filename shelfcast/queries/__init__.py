"""Predefined queries: functions that take ``(spark, data_dir)`` and run with the default thresholds.

``data_dir`` contains the input tables as ``<name>.parquet``. Queries that run a job write its output to a
new directory under ``spark.checkpoint.dir``. Queries that can be expressed in SQL have a simple DuckDB
reference implementation in an adjacent ``..._SQL`` constant, and the tests compare the two.
"""
