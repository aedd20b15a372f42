"""Predefined plans: functions that take ``(spark, data_dir)`` and run a job or report on a data directory.

Plans that write files use a new directory under ``spark.checkpoint.dir``. If a plan can be expressed in SQL,
the adjacent ``NAME_SQL`` constant holds the equivalent DuckDB query, and the tests compare the two results.
"""
