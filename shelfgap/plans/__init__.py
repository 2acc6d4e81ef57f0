"""Predefined queries over a directory of the standard tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job write its outputs
to a new directory under ``spark.checkpoint.dir``. Each module has a ``*_sql`` counterpart with
equivalent DuckDB SQL, which the tests use as an independent reference implementation.
"""
