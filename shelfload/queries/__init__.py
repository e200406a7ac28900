"""Predefined jobs that run on a lending library's data directory.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also accept a
``target`` directory, which defaults to a new directory under ``spark.checkpoint.dir``.

Each module's companion ``<module>_sql.py`` holds DuckDB reference queries for its exact results, which
the tests compare against.
"""
