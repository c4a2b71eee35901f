"""Predefined queries, each running one job or analysis on a dataset with the default settings.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables use a new
directory under ``spark.checkpoint.dir``. Where a query can be expressed in plain SQL, a ``*_SQL``
constant next to it holds the DuckDB equivalent; the tests compare the two results.
"""
