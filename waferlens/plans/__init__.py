"""Predefined queries over a directory that contains the standard tables as ``<table>.parquet``.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. The input directory is read-only: queries that persist
data write to a new directory under ``spark.checkpoint.dir``. A ``*_SQL`` constant next to a query is its DuckDB SQL
equivalent, and the tests check that both return the same result.
"""
