"""Predefined jobs, each applying one library operation to the tables in a data directory.

A job is called as ``job(spark, data_dir)`` and returns a DataFrame. Jobs that write also take an
``output`` location, which defaults to a new directory under ``spark.checkpoint.dir``.

``sql/`` contains an equivalent DuckDB query for each job whose result can be expressed in SQL.
"""
