"""Expose every job as a function of ``(spark, data_dir)`` that returns its result.

``data_dir`` holds the input tables as ``<name>.parquet``; see ``dataset``. Jobs that write output
use a new scratch folder and return the data read back from it. Each module has a companion
``*_sql`` module that computes the same results in plain DuckDB SQL, and the tests compare the two.
"""
