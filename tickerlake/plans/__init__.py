"""Whole jobs: each reads a data folder and returns a result DataFrame.

Every job takes ``(spark, data_dir, **parameters)``; ``data_dir`` holds the
landed tables as ``<name>.parquet``.  Jobs are lazy unless they must run a
stream or an iterative loop, and then say so.
"""
