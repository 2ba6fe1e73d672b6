"""Runnable jobs. Most take ``(spark, data_dir)``, where ``data_dir`` holds the input tables.

Each job module has a matching ``*_sql`` module of equivalent single-node DuckDB queries, which the
tests use as reference implementations.
"""
