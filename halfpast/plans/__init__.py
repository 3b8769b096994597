"""Predefined queries over a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Each module has a matching
``*_sql`` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
