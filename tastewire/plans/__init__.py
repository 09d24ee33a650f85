"""Predefined queries that take ``(spark, data_dir)`` and run on a directory of the standard Parquet tables.

Each query applies the library's operators or jobs to those tables and returns a DataFrame. Jobs write to the shared
scratch directory. Each module has a companion ``*_sql.py`` with equivalent DuckDB SQL for the tests.
"""
