"""Predefined queries: functions of ``(spark, data_dir)`` over a directory of Parquet tables.

Input tables are never modified. A query that writes data does so under its ``output_dir``, or in scratch space by
default, and returns the data read back from there. Each module has a matching ``*_sql.py`` with equivalent DuckDB
SQL, which the tests use as a reference.
"""
