"""Predefined full-table queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write output use a new directory under ``spark.checkpoint.dir``, so they can be rerun
without affecting a real workspace. Each module has a companion ``_sql`` module with the
equivalent DuckDB SQL; the tests compare their results.
"""
