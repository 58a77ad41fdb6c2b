"""Predefined queries over a directory of input tables, each a function of ``(spark, data_dir)``.

Queries that write tables use a new warehouse under ``spark.checkpoint.dir``; the input directory
is never modified. Each ``*_sql`` module defines the equivalent queries in DuckDB SQL.
"""
