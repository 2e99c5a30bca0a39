"""Prebuilt jobs and reports over a directory of Parquet tables.

A *plan* is a function ``(spark, data_dir) -> DataFrame``. Plans that write read their output back
and return it, and never modify ``data_dir``. They write to a new directory under
``spark.checkpoint.dir`` or under ``spark.postsieve.workspaces``. In the latter, stateful plans
(streams, cursors, overwritten tables) resume from the previous run, and the others get a new
directory for each run.
Each module has a companion ``_sql`` module with equivalent DuckDB queries for the tests.
"""
