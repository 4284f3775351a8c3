"""Batch entry points: read-only queries, and jobs that also commit to the store.

Each is called as `plan(spark, data_dir, run)` and returns a DataFrame. Where a plan can be expressed
in SQL, the adjacent `_sql` module provides a DuckDB reference query, and the tests compare the results.
"""
