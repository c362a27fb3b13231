"""Whole jobs and ready-made reports over a folder of input tables.

Every public function here takes ``(spark, data_dir)`` (plus optional
parameters) and returns a DataFrame; the heavy lifting lives in
``laptrace.operators``.  Modules ending in ``_sql`` hold DuckDB statements
that state the same results independently, for cross-checking in tests.
"""
