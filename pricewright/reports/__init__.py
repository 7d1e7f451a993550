"""Read-only reports.

Each report takes a SparkSession and a ``source`` (a directory of input tables or an open book such as
``store.book()``) and returns a DataFrame. The matching ``*_sql`` modules define equivalent DuckDB
queries, which the tests use as reference results.
"""
