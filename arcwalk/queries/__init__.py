"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``arcwalk.sources.tables`` lists the input tables. Queries that can be expressed in SQL have a ``<QUERY>_SQL``
constant with a straightforward DuckDB reference implementation, and the tests compare the two results.
"""
