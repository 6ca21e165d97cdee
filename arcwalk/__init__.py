"""Directed-graph analytics on PySpark DataFrames.

A graph is an edge list: a DataFrame with the columns ``src`` and ``dst``, one row per edge. There is no
vertex table; vertices are derived from edge endpoints.
"""

__version__ = "0.1.0"
