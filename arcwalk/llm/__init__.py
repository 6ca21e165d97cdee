"""Text preprocessing for LLM training: search, filtering, deduplication, formatting, mixing and packing.

A corpus is a DataFrame with the columns ``doc_id`` and ``text``. Ids may be null or duplicated, null text is treated
as an empty string, and additional columns may have any name. Nothing else in the library depends on this package.
"""
