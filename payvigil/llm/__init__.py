"""Text corpus preparation for LLM training: scanning, filtering, deduplication and data layout.

Operators take a DataFrame with a ``text`` column; those that compare documents also need
``doc_id``. ``jobs`` applies each operator to the tables in a data directory. Nothing else in
payvigil depends on this package.
"""
