"""LLM training corpus preparation: extraction, filtering, deduplication, token counting and mixing.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. ``queries`` runs
each operator on the tables in a data directory. Nothing else in wayfold depends on this package.
"""
