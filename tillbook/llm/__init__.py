"""Prepare text corpora for language model training: filtering, deduplication, tokenisation and search.

Operators take and return DataFrames; ``jobs`` applies each operator to a directory of tables.
Documents have an integer ``doc_id`` and a ``text`` column. Extra columns may have any name and
pass through any operator that returns its input rows. A column is overwritten only if its name
collides with one of the operator's output columns.
"""
