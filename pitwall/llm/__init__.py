"""Operators that prepare text, pages and vectors for training language models.

Every operator takes DataFrames and returns a DataFrame with its real output (texts, spans,
ids, pairs). `queries` applies each one to the tables of a folder and reduces long outputs
to digests.
"""
