"""Operators that prepare text, pages and embeddings for model training.

Every operator takes DataFrames with caller-named columns, processes all rows
and whole texts, and reads a null text as empty. `queries` applies them to the
tables of a folder.
"""
