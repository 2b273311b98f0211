"""Operators that prepare text and embeddings for training language models.

Each module holds one operator that takes and returns DataFrames. They share
these rules: a null text counts as empty unless the operator says otherwise,
rows are never dropped or merged because ids repeat, other columns pass
through untouched, and an existing column with the name of a result column is
replaced by the result.
"""
