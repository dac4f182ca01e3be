"""Operators that prepare text corpora for training language models.

Every module holds one operator: a function from DataFrames to DataFrames that names its
columns as arguments and leaves the rest of the library alone.  ``queries`` applies them to
the tables ``documents``, ``embeddings``, ``pages``, ``benchmark`` and ``conversations``.
"""
