"""Operators that prepare text, web pages and embeddings as training data.

Every operator takes DataFrames and returns DataFrames; ``jobs`` applies them
to whole folders of tables.
"""
