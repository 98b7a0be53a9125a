"""Operators that prepare a text corpus for training language models.

They take DataFrames with `doc_id` and `text` columns, always process the full text, and treat null text as empty.
`queries.py` runs each operator on a directory of source tables. Nothing else in the library imports this package.
"""
