"""Operators that prepare a text corpus for training a language model.

Each takes a DataFrame with an integer `doc_id` and a string `text`, and ignores its other columns. The rest of
the library does not depend on this package.
"""
