"""Operators that prepare text, pages and vectors for training language models.

Every operator takes a DataFrame and column names and returns a DataFrame; ``queries`` applies
them to whole tables. ``words`` holds the vectorised word hashing that the text operators share.
"""
