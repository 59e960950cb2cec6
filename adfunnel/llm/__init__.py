"""Operators that prepare text for training language models.

Each module holds one operator over a DataFrame of texts; ``jobs`` applies them to the tables of a folder.  Nothing
outside this subpackage imports it.
"""
