"""Operators that prepare a text corpus for training language models.

Each module holds one operator and the query that applies it to a folder of
tables. Nothing else in the library imports this subpackage.
"""
