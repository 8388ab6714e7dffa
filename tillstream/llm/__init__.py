"""Operators that prepare a text corpus for training language models.

Each operator takes DataFrames and returns DataFrames; ``queries`` applies them
to the tables of a data folder.  Nothing else in the library imports this package.
"""
