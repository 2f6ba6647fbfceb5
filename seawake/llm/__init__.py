"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface (any table, any column
names) and the named job that applies it to a folder of corpus tables. Nothing
else in the library imports this package.
"""
