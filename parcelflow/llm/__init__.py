"""Operators that prepare text and vector collections for training language models.

Nothing else in the library imports this subpackage.  Every operator takes
DataFrames and column names, selects only the columns it needs (extra
columns never clash), and documents what it does with nulls, empty texts,
repeated rows and ties.
"""
