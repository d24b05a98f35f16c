"""Operators that prepare large text corpora for language-model training.

Each module holds one operator with a general interface (DataFrames and column
names in, a DataFrame out); ``queries`` applies them to a folder of tables.
Nothing else in the library imports this subpackage.
"""
