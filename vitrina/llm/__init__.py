"""Preparing text, vectors and web pages as language-model training data.

Each module holds one operator: a general function over DataFrames, and the
job that applies it to a folder of tables.  Nothing else in the library
depends on this subpackage.
"""
