"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames. ``jobs`` applies them
to the tables of a folder. Nothing else in the library depends on this package.
"""
