"""Operators that prepare a text corpus for training a language model.

Each operator takes DataFrames and returns one. ``queries`` applies them to the input tables.
Nothing else in the library depends on this package.
"""
