"""Operators that preprocess a text corpus for language model training.

Nothing else in the library depends on this package. Each module implements one operator or one of
its components, and ``queries`` applies the operators to the tables in a data directory.
"""
