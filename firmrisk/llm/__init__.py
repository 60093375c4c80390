"""Operators that turn a large text corpus into training data. Nothing else in the library depends on them.

Each operator selects its required columns by name and ignores all others, regardless of their names.
The `queries` module applies each operator to the tables in a data directory.
"""
