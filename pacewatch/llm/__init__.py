"""Operators that turn raw text into training data for language models.

Each operator takes DataFrames and reads only the columns it specifies, so extra input columns
cannot cause name collisions. Nothing else in the library depends on this package.
"""
