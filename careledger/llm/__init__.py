"""Operators that turn a raw text corpus into training data for language models.

Each operator takes DataFrames and returns a DataFrame. ``queries`` runs them on a directory of tables with production
parameters. Nothing else in the library depends on this package.
"""
