"""Incrementally maintained central tables. Each batch writes only the rows that it changes."""
