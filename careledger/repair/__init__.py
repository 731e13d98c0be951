"""Data repair jobs. Each writes corrected tables to a new directory without deleting rows or modifying its input."""
