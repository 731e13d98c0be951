"""Streaming jobs that incrementally update an output table as files arrive in a source table's folder.

Each call processes the files added since the last call with the same ``output`` and returns the stored result.
An interrupted call is safe to retry: no rows are lost or double-counted. ``files_per_batch`` limits the number of
files per micro-batch.
"""
