"""Data I/O: schemas, Parquet-backed databases, JDBC imports, snapshots and job output."""
