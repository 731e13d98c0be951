"""Helpers for multiple facility databases stored as a single set of tables.

Each table holds the rows of all databases, plus an integer ``database_id``: the location ID of the source facility.
Each delivery is typically one partition, such as ``database_id=410``. IDs only need to be unique within a database.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from careledger.operators.grouping import union_all
from careledger.sources.database import Database
from careledger.sources.schemas import SchemaError

DATABASE_ID = "database_id"


def database_ids(db: Database, tables: Collection[str]) -> list[int]:
    """Return the sorted, distinct database IDs across the tables. Each table must have an integer ``database_id``."""
    if invalid_tables := sorted(
        name for name in tables if (DATABASE_ID, "int") not in db.table(name).dtypes
    ):
        raise SchemaError(
            f"an integer column {DATABASE_ID} is missing in {', '.join(invalid_tables)}"
        )
    distinct_ids = (
        union_all(db.table(name).select(DATABASE_ID) for name in tables)
        .dropna()
        .distinct()
    )
    return sorted(database_id for (database_id,) in distinct_ids.collect())


def replicate_per_database(df: DataFrame, databases: Sequence[int]) -> DataFrame:
    """Replicate a shared table once per database. A table that already has a ``database_id`` is returned unchanged."""
    if DATABASE_ID in df.columns:
        return df
    return df.withColumn(DATABASE_ID, explode(lit(list(databases)).cast("array<int>")))
