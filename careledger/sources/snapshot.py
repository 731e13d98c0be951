"""Full database snapshots, partitioned so that each facility's events can be read independently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from careledger.operators.grouping import count_by, stack_tables
from careledger.sources.database import Database, Source, open_database
from careledger.sources.delivery import deliver
from careledger.sources.files import SharedPath
from careledger.sources.manifest import Manifest, UnfinishedOutputError
from careledger.sources.parallel import map_concurrently
from careledger.sources.schemas import EVENT_TABLES, SCHEMAS

# Reports filter on a few concepts and encounter types. Sorting by these lets Parquet skip the other row groups.
_SORT_COLUMNS = {
    "obs": ("concept_id", "encounter_id"),
    "encounter": ("encounter_type", "encounter_id"),
}


def write_snapshot(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Copy all twelve tables to a new folder, partitioning the event tables by facility.

    All rows and values are preserved. The snapshot can't be opened until every table is written, and a restart writes
    only the missing ones. Returns row counts read back from the snapshot, per table and, for event tables, facility.
    """
    db = open_database(spark, source, *SCHEMAS)
    with deliver(db, SCHEMAS, output, "write_snapshot") as delivery:

        def copy_table(name: str) -> DataFrame:
            if name in EVENT_TABLES:
                partitioned_df = delivery.write(
                    name, db.table(name), "location_id", _SORT_COLUMNS.get(name, ())
                )
                return count_by(partitioned_df, ["location_id"], "n_rows")
            count_df = count_by(delivery.write(name, db.table(name)), [], "n_rows")
            return count_df.withColumn("location_id", lit(None).cast("int"))

        row_counts = map_concurrently(spark, SCHEMAS, copy_table)
    return stack_tables(row_counts, "location_id", "n_rows")


def open_snapshot(
    spark: SparkSession, folder: str, facility: int | None = None
) -> Database:
    """Open a completed snapshot. If ``facility`` is given, prune the event tables to that facility's partition."""
    if Manifest.read(SharedPath(spark, folder)) is None:
        raise UnfinishedOutputError(f"{folder} holds no finished snapshot")
    db = Database(spark, folder)
    if facility is None:
        return db
    return db.replace(
        **{
            name: db.table(name).filter(col("location_id") == facility)
            for name in EVENT_TABLES
        }
    )
