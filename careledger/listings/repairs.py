"""Dry runs of the repair jobs that preview changes without rewriting any source table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from careledger.operators.grouping import count_by, stack_tables
from careledger.operators.skew import NO_HOT_KEYS
from careledger.repair.encounters import (
    duplicate_forms,
    find_superseded_duplicates,
    void_list,
    void_by_encounter_ids,
)
from careledger.repair.locations import relocate
from careledger.scope import HANDOVER_FACILITY
from careledger.sources.database import Source, open_database
from careledger.sources.delivery import deliver
from careledger.sources.schemas import EVENT_TABLES, ROW_KEYS, START_COLUMNS
from careledger.sources.scratch import materialize


def duplicate_form_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Return the (patient, encounter type, timestamp) groups with duplicate non-voided pickups or home visits."""
    db = open_database(spark, source)
    return duplicate_forms(db.table("encounter"), db.codes.deduplicated_types)


def count_duplicate_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Count the :func:`duplicate_form_groups`. The count is 0 for clean data."""
    return count_by(duplicate_form_groups(spark, source), [], "n_groups")


def superseded_encounters(spark: SparkSession, source: Source) -> DataFrame:
    """Return the pickups and home visits that deduplication would void, each with its surviving encounter."""
    db = open_database(spark, source)
    return find_superseded_duplicates(
        db.table("encounter"), db.codes.deduplicated_types
    )


def write_void_list(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the :func:`superseded_encounters` for review, overwriting the previous list, and read them back."""
    db = open_database(spark, source, "encounter")
    with deliver(db, ["encounter"], output, "write_void_list") as delivery:
        return delivery.write("voided_encounters", superseded_encounters(spark, db))


def deduplicated_encounters(spark: SparkSession, source: Source) -> DataFrame:
    """Return the full encounter table with superseded duplicates marked as voided."""
    db = open_database(spark, source)
    return void_by_encounter_ids(
        db.table("encounter"),
        void_list(materialize(superseded_encounters(spark, db))),
        NO_HOT_KEYS,
    )


def relocated_events(
    spark: SparkSession, source: Source, location: int = HANDOVER_FACILITY
) -> DataFrame:
    """Return a single-facility database's observations, encounters, visits and enrolments, reassigned to ``location``.

    ``recorded_location`` holds the original value that the repair overwrites. ``row_id`` is null for observations.
    """
    db = open_database(spark, source, *EVENT_TABLES)
    annotated = {
        name: db.table(name).withColumn("recorded_location", col("location_id"))
        for name in EVENT_TABLES
    }
    relocated_db = relocate(db.replace(**annotated), lit(location))

    def standardize_events(name: str) -> DataFrame:
        row_id = col(ROW_KEYS[name]) if name in ROW_KEYS else lit(None).cast("long")
        columns = {
            "row_id": row_id,
            "patient_id": col(EVENT_TABLES[name]),
            "happened_at": col(START_COLUMNS[name]),
        }
        return relocated_db.table(name).withColumns(columns)

    output_cols = (
        "row_id",
        "patient_id",
        "happened_at",
        "voided",
        "recorded_location",
        "location_id",
    )
    return stack_tables(
        {name: standardize_events(name) for name in EVENT_TABLES}, *output_cols
    )


def relocated_table(
    spark: SparkSession,
    source: Source,
    table: str = "visit",
    location: int = HANDOVER_FACILITY,
) -> DataFrame:
    """Return one event table from a single-facility database, with every row reassigned to ``location``."""
    return relocate(open_database(spark, source, *EVENT_TABLES), lit(location)).table(
        table
    )
