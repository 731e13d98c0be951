"""Repair the facility (``location_id``) of event rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from careledger.operators.grouping import count_by, first_per_key, stack_tables
from careledger.operators.skew import HotKeys, find_hot_keys, lookup_join
from careledger.sources.database import Database, Source, open_database
from careledger.sources.delivery import deliver
from careledger.sources.parallel import map_concurrently
from careledger.sources.schemas import EVENT_TABLES


def relocate(db: Database, location: Column) -> Database:
    """Overwrite ``location_id`` with ``location`` on every event row, including voided rows.

    Intended for a single facility's database, where all events took place at that facility. For pooled records use
    :func:`pooled_location_repair`.
    """
    return db.replace(
        **{
            name: db.table(name).withColumn("location_id", location)
            for name in EVENT_TABLES
        }
    )


def pooled_location_repair(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Impute null facilities in pooled records, leaving existing values unchanged.

    Nulls are filled with the patient's home facility, the most frequent one among their live encounters. For an
    observation, its encounter's facility takes precedence. Writes the four event tables in full, and the ``homes``
    lookup. Returns the resulting row count and the number of filled rows per table and facility.
    """
    db = open_database(spark, source, *EVENT_TABLES)
    location_is_null = col("location_id").isNull()
    with deliver(db, EVENT_TABLES, output, "pooled_location_repair") as writer:
        home_facilities = writer.write(
            "homes", infer_home_facilities(db.live("encounter"))
        )

        def repair_table(name: str, encounters: DataFrame | None = None) -> DataFrame:
            missing = db.table(name).filter(location_is_null)
            patient_key = EVENT_TABLES[name]
            hot_patient_keys = find_hot_keys(missing, [patient_key])
            if encounters is not None:
                missing = _fill_null_locations(
                    missing,
                    "encounter_id",
                    encounters.select("encounter_id", "location_id"),
                )
            filled = _fill_null_locations(
                missing, patient_key, home_facilities, hot_patient_keys
            )
            # Only the few rows with a null facility go through a join.
            return writer.write(
                name, db.table(name).filter(~location_is_null).unionByName(filled)
            )

        repaired = map_concurrently(
            spark, (name for name in EVENT_TABLES if name != "obs"), repair_table
        )
        repaired["obs"] = repair_table("obs", repaired["encounter"])

    keys = ["table_name", "location_id"]
    counts_after = count_by(stack_tables(repaired, "location_id"), keys, "n_rows")
    counts_before = count_by(
        stack_tables({name: db.table(name) for name in EVENT_TABLES}, "location_id"),
        keys,
        "n_before",
    )
    n_filled = when(location_is_null, 0).otherwise(
        col("n_rows") - coalesce("n_before", lit(0))
    )
    return counts_after.join(counts_before, keys, "left").select(
        *keys, "n_rows", n_filled.alias("n_filled")
    )


def infer_home_facilities(encounters: DataFrame) -> DataFrame:
    """Return the most frequent encounter ``location_id`` per ``patient_id``, breaking ties by lowest ID."""
    counts = count_by(
        encounters.filter(col("location_id").isNotNull()),
        ["patient_id", "location_id"],
        "n",
    )
    return first_per_key(counts, ["patient_id"], [-col("n"), "location_id"]).drop("n")


def _fill_null_locations(
    df: DataFrame, join_key: str, locations: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Fill null locations from a two-column (join key, location) lookup table."""
    joined = lookup_join(
        df, locations.toDF(join_key, "_location"), [join_key], "left", hot=hot
    )
    return joined.withColumn("location_id", coalesce("location_id", "_location")).drop(
        "_location"
    )
