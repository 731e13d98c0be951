"""Cluster patient records by shared patient number or phone, and merge definite duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from careledger.cohorts.demographics import (
    get_live_patients,
    get_patient_numbers,
    get_phones,
)
from careledger.functions.text import digits, has_nonzero_digit
from careledger.operators.components import connected_components, links_by_shared_key
from careledger.operators.grouping import stack_tables
from careledger.operators.lookups import Lookup
from careledger.operators.skew import NO_HOT_KEYS, lookup_join
from careledger.sources.database import Database, Source, open_database
from careledger.sources.delivery import OutputWriter, deliver
from careledger.sources.parallel import map_concurrently
from careledger.sources.schemas import EVENT_TABLES
from careledger.sources.scratch import materialize

MERGE_TABLES = ("patient", "patient_identifier", *EVENT_TABLES)
_MOVED_COUNTS = {
    "encounter": "n_encounters",
    "obs": "n_obs",
    "visit": "n_visits",
    "patient_program": "n_enrolments",
}


def patient_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster live patients that are linked directly or transitively, so each cluster can be reviewed as one case.

    Two patients are linked if they share a patient number, or both a phone and a birth date. Placeholder values are
    ignored. Returns one row per patient; ``cluster_id`` is the lowest patient id in the cluster.
    """
    db = open_database(
        spark, source, "patient", "patient_identifier", "person_attribute"
    )
    numbers = get_valid_patient_numbers(db).select(
        "patient_id", col("identifier").alias("value"), lit(False).alias("is_phone")
    )
    phones = get_valid_phones(db).select(
        "patient_id", col("phone").alias("value"), lit(True).alias("is_phone")
    )
    match_keys = (
        numbers.unionByName(phones)
        .join(get_live_patients(db), "patient_id")
        .filter(~col("is_phone") | col("birthdate").isNotNull())
        .select(
            "patient_id",
            struct("value", when(col("is_phone"), col("birthdate"))).alias("trait"),
        )
    )
    components = connected_components(
        links_by_shared_key(materialize(match_keys), "patient_id", ["trait"])
    )

    sizes = components.groupBy("root").agg((count("*") + 1).alias("cluster_size"))
    clusters = lookup_join(components, sizes, ["root"], "inner").unionByName(
        sizes.withColumn("node", col("root"))
    )
    patients = db.live("patient").join(
        clusters.withColumnRenamed("node", "patient_id"), "patient_id", "left"
    )
    return patients.select(
        "patient_id",
        coalesce("root", "patient_id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def merge_duplicate_patients(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge live records that share a birth date and patient number, directly or transitively, into the oldest record.

    Duplicates are voided, and their events, voided or not, are reassigned to the survivor. Writes all five tables in full
    plus the ``merged_patients`` mapping. Returns one row per merged duplicate, with its survivor and reassigned row counts.
    """
    db = open_database(spark, source, *MERGE_TABLES)
    with deliver(db, MERGE_TABLES, output, "merge_duplicate_patients") as writer:
        merged_patients = write_merged(writer, db).rows

    patient_ids_by_table = {
        name: db.table(name).select(col(id_col).alias("patient_id"))
        for name, id_col in EVENT_TABLES.items()
    }
    event_counts = (
        stack_tables(patient_ids_by_table, "patient_id")
        .groupBy("patient_id")
        .agg(
            *(
                count_if(col("table_name") == name).alias(count_col)
                for name, count_col in _MOVED_COUNTS.items()
            )
        )
    )
    return merged_patients.join(event_counts, "patient_id", "left").fillna(0)


def write_merged(writer: OutputWriter, db: Database) -> Lookup:
    """Write the :func:`merge_duplicate_patients` tables and return a lookup of each duplicate's ``survivor_id``."""
    with_birthdate = get_live_patients(db).filter(col("birthdate").isNotNull())
    match_keys = materialize(
        get_valid_patient_numbers(db)
        .join(with_birthdate, "patient_id")
        .select("patient_id", "identifier", "birthdate")
    )
    components = connected_components(
        links_by_shared_key(match_keys, "patient_id", ["identifier", "birthdate"])
    )
    merged_patients = writer.write(
        "merged_patients", components.toDF("patient_id", "survivor_id")
    )
    survivor_lookup = Lookup.stored(merged_patients, ["patient_id"])
    map_concurrently(
        db.spark,
        (*EVENT_TABLES, "patient"),
        lambda name: writer.write(
            name, apply_patient_merges(db, name, survivor_lookup)
        ),
    )
    return survivor_lookup


def get_valid_patient_numbers(db: Database) -> DataFrame:
    """Return ``patient_id`` and normalized patient number (``identifier``), excluding placeholders."""
    numbers = get_patient_numbers(db.table("patient_identifier"), db.codes)
    return numbers.filter(has_nonzero_digit("identifier")).select(
        "patient_id", "identifier"
    )


def get_valid_phones(db: Database) -> DataFrame:
    """Return ``patient_id`` and digits-only ``phone``, excluding placeholders."""
    return (
        get_phones(db)
        .filter(has_nonzero_digit("phone"))
        .withColumn("phone", digits("phone"))
    )


def apply_patient_merges(
    db: Database, table_name: str, survivor_lookup: Lookup
) -> DataFrame:
    """Void merged duplicates in the ``patient`` table, or reassign their rows to the survivors in any other table."""
    df = db.table(table_name)
    survivor_id = col("survivor_id")
    if table_name == "patient":
        voided = when(survivor_id.isNotNull(), 1).otherwise(col("voided"))
        return (
            survivor_lookup.join_to_few(df, "left", hot=NO_HOT_KEYS)
            .withColumn("voided", voided)
            .select(*df.columns)
        )
    patient_id_col = EVENT_TABLES.get(table_name, "patient_id")
    joined = survivor_lookup.keyed_as(patient_id_col).join_to_few(df, "left")
    return joined.withColumn(
        patient_id_col, coalesce(survivor_id, patient_id_col)
    ).select(*df.columns)
