"""Classify encounters by visit type, aggregate them into visits, and link them to recorded visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    min_by,
    struct,
    to_date,
    when,
)

from careledger.functions.logic import is_encounter_type
from careledger.operators.grouping import count_by
from careledger.operators.range_join import join_innermost_span
from careledger.sources.database import Database, Source, open_database
from careledger.sources.delivery import deliver
from careledger.sources.files import SharedPath
from careledger.sources.visit_lookup import load_visit_lookup

_VISIT_KEYS = ("patient_id", "location_id", "visit_day", "visit_type")


def classify_visits(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    lookup_file: str | None = None,
) -> DataFrame:
    """Assign a visit type to each non-voided encounter, using ``lookup_file`` if given or else the database's lookup.

    Writes and returns ``classified_encounters``. Also writes ``unmapped_types``, which counts the encounters left
    without a visit type, by encounter type.
    """
    db, input_tables, lookup_version = _open(spark, source, lookup_file)
    encounters = with_visit_type(
        db, db.live("encounter"), load_visit_lookup(db, lookup_file)
    )
    with deliver(db, input_tables, output, "classify_visits", lookup_version) as writer:
        columns = ("encounter_id", "patient_id", "encounter_type", "visit_type")
        classified = writer.write("classified_encounters", encounters.select(*columns))
        unmapped = classified.filter(col("visit_type").isNull())
        writer.write(
            "unmapped_types", count_by(unmapped, ["encounter_type"], "n_encounters")
        )
    return classified


def build_visits(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    lookup_file: str | None = None,
) -> DataFrame:
    """Aggregate dated encounters into one visit per patient, facility, day and visit type.

    Writes ``visits`` and ``visit_encounters``, linked by ``visit_id``. The id concatenates the visit's key columns,
    so it is unique without coordination and stable across reruns, even after more forms have been entered. Returns
    the visits without ``visit_id``.
    """
    db, input_tables, lookup_version = _open(spark, source, lookup_file)
    dated = db.live("encounter").filter(col("encounter_datetime").isNotNull())
    classified = with_visit_type(db, dated, load_visit_lookup(db, lookup_file)).filter(
        col("visit_type").isNotNull()
    )
    visit_id = concat_ws(
        "/", *(coalesce(col(key).cast("string"), lit("none")) for key in _VISIT_KEYS)
    )
    visit_encounters = classified.withColumn(
        "visit_day", to_date("encounter_datetime")
    ).select(
        "encounter_id", visit_id.alias("visit_id"), *_VISIT_KEYS, "encounter_datetime"
    )
    with deliver(db, input_tables, output, "build_visits", lookup_version) as writer:
        grouped = writer.write("visit_encounters", visit_encounters).groupBy(
            *_VISIT_KEYS
        )
        visits = grouped.agg(
            F.min("encounter_datetime").alias("started_at"),
            F.max("encounter_datetime").alias("stopped_at"),
            count("*").alias("n_encounters"),
        )
        return writer.write(
            "visits", visits.select(visit_id.alias("visit_id"), "*")
        ).drop("visit_id")


def link_encounters_to_visits(spark: SparkSession, source: Source) -> DataFrame:
    """Link each non-voided encounter to the recorded visit during which it took place, if any.

    A visit matches if it has the same patient and facility and its interval contains the encounter's timestamp. A
    visit with no stop time is open-ended. If several visits match, the one that started last is used.
    """
    db = open_database(spark, source, "encounter", "visit")
    keys = ["patient_id", "location_id"]
    points = (
        db.live("encounter")
        .select(*keys, "encounter_id", "encounter_datetime")
        .toDF(*keys, "id", "at")
    )
    spans = (
        db.live("visit")
        .select(*keys, "visit_id", "date_started", "date_stopped")
        .toDF(*keys, "id", "start", "end")
    )
    links = join_innermost_span(points, spans, keys)
    return links.select(
        col("id").alias("encounter_id"), "patient_id", col("span_id").alias("visit_id")
    )


def with_visit_type(
    db: Database, encounters: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Add a ``visit_type`` column to the encounters, null where the lookup has no match.

    Follow-ups map to two visit types: one for a patient's first follow-up (by timestamp, then id) and one for the
    rest. Any other encounter type with several lookup entries uses the lowest visit type. First follow-ups are
    joined back on ``encounter_id`` to avoid skew on ``patient_id``.
    """
    codes = db.codes
    is_followup = is_encounter_type(*codes.followup_types)
    visit_type = col("visit_type")
    type_mapping = lookup.groupBy("encounter_type").agg(
        F.min(when(visit_type == codes.first_followup_visit, visit_type)).alias(
            "_first_type"
        ),
        F.min(
            when(~is_followup | (visit_type == codes.later_followup_visit), visit_type)
        ).alias("_usual_type"),
    )
    sort_key = struct(
        col("encounter_datetime").isNull(), "encounter_datetime", "encounter_id"
    )
    first_followups = (
        encounters.filter(is_followup)
        .groupBy("patient_id")
        .agg(min_by("encounter_id", sort_key).alias("encounter_id"))
        .select("encounter_id", lit(True).alias("_is_first"))
    )
    return (
        encounters.join(type_mapping, "encounter_type", "left")
        .join(first_followups, "encounter_id", "left")
        .withColumn(
            "visit_type",
            when(col("_is_first"), col("_first_type")).otherwise(col("_usual_type")),
        )
        .drop("_is_first", "_first_type", "_usual_type")
    )


def _open(
    spark: SparkSession, source: Source, lookup_file: str | None
) -> tuple[Database, tuple[str, ...], str]:
    """Return the database, the input table names and the lookup file's version (empty if there is no file)."""
    tables = ("encounter",) if lookup_file else ("encounter", "global_property")
    return (
        open_database(spark, source, *tables),
        tables,
        SharedPath(spark, lookup_file).version() if lookup_file else "",
    )
