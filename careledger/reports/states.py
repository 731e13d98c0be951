"""Reports on patient state history within a programme."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from careledger.cohorts.programs import (
    STATE_TABLES,
    get_concept_labels,
    get_enrolment_states,
    get_state_lookup,
)
from careledger.functions.dates import DateLike, day
from careledger.functions.logic import holds
from careledger.functions.text import label_rank
from careledger.operators.grouping import first_per_key, last_per_key
from careledger.scope import REGISTER_END
from careledger.sources.database import Source, open_database
from careledger.vocabulary import Vocabulary


def state_history(
    spark: SparkSession, source: Source, program: int | None = None
) -> DataFrame:
    """Return all states recorded in a programme (pre-treatment care by default), with their enrolment and concept.

    Intended for auditing patient records, so it includes voided rows and applies no date or facility filter.
    """
    db = open_database(spark, source, *STATE_TABLES)
    states = get_enrolment_states(
        db, db.codes.care_program if program is None else program, include_voided=True
    )
    return states.join(
        get_state_lookup(db, "concept_id", "program_workflow_id"), "state"
    ).select(
        "patient_program_id",
        "patient_id",
        "program_id",
        "patient_state_id",
        "state",
        "concept_id",
        "date_enrolled",
        "date_completed",
        "start_date",
        "location_id",
        "end_date",
        "program_workflow_id",
    )


def labelled_states(
    spark: SparkSession, source: Source, program: int | None = None
) -> DataFrame:
    """Return the state history with the standard ``name`` of each state's concept, or null if it has none."""
    db = open_database(spark, source, *STATE_TABLES)
    codes = db.codes
    program = codes.care_program if program is None else program
    labels = get_concept_labels(
        db,
        program,
        (*care_order(codes), codes.transferred_out_label, codes.transferred_in_label),
    )
    return state_history(spark, db, program).join(labels, "concept_id", "left")


def state_summary(
    spark: SparkSession, source: Source, program: int | None = None
) -> DataFrame:
    """Return one state per patient and label, sorted by patient and :func:`care_order`.

    Deduplication keeps the lowest ``patient_state_id``. A patient's unlabelled states collapse into a single row.
    """
    db = open_database(spark, source, *STATE_TABLES)
    states = labelled_states(spark, db, program).select(
        "patient_state_id",
        "patient_program_id",
        "patient_id",
        "state",
        "concept_id",
        "date_enrolled",
        "date_completed",
        "start_date",
        "end_date",
        when(col("name").isNotNull(), col("concept_id")).alias("label_concept_id"),
        "name",
    )
    deduplicated = first_per_key(
        states, ["patient_id", "label_concept_id", "name"], ["patient_state_id"]
    )
    ranked = deduplicated.drop("patient_state_id").withColumn(
        "label_rank", label_rank("name", care_order(db.codes))
    )
    return ranked.orderBy("patient_id", "label_rank", "name", "label_concept_id")


def final_state(
    spark: SparkSession, source: Source, end: DateLike = REGISTER_END
) -> DataFrame:
    """Return the latest state per patient and programme as of ``end``, across all enrolments."""
    db = open_database(spark, source, *STATE_TABLES)
    columns = (
        "patient_id",
        "program_id",
        "patient_state_id",
        "state",
        "start_date",
        "location_id",
    )
    started_states = (
        get_enrolment_states(db)
        .filter(col("start_date") <= day(end))
        .select(*columns, "end_date")
    )
    latest = last_per_key(
        started_states, ["patient_id", "program_id"], ["start_date", "patient_state_id"]
    )
    return latest.join(get_state_lookup(db, "concept_id"), "state", "left").select(
        *columns,
        "concept_id",
        (~holds(col("end_date") <= day(end))).alias("is_open"),
        holds(col("concept_id").isin(*db.codes.exit_concepts)).alias("is_exit"),
    )


def care_order(codes: Vocabulary) -> tuple[str, ...]:
    """Return the state labels in care pathway order. Transfer labels are not included and sort first."""
    return (
        codes.active_label,
        codes.started_label,
        codes.abandoned_label,
        codes.died_label,
    )
