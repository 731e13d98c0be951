"""Extracts of patients' programme enrolments and states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from careledger.cohorts.appointments import first_followup
from careledger.cohorts.care import care_enrolled, care_registration, care_state_labels
from careledger.cohorts.circumstances import contact_consent
from careledger.cohorts.forms import PATIENT_FACILITY_KEY
from careledger.cohorts.programs import exited_treatment, program_members
from careledger.cohorts.treatment import new_treatment_cohort
from careledger.functions.dates import DateLike, shift_years
from careledger.functions.text import label_rank
from careledger.operators.grouping import first_per_key
from careledger.reports.register import Labelling
from careledger.reports.states import care_order, labelled_states, state_history
from careledger.scope import (
    CALL_LIST_END,
    CALL_LIST_START,
    REGISTER_END,
    REGISTER_START,
)
from careledger.sources.database import Source, open_database


def treatment_states(spark: SparkSession, source: Source) -> DataFrame:
    """Return the treatment programme's full state history, with each state's enrolment and concept."""
    db = open_database(spark, source)
    return state_history(spark, db, db.codes.treatment_program)


def care_exits(spark: SparkSession, source: Source) -> DataFrame:
    """Return the pre-treatment exit states: treatment started, abandoned, transferred out or died."""
    db = open_database(spark, source)
    codes = db.codes
    exit_labels = (
        codes.started_label,
        codes.abandoned_label,
        codes.transferred_out_label,
        codes.died_label,
    )
    exits = labelled_states(spark, db).filter(col("name").isin(*exit_labels))
    return exits.select("patient_state_id", "patient_id", "start_date", "name")


def ranked_care_states(spark: SparkSession, source: Source) -> DataFrame:
    """Return pre-treatment states with their label's rank in the care sequence (0 for transfers or no label)."""
    db = open_database(spark, source)
    rank = label_rank("name", care_order(db.codes))
    return labelled_states(spark, db).select(
        "patient_state_id", "patient_id", "name", rank.alias("label_rank")
    )


def care_paths(spark: SparkSession, source: Source) -> DataFrame:
    """Return each patient's distinct pre-treatment labels, sorted by patient and rank in the care sequence."""
    labels = ranked_care_states(spark, source).drop("patient_state_id").distinct()
    return labels.orderBy("patient_id", "label_rank", "name")


def leading_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Return the single state label that the register would show for each patient."""
    return Labelling(open_database(spark, source)).labels()


def labelled_registrations(
    spark: SparkSession,
    source: Source,
    start: DateLike = REGISTER_START,
    end: DateLike = REGISTER_END,
) -> DataFrame:
    """Return one row per care registration and register-eligible label. Registrations without one are excluded."""
    db = open_database(spark, source)
    labelled = care_registration(spark, db, start, end).join(
        care_state_labels(spark, db), "patient_id", "left"
    )
    return labelled.filter(col("name") != db.codes.abandoned_label)


def confirmed_registrations(
    spark: SparkSession,
    source: Source,
    start: DateLike = REGISTER_START,
    end: DateLike = REGISTER_END,
) -> DataFrame:
    """Return care registrations confirmed by an intake form or an enrolment at the same facility."""
    db = open_database(spark, source)
    enrolled = care_enrolled(spark, db, end)
    return care_registration(spark, db, start, end).join(
        enrolled, PATIENT_FACILITY_KEY, "left_semi"
    )


def still_on_treatment(
    spark: SparkSession, source: Source, end: DateLike = CALL_LIST_END
) -> DataFrame:
    """Return patients enrolled in treatment at each facility by ``end`` who have no open exit state there."""
    db = open_database(spark, source)
    members = program_members(spark, db, end).filter(
        col("program_id") == db.codes.treatment_program
    )
    return members.drop("program_id").join(
        exited_treatment(spark, db, end), PATIENT_FACILITY_KEY, "left_anti"
    )


def new_start_followups(
    spark: SparkSession,
    source: Source,
    start: DateLike = CALL_LIST_START,
    end: DateLike = CALL_LIST_END,
) -> DataFrame:
    """Return the period's new treatment cohort with first in-period follow-up and contact consent, where available."""
    db = open_database(spark, source)
    return (
        new_treatment_cohort(spark, db, start, end)
        .join(contact_consent(spark, db, end), PATIENT_FACILITY_KEY, "left")
        .join(first_followup(spark, db, start, end), "patient_id", "left")
    )


def original_enrolments(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate non-voided enrolments by patient and programme, keeping the first entered (lowest id)."""
    enrolments = open_database(spark, source).live("patient_program")
    return first_per_key(
        enrolments, ["patient_id", "program_id"], ["patient_program_id"]
    )


def annual_reviews(spark: SparkSession, source: Source) -> DataFrame:
    """Return the due date of the first annual review for each non-voided enrolment."""
    enrolments = open_database(spark, source).live("patient_program")
    review_at = shift_years(col("date_enrolled"), 1)
    return enrolments.select(
        "patient_program_id",
        "patient_id",
        "date_enrolled",
        review_at.alias("review_at"),
    )
