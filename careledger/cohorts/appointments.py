"""Latest visits, the appointments scheduled at them, and missed pickups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, when

from careledger.cohorts.forms import (
    PATIENT_FACILITY_KEY,
    Measure,
    form_time_measure,
    latest_appointment_measure,
    filter_live_patients,
    summarize_forms,
)
from careledger.cohorts.programs import summarize_programs
from careledger.functions.dates import DateLike, day, is_within_days_before
from careledger.functions.logic import matches_concept, is_encounter_type
from careledger.scope import CALL_LIST_END, CALL_LIST_START, Scope
from careledger.sources.database import Database, Source, open_database
from careledger.vocabulary import Vocabulary

# A pickup is late from 4 days after its due date. Patients up to 11 days late are phoned, then visited at home.
MIN_DAYS_LATE = 4
MAX_DAYS_LATE = 11

PICKUP_KEY = [*PATIENT_FACILITY_KEY, "picked_up_at"]
LATENESS_TABLES = ("patient", "encounter", "obs", "patient_program", "patient_state")


def last_pickup(
    spark: SparkSession, source: Source, facility: int | None = None
) -> DataFrame:
    """Return the latest drug pickup and its next pickup date per patient and facility, with no cut-off date.

    Patients whose latest pickup has no next-pickup observation are excluded.
    """
    return standing_pickup_appointment(spark, source, None, facility)


def last_followup(
    spark: SparkSession,
    source: Source,
    end: DateLike = CALL_LIST_END,
    facility: int | None = None,
) -> DataFrame:
    """Return the latest follow-up and its next consultation date per patient and facility, as of ``end``.

    Patients whose latest follow-up has no next-consultation observation are excluded.
    """
    db = open_database(spark, source, "patient", "encounter", "obs")
    scope = Scope(end=end, facility=facility)
    return _appointments(
        db, scope, next_consultation_measure(db.codes, scope), "seen_at"
    )


def standing_pickup_appointment(
    spark: SparkSession,
    source: Source,
    end: DateLike | None = CALL_LIST_END,
    facility: int | None = None,
) -> DataFrame:
    """Return the result of :func:`last_pickup` as of ``end``, ignoring later pickups."""
    db = open_database(spark, source, "patient", "encounter", "obs")
    scope = Scope(end=end, facility=facility)
    return _appointments(
        db, scope, next_pickup_measure(db.codes, scope), "picked_up_at"
    )


def first_followup(
    spark: SparkSession,
    source: Source,
    start: DateLike = CALL_LIST_START,
    end: DateLike = CALL_LIST_END,
) -> DataFrame:
    """Return each patient's first follow-up consultation in the period, across all facilities."""
    db = open_database(spark, source)
    in_period = Scope(start, end).in_period("encounter_datetime")
    followups = db.live("encounter").filter(
        is_encounter_type(*db.codes.followup_types) & in_period
    )
    return followups.groupBy("patient_id").agg(
        F.min("encounter_datetime").alias("first_seen_at")
    )


def missed_pickup(
    spark: SparkSession,
    source: Source,
    end: DateLike = CALL_LIST_END,
    facility: int | None = None,
    min_days: int = MIN_DAYS_LATE,
    max_days: int = MAX_DAYS_LATE,
) -> DataFrame:
    """Find patients at each facility who are ``min_days`` to ``max_days`` late for a pickup as of ``end``.

    Patients who have exited treatment are excluded.
    """
    db = open_database(spark, source, *LATENESS_TABLES)
    scope = Scope(end=end, facility=facility)
    pickups = summarize_forms(db, scope, latest_pickup_measure(db.codes, scope))
    patients = pickups.join(summarize_programs(db, scope), PATIENT_FACILITY_KEY, "left")
    overdue = with_missed_date(db, scope, patients, min_days, max_days).filter(
        col("due_at").isNotNull()
    )
    return filter_live_patients(db, overdue).select(
        *PICKUP_KEY, "due_at", datediff(day(end), "due_at").alias("days_late")
    )


def latest_pickup_measure(codes: Vocabulary, scope: Scope) -> Measure:
    """Build the ``picked_up_at`` measure: the latest pickup timestamp as of the period end."""
    return form_time_measure(
        "picked_up_at",
        F.max,
        is_encounter_type(codes.pickup_type) & scope.by_end("encounter_datetime"),
    )


def next_pickup_measure(codes: Vocabulary, scope: Scope) -> Measure:
    """Build the ``next_pickup`` measure: the appointment from the latest pickup as of the period end."""
    pickup_filter = is_encounter_type(codes.pickup_type) & scope.by_end(
        "encounter_datetime"
    )
    return latest_appointment_measure("next_pickup", pickup_filter, codes.next_pickup)


def next_consultation_measure(codes: Vocabulary, scope: Scope) -> Measure:
    """Build the ``next_consultation`` measure: the appointment from the latest follow-up as of the period end."""
    followup_filter = is_encounter_type(*codes.followup_types) & scope.by_end(
        "encounter_datetime"
    )
    return latest_appointment_measure(
        "next_consultation", followup_filter, codes.next_consultation
    )


def get_due_dates(db: Database) -> DataFrame:
    """Return live next-pickup dates as ``due_at``, with ``PICKUP_KEY`` taken from the observation's own columns."""
    due_date_obs = db.live("obs").filter(
        matches_concept(db.codes.next_pickup) & col("value_datetime").isNotNull()
    )
    return due_date_obs.select(
        col("person_id").alias("patient_id"),
        "location_id",
        col("obs_datetime").alias("picked_up_at"),
        col("value_datetime").alias("due_at"),
        "encounter_id",
    )


def with_missed_date(
    db: Database,
    scope: Scope,
    patients: DataFrame,
    min_days: int = MIN_DAYS_LATE,
    max_days: int = MAX_DAYS_LATE,
) -> DataFrame:
    """Add ``due_at``: the latest due date recorded at ``picked_up_at`` that is ``min_days`` to ``max_days`` overdue.

    Lateness is measured at the period end. One overdue date is enough, even if the same pickup has a later due date.
    ``due_at`` is null when ``exited_on`` is set.
    """
    overdue = get_due_dates(db).filter(
        scope.at_facility()
        & is_within_days_before("due_at", scope.end, min_days, max_days)
    )
    joined = patients.join(
        overdue.groupBy(*PICKUP_KEY).agg(F.max("due_at").alias("due_at")),
        PICKUP_KEY,
        "left",
    )
    return joined.withColumn("due_at", when(col("exited_on").isNull(), col("due_at")))


def _appointments(
    db: Database, scope: Scope, measure: Measure, time_alias: str
) -> DataFrame:
    appointment = col(measure.name)
    appointments = summarize_forms(db, scope, measure).filter(appointment.isNotNull())
    return filter_live_patients(db, appointments).select(
        *PATIENT_FACILITY_KEY,
        appointment["given_at"].alias(time_alias),
        appointment["due_at"].alias(measure.name),
    )
