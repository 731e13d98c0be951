"""Event-level extracts: encounters, observations, visits and enrolments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff

from careledger.cohorts.appointments import (
    PICKUP_KEY,
    get_due_dates,
    latest_pickup_measure,
)
from careledger.cohorts.forms import (
    PATIENT_FACILITY_KEY,
    filter_live_patients,
    summarize_forms,
)
from careledger.functions.dates import DateLike, format_date
from careledger.functions.logic import matches_concept
from careledger.operators.grouping import stack_tables
from careledger.operators.skew import lookup_join
from careledger.scope import CALL_LIST_END, CALL_LIST_FACILITY, CALL_LIST_START, Scope
from careledger.sources.database import Source, open_database
from careledger.sources.schemas import ANSWER_COLUMNS, START_COLUMNS


def scan_table(
    spark: SparkSession, source: Source, table: str = "patient_program"
) -> DataFrame:
    """Validate a table's schema and return all of its rows."""
    return open_database(spark, source).table(table)


def live_rows(spark: SparkSession, source: Source, table: str = "visit") -> DataFrame:
    """Return the non-voided rows of a table."""
    return open_database(spark, source).live(table)


def facility_encounters(
    spark: SparkSession,
    source: Source,
    end: DateLike = CALL_LIST_END,
    facility: int = CALL_LIST_FACILITY,
) -> DataFrame:
    """Return a facility's non-voided encounters as of ``end``."""
    scope = Scope(end=end, facility=facility)
    encounters = open_database(spark, source).live("encounter")
    return encounters.filter(scope.at_facility() & scope.by_end("encounter_datetime"))


def period_enrolments(
    spark: SparkSession,
    source: Source,
    start: DateLike = CALL_LIST_START,
    end: DateLike = CALL_LIST_END,
) -> DataFrame:
    """Return non-voided enrolments made during the period, across all programmes."""
    return (
        open_database(spark, source)
        .live("patient_program")
        .filter(Scope(start, end).in_period("date_enrolled"))
    )


def pregnancy_answers(spark: SparkSession, source: Source) -> DataFrame:
    """Return non-voided observations that indicate a pregnancy."""
    db = open_database(spark, source)
    codes = db.codes
    is_pregnancy = (
        matches_concept(codes.pregnant, codes.pregnant_yes)
        | matches_concept(codes.weeks_pregnant)
        | matches_concept(codes.pregnancy_date)
    )
    return (
        db.live("obs")
        .filter(is_pregnancy)
        .select("person_id", "encounter_id", "concept_id", "obs_datetime")
    )


def form_answers(spark: SparkSession, source: Source) -> DataFrame:
    """Join observations to their encounter's patient, time and facility, excluding voided rows in all three tables."""
    db = open_database(spark, source, "patient", "encounter", "obs")
    encounter_cols = (
        "encounter_id",
        *PATIENT_FACILITY_KEY,
        "encounter_type",
        "encounter_datetime",
    )
    encounters = db.live("encounter").select(*encounter_cols)
    forms = lookup_join(
        encounters, db.live("patient").select("patient_id"), ["patient_id"], "left_semi"
    )
    observations = db.live("obs").select("encounter_id", "concept_id", *ANSWER_COLUMNS)
    return lookup_join(observations, forms, ["encounter_id"], "inner")


def appointment_slips(spark: SparkSession, source: Source) -> DataFrame:
    """Return each next-pickup date and the date it was issued, both formatted for patient appointment slips."""
    return get_due_dates(open_database(spark, source)).select(
        *PATIENT_FACILITY_KEY,
        format_date("picked_up_at").alias("given_on"),
        format_date("due_at").alias("due_on"),
    )


def open_due_dates(
    spark: SparkSession, source: Source, end: DateLike = CALL_LIST_END
) -> DataFrame:
    """Return the distinct due dates from each patient's latest pickup as of ``end``, as used by the call list."""
    db = open_database(spark, source, "patient", "encounter", "obs")
    scope = Scope(end=end)
    latest_pickups = filter_live_patients(
        db, summarize_forms(db, scope, latest_pickup_measure(db.codes, scope))
    )
    return (
        get_due_dates(db)
        .select(*PICKUP_KEY, "due_at")
        .distinct()
        .join(latest_pickups, PICKUP_KEY, "left_semi")
    )


def entry_delays(spark: SparkSession, source: Source) -> DataFrame:
    """Return the data entry delay, in calendar days, for each non-voided encounter."""
    delay = datediff("date_created", "encounter_datetime")
    encounters = open_database(spark, source).live("encounter")
    return encounters.select("encounter_id", "location_id", delay.alias("delay_days"))


def patient_timeline(spark: SparkSession, source: Source) -> DataFrame:
    """Return the union of all non-voided encounters, visits and enrolments."""
    tables = ("encounter", "visit", "patient_program")
    db = open_database(spark, source, *tables)
    events = {
        name: db.live(name).withColumnsRenamed(
            {f"{name}_id": "row_id", START_COLUMNS[name]: "happened_at"}
        )
        for name in tables
    }
    return stack_tables(events, "row_id", *PATIENT_FACILITY_KEY, "happened_at")
