"""Pre-treatment care: care book registration, enrolment and programme states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.cohorts.forms import (
    PATIENT_FACILITY_KEY,
    Measure,
    form_time_measure,
    filter_live_patients,
    summarize_forms,
)
from careledger.cohorts.programs import (
    STATE_TABLES,
    get_concept_labels,
    get_enrolment_states,
    get_first_enrolments,
    get_state_lookup,
)
from careledger.functions.dates import DateLike
from careledger.functions.logic import matches_concept, is_encounter_type
from careledger.operators.grouping import aggregate_across_sources
from careledger.scope import REGISTER_END, REGISTER_START, Scope
from careledger.sources.database import Database, Source, open_database
from careledger.vocabulary import Vocabulary


def care_registration(
    spark: SparkSession,
    source: Source,
    start: DateLike = REGISTER_START,
    end: DateLike = REGISTER_END,
    facility: int | None = None,
) -> DataFrame:
    """Return patients first registered in a facility's pre-treatment care book during the period."""
    db = open_database(spark, source, "patient", "encounter", "obs")
    return filter_live_patients(
        db, get_registrations_with_measures(db, Scope(start, end, facility))
    )


def care_enrolled(
    spark: SparkSession,
    source: Source,
    end: DateLike = REGISTER_END,
    facility: int | None = None,
) -> DataFrame:
    """Return patients enrolled in care at each facility by ``end``, through an intake form or the care programme."""
    db = open_database(spark, source, "patient", "encounter", "patient_program")
    scope = Scope(end=end, facility=facility)
    intakes = summarize_forms(db, scope, intake_measure(db.codes, scope))
    by_intake = intakes.withColumnRenamed("intake_at", "enrolled_at")
    by_program = get_first_enrolments(db, scope, enrolled_at=db.codes.care_program)
    return filter_live_patients(
        db,
        aggregate_across_sources(
            [by_intake, by_program], PATIENT_FACILITY_KEY, "enrolled_at", F.min
        ),
    )


def care_state_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Return each patient's distinct care programme state labels, excluding the started-treatment state.

    Includes states from all dates and facilities, even voided ones.
    """
    db = open_database(spark, source, *STATE_TABLES)
    codes = db.codes
    included_labels = (
        codes.active_label,
        codes.transferred_in_label,
        codes.abandoned_label,
        codes.transferred_out_label,
        codes.died_label,
    )
    return (
        get_enrolment_states(db, codes.care_program, include_voided=True)
        .join(get_state_lookup(db, "concept_id"), "state")
        .join(get_concept_labels(db, codes.care_program, included_labels), "concept_id")
        .select("patient_id", "name")
        .distinct()
    )


def get_registrations_with_measures(
    db: Database, scope: Scope, *extra_measures: Measure
) -> DataFrame:
    """Return one row per patient and facility whose first registration falls in the period.

    ``registered_at`` and any ``extra_measures`` are computed in a single pass.
    """
    codes = db.codes
    form_filter = is_encounter_type(codes.care_book_type) & scope.by_end(
        "encounter_datetime"
    )
    registered_at = form_time_measure(
        "registered_at",
        F.min,
        form_filter,
        having=matches_concept(codes.care_book, *codes.care_books),
    )
    return summarize_forms(db, scope, registered_at, *extra_measures).filter(
        scope.in_period("registered_at")
    )


def intake_measure(codes: Vocabulary, scope: Scope) -> Measure:
    """Build the ``intake_at`` measure: the timestamp of the first intake form as of the period end."""
    return form_time_measure(
        "intake_at",
        F.min,
        is_encounter_type(*codes.intake_types) & scope.by_end("encounter_datetime"),
    )
