"""Context for staff contacting a patient: number of children, pregnancy and consent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, when

from careledger.cohorts.forms import (
    PATIENT_FACILITY_KEY,
    Answer,
    Measure,
    form_time_measure,
    filter_live_patients,
    live_form_measure,
    summarize_forms,
)
from careledger.cohorts.programs import is_pregnancy_enrolment
from careledger.functions.dates import DateLike, shift_years, timestamp_literal
from careledger.functions.logic import matches_concept, is_encounter_type, nan_to_null
from careledger.operators.grouping import aggregate_across_sources
from careledger.scope import CALL_LIST_END, CALL_LIST_START, Scope
from careledger.sources.database import Source, open_database
from careledger.vocabulary import Vocabulary


def children_count(
    spark: SparkSession,
    source: Source,
    end: DateLike = CALL_LIST_END,
    facility: int | None = None,
) -> DataFrame:
    """Return the maximum number of children recorded per person and facility strictly before ``end``.

    Uses the observation's own person, timestamp and facility. The count is null if no answer has a numeric value.
    """
    db = open_database(spark, source)
    children_obs = db.live("obs").filter(
        matches_concept(db.codes.children)
        & Scope(facility=facility).at_facility()
        & (col("obs_datetime") < timestamp_literal(end))
    )
    grouped = children_obs.groupBy(col("person_id").alias("patient_id"), "location_id")
    return grouped.agg(F.max(nan_to_null("value_numeric")).alias("children"))


def pregnancy_evidence(
    spark: SparkSession,
    source: Source,
    start: DateLike = CALL_LIST_START,
    end: DateLike = CALL_LIST_END,
    facility: int | None = None,
) -> DataFrame:
    """Return patients with recent evidence of pregnancy at each facility, with the latest evidence timestamp.

    Evidence comes from forms in the year before ``end`` and pregnancy programme enrolments within the period. The
    recorded sex is ignored.
    """
    db = open_database(spark, source, "patient", "encounter", "obs", "patient_program")
    scope = Scope(start, end, facility)
    form_evidence = filter_live_patients(
        db, summarize_forms(db, scope, pregnancy_measure(db.codes, scope))
    )
    enrolments = db.live("patient_program").filter(
        scope.at_facility() & is_pregnancy_enrolment(db.codes, scope)
    )
    program_evidence = enrolments.withColumnRenamed("date_enrolled", "evidence_at")
    return aggregate_across_sources(
        [form_evidence, program_evidence], PATIENT_FACILITY_KEY, "evidence_at", F.max
    )


def contact_consent(
    spark: SparkSession,
    source: Source,
    end: DateLike = CALL_LIST_END,
    facility: int | None = None,
) -> DataFrame:
    """Return patients who consented to contact during counselling at each facility, with the first consent time."""
    db = open_database(spark, source, "patient", "encounter", "obs")
    scope = Scope(end=end, facility=facility)
    form_filter = is_encounter_type(*db.codes.counselling_types) & scope.by_end(
        "encounter_datetime"
    )
    consent = form_time_measure(
        "consented_at",
        F.min,
        form_filter,
        having=matches_concept(db.codes.accepts_contact, db.codes.contact_yes),
    )
    return filter_live_patients(db, summarize_forms(db, scope, consent).dropna())


def pregnancy_measure(codes: Vocabulary, scope: Scope) -> Measure:
    """Build the ``evidence_at`` measure: the latest pregnancy evidence on adult forms in the year to the period end."""
    lookback_range = (
        shift_years(timestamp_literal(scope.end), -1),
        timestamp_literal(scope.end),
    )
    is_pregnant = matches_concept(codes.pregnant, codes.pregnant_yes) | matches_concept(
        codes.weeks_pregnant
    )
    pregnant_at = Answer(
        "pregnant_at",
        is_pregnant & col("obs_datetime").between(*lookback_range),
        "obs_datetime",
    )
    has_date = Answer("has_pregnancy_date", matches_concept(codes.pregnancy_date))
    encounter_time = col("encounter_datetime")
    evidence_at = greatest(
        pregnant_at.name,
        when(
            col(has_date.name) & encounter_time.between(*lookback_range), encounter_time
        ),
    )
    return live_form_measure(
        "evidence_at",
        F.max,
        evidence_at,
        is_encounter_type(*codes.adult_form_types),
        pregnant_at,
        has_date,
    )
