"""Treatment start dates. No single field is reliable, so the earliest of four sources is used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least

from careledger.cohorts.forms import (
    PATIENT_FACILITY_KEY,
    Answer,
    Measure,
    form_time_measure,
    filter_live_patients,
    live_form_measure,
    summarize_forms,
)
from careledger.cohorts.programs import get_first_enrolments, summarize_programs
from careledger.functions.dates import DateLike
from careledger.functions.logic import matches_concept, is_encounter_type
from careledger.scope import CALL_LIST_END, CALL_LIST_START, REGISTER_END, Scope
from careledger.sources.database import Database, Source, open_database
from careledger.vocabulary import Vocabulary

START_TABLES = ("patient", "encounter", "obs", "patient_program")
START_SOURCES = ("plan_at", "recorded_at", "enrolled_at", "pickup_at")


def treatment_start(
    spark: SparkSession,
    source: Source,
    end: DateLike = CALL_LIST_END,
    facility: int | None = None,
) -> DataFrame:
    """Return the treatment start per patient and facility, with the earliest timestamp from each source by ``end``.

    The sources are a form with a plan to start treatment (``plan_at``), a start date recorded on a form
    (``recorded_at``), enrolment in the treatment programme (``enrolled_at``) and a drug pickup (``pickup_at``).
    """
    db = open_database(spark, source, *START_TABLES)
    starts = get_starts_with_measures(db, Scope(end=end, facility=facility)).filter(
        col("started_at").isNotNull()
    )
    return filter_live_patients(db, starts).select(
        *PATIENT_FACILITY_KEY, "started_at", *START_SOURCES
    )


def new_treatment_cohort(
    spark: SparkSession,
    source: Source,
    start: DateLike = CALL_LIST_START,
    end: DateLike = CALL_LIST_END,
    facility: int | None = None,
) -> DataFrame:
    """The patients whose treatment at a facility began in the period, with those who were transferred in marked.

    The period applies to the earliest evidence over all history, so anything older rules a patient out.
    """
    db = open_database(spark, source, *START_TABLES, "patient_state")
    scope = Scope(start, end, facility)
    cohort = get_starts_with_measures(
        db, scope, programs=summarize_programs(db, scope)
    ).filter(scope.in_period("started_at"))
    return filter_live_patients(db, cohort).select(
        *PATIENT_FACILITY_KEY,
        "started_at",
        col("transferred_on").isNotNull().alias("transferred_in"),
    )


def recorded_treatment_start(
    spark: SparkSession,
    source: Source,
    end: DateLike = REGISTER_END,
    facility: int | None = None,
) -> DataFrame:
    """Return the earliest start date recorded on a form per patient and facility. The register uses only this source."""
    db = open_database(spark, source, "patient", "encounter", "obs")
    scope = Scope(end=end, facility=facility)
    return filter_live_patients(
        db, summarize_forms(db, scope, recorded_start_measure(db.codes, scope)).dropna()
    )


def get_starts_with_measures(
    db: Database, scope: Scope, *measures: Measure, programs: DataFrame | None = None
) -> DataFrame:
    """Compute ``started_at``, its four sources and any extra ``measures`` per patient and facility in the same pass.

    Callers that already need :func:`summarize_programs` can pass its result as ``programs`` to include its columns.
    The ``patient`` table is not checked, and ``started_at`` is null if no source has a value by the period end.
    """
    codes = db.codes
    by_end = scope.by_end("encounter_datetime")
    is_start_plan = matches_concept(codes.treatment_plan, codes.plan_start)
    form_summary = summarize_forms(
        db,
        scope,
        form_time_measure(
            "plan_at",
            F.min,
            is_encounter_type(*codes.treatment_form_types) & by_end,
            having=is_start_plan,
        ),
        recorded_start_measure(codes, scope),
        form_time_measure(
            "pickup_at", F.min, is_encounter_type(codes.pickup_type) & by_end
        ),
        *measures,
    )
    if programs is None:
        programs = get_first_enrolments(db, scope, enrolled_at=codes.treatment_program)
    return form_summary.join(programs, PATIENT_FACILITY_KEY, "full").withColumn(
        "started_at", least(*START_SOURCES)
    )


def recorded_start_measure(codes: Vocabulary, scope: Scope) -> Measure:
    """Build the ``recorded_at`` measure: the earliest recorded start date by the period end, regardless of form date."""
    answer = Answer(
        "start_date",
        matches_concept(codes.recorded_start) & scope.by_end("value_datetime"),
        "value_datetime",
        F.min,
    )
    return live_form_measure(
        "recorded_at",
        F.min,
        col(answer.name),
        is_encounter_type(*codes.treatment_form_types),
        answer,
    )
