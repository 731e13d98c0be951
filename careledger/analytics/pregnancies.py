"""Treatment coverage during pregnancy, for prevention of mother-to-child transmission (PMTCT)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    datediff,
    element_at,
    explode,
    lit,
    sort_array,
    to_date,
    when,
)

from careledger.cohorts.pickups import get_pickups
from careledger.cohorts.treatment import START_TABLES, get_starts_with_measures
from careledger.functions.dates import DateLike
from careledger.functions.logic import matches_concept, is_encounter_type
from careledger.operators.key_filter import KeyFilter
from careledger.scope import CALL_LIST_END, Scope
from careledger.sources.database import Database, Source, open_database
from careledger.sources.scratch import materialize


def pregnancy_treatment_coverage(
    spark: SparkSession,
    source: Source,
    end: DateLike = CALL_LIST_END,
    window_days: int = 365,
) -> DataFrame:
    """Return the treatment start date and number of pickup days for each pregnancy recorded by ``end``.

    A day with evidence of pregnancy starts a new pregnancy window, unless it is within ``window_days`` of the previous
    window's start. ``treatment`` indicates whether the patient's earliest treatment start at any facility was
    ``before``, ``during`` or ``after`` that window, or is ``none`` if there was no start.
    """
    db = open_database(spark, source, *START_TABLES)
    scope = Scope(end=end)
    # The collected set is bounded by the number of calendar days, regardless of how many forms a patient has.
    evidence = (
        _get_pregnancy_evidence(db, scope)
        .groupBy("patient_id")
        .agg(sort_array(collect_set("day")).alias("evidence_days"))
    )
    patients = materialize(evidence.join(db.live("patient"), "patient_id", "left_semi"))
    patient_filter = KeyFilter.of(patients.select("patient_id"))
    cohort_db = db.replace(
        **{
            name: patient_filter.narrow(db.table(name))
            for name in ("encounter", "patient_program")
        }
    )
    starts = (
        get_starts_with_measures(cohort_db, scope)
        .groupBy("patient_id")
        .agg(to_date(F.min("started_at")).alias("started_on"))
    )
    pickups_by_patient = (
        get_pickups(cohort_db)
        .filter(scope.by_end("encounter_datetime"))
        .groupBy("patient_id")
    )
    histories = patients.join(starts, "patient_id", "left").join(
        pickups_by_patient.agg(collect_set("pickup_day").alias("pickup_days")),
        "patient_id",
        "left",
    )

    def accumulate_window_starts(acc: Column, day: Column) -> Column:
        in_last_window = datediff(day, element_at(acc, -1)) <= window_days
        return when(in_last_window, acc).otherwise(concat(acc, array(day)))

    def in_window(day: Column) -> Column:
        return datediff(day, "opened_on").between(0, window_days)

    started_on = col("started_on")
    treatment_timing = when(started_on.isNull(), "none").when(
        in_window(started_on), "during"
    )
    window_starts = aggregate(
        "evidence_days", F.slice("evidence_days", 1, 1), accumulate_window_starts
    )
    return histories.withColumn("opened_on", explode(window_starts)).select(
        "patient_id",
        "opened_on",
        array_max(F.filter("evidence_days", in_window)).alias("last_evidence_on"),
        started_on,
        treatment_timing.when(started_on < col("opened_on"), "before")
        .otherwise("after")
        .alias("treatment"),
        coalesce(array_size(F.filter("pickup_days", in_window)), lit(0))
        .cast("long")
        .alias("n_pickup_days"),
    )


def _get_pregnancy_evidence(db: Database, scope: Scope) -> DataFrame:
    """Return ``patient_id`` and ``day`` for pregnancy observations and enrolments, and forms with a pregnancy date."""
    codes = db.codes
    is_pregnant = matches_concept(codes.pregnant, codes.pregnant_yes) | matches_concept(
        codes.weeks_pregnant
    )
    obs = db.live("obs").filter(
        is_pregnant & scope.by_end("obs_datetime")
        | matches_concept(codes.pregnancy_date)
    )
    obs_days = obs.select(
        "encounter_id", when(is_pregnant, to_date("obs_datetime")).alias("day")
    ).distinct()
    forms = db.live("encounter").filter(is_encounter_type(*codes.adult_form_types))
    form_day = when(scope.by_end("encounter_datetime"), to_date("encounter_datetime"))
    form_obs = forms.select(
        "encounter_id", "patient_id", form_day.alias("form_day")
    ).join(obs_days, "encounter_id")

    in_program = (col("program_id") == codes.pregnancy_program) & scope.by_end(
        "date_enrolled"
    )
    enrolments = (
        db.live("patient_program")
        .filter(in_program)
        .select("patient_id", to_date("date_enrolled"))
    )
    return (
        form_obs.select("patient_id", coalesce("day", "form_day").alias("day"))
        .dropna()
        .union(enrolments)
    )
