"""Overdue patient worklists that supplement the current call list: weekly backfills and home visits."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from careledger.cohorts.appointments import (
    LATENESS_TABLES,
    MAX_DAYS_LATE,
    MIN_DAYS_LATE,
    PICKUP_KEY,
    get_due_dates,
)
from careledger.cohorts.demographics import get_first_live_addresses
from careledger.cohorts.forms import (
    PATIENT_FACILITY_KEY,
    Answer,
    filter_live_patients,
    with_answers,
)
from careledger.cohorts.pickups import get_pickups
from careledger.cohorts.programs import summarize_programs
from careledger.functions.dates import DateLike, as_date, day, is_within_days_before
from careledger.functions.logic import matches_concept, holds, is_encounter_type
from careledger.operators.sequences import Ordering
from careledger.operators.skew import find_hot_keys
from careledger.scope import CALL_LIST_END, Scope
from careledger.sources.database import Database, Source, open_database
from careledger.sources.delivery import deliver
from careledger.sources.scratch import materialize


def weekly_missed_pickups(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    first_cutoff: DateLike = "2017-07-26",
    last_cutoff: DateLike = CALL_LIST_END,
) -> DataFrame:
    """Backfill every facility's overdue patient list for each week from ``first_cutoff`` to ``last_cutoff``.

    All weeks are computed in a single pass over the tables. The output is partitioned by cut-off date, and a run
    overwrites only the partitions in its range. To reprocess one week, pass its date as both cut-offs.
    """
    db = open_database(spark, source, *LATENESS_TABLES)
    start_date = as_date(first_cutoff)
    n_weeks = (as_date(last_cutoff) - start_date).days // 7 + 1
    scope = Scope(start_date, start_date + timedelta(weeks=n_weeks - 1))

    cutoff = col("cutoff")
    overdue = (
        _latest_pickups_at_cutoffs(db, scope)
        .join(summarize_programs(db, scope), PATIENT_FACILITY_KEY, "left")
        .join(_overdue_by_week(db, scope, n_weeks), PICKUP_KEY)
        .filter((col("picked_up_at") <= cutoff) & ~holds(col("replaced_at") <= cutoff))
        .filter(~holds(col("exited_on") <= cutoff))
    )
    missed_pickups = filter_live_patients(db, overdue).select(
        "cutoff", *PICKUP_KEY, "due_at"
    )
    cutoffs = [start_date + timedelta(weeks=week) for week in range(n_weeks)]
    with deliver(db, LATENESS_TABLES, output, "weekly_missed_pickups", scope) as writer:
        return writer.write_partitions(
            "missed_pickups", missed_pickups, "cutoff", cutoffs
        )


def home_visit_worklist(
    spark: SparkSession,
    source: Source,
    end: DateLike = CALL_LIST_END,
    max_days: int = 90,
) -> DataFrame:
    """Rank each facility's patients for home visits, most overdue first.

    Eligible patients are past the call window but at most ``max_days`` late, have consented to contact, and have had
    no tracing visit since their due date. Each patient is assigned to the facility of their latest pickup overall.
    """
    db = open_database(spark, source, "patient", "encounter", "obs", "person_address")
    codes = db.codes
    scope = Scope(end=end)
    encounter_time = col("encounter_datetime")
    is_pickup = is_encounter_type(codes.pickup_type)
    is_tracing = is_encounter_type(codes.tracing_type)
    is_counselling = is_encounter_type(*codes.counselling_types)
    encounters = db.live("encounter").filter(
        (is_pickup | is_tracing | is_counselling)
        & scope.at_facility()
        & scope.by_end("encounter_datetime")
    )
    forms = with_answers(
        db,
        encounters,
        Answer("due_at", matches_concept(codes.next_pickup), "value_datetime"),
        Answer("consents", matches_concept(codes.accepts_contact, codes.contact_yes)),
    )
    patients = forms.groupBy("patient_id").agg(
        F.max(
            when(
                is_pickup,
                struct(encounter_time, "encounter_id", "location_id", "due_at"),
            )
        ).alias("pickup"),
        F.max(when(is_tracing, encounter_time)).alias("traced_at"),
        F.max(is_counselling & col("consents")).alias("consents"),
    )
    is_untraced = ~holds(datediff("traced_at", "pickup.due_at") >= 0)
    overdue = patients.filter(
        is_within_days_before("pickup.due_at", end, MAX_DAYS_LATE + 1, max_days)
        & col("consents")
        & is_untraced
    )
    addresses = get_first_live_addresses(db, ("address5", "address1")).toDF(
        "patient_id", "neighbourhood", "landmark"
    )
    worklist = materialize(
        filter_live_patients(db, overdue)
        .select("patient_id", "pickup.location_id", "pickup.due_at")
        .withColumn("days_late", datediff(day(end), "due_at"))
        .join(addresses, "patient_id", "left")
    )
    hot_facilities = find_hot_keys(worklist, ["location_id"])
    priority_order = Ordering(
        ["location_id"], [-col("days_late"), "patient_id"], hot_facilities
    )
    return priority_order.with_row_number(worklist, "priority").withColumn(
        "priority", col("priority").cast("int")
    )


def _latest_pickups_at_cutoffs(db: Database, scope: Scope) -> DataFrame:
    """Return the latest pickups as of each cut-off, with ``replaced_at`` set to the time of the next such pickup.

    Only the last pickup up to each cut-off qualifies, so there is at most one row per patient, facility and week.
    """
    encounter_time = col("encounter_datetime")
    day_offset = datediff(encounter_time, day(scope.start)) + (
        encounter_time > col("pickup_day")
    ).cast("int")
    week = greatest(ceil(day_offset / 7), lit(0))
    pickups = get_pickups(db).filter(
        scope.at_facility() & scope.by_end("encounter_datetime")
    )
    weekly_pickups = pickups.groupBy(*PATIENT_FACILITY_KEY, week).agg(
        F.max(encounter_time).alias("picked_up_at")
    )
    window = Window.partitionBy(*PATIENT_FACILITY_KEY).orderBy("picked_up_at")
    return weekly_pickups.select(
        *PICKUP_KEY, lead("picked_up_at").over(window).alias("replaced_at")
    )


def _overdue_by_week(db: Database, scope: Scope, n_weeks: int) -> DataFrame:
    """Return the latest due date within the call window for each pickup and ``cutoff``."""
    in_any_window = is_within_days_before(
        "due_at", scope.end, MIN_DAYS_LATE, MAX_DAYS_LATE + 7 * (n_weeks - 1)
    )
    day_offset = datediff("due_at", day(scope.start))
    first_week = greatest(ceil((day_offset + MIN_DAYS_LATE) / 7), lit(0))
    last_week = least(floor((day_offset + MAX_DAYS_LATE) / 7), lit(n_weeks - 1))
    return (
        get_due_dates(db)
        .filter(in_any_window)
        .withColumn("week", explode(sequence(first_week, last_week)))
        .groupBy(
            *PICKUP_KEY,
            date_add(day(scope.start), col("week").cast("int") * 7).alias("cutoff"),
        )
        .agg(F.max("due_at").alias("due_at"))
    )
