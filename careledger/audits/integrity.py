"""Consistency and referential integrity audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    lit,
    to_date,
    when,
)

from careledger.cohorts.appointments import LATENESS_TABLES
from careledger.cohorts.forms import PATIENT_FACILITY_KEY, filter_live_patients
from careledger.cohorts.pickups import (
    LOST_AFTER_DAYS,
    expected_day,
    get_pickups,
    with_due_date,
)
from careledger.cohorts.programs import (
    STATE_TABLES,
    get_enrolment_states,
    summarize_programs,
    get_state_lookup,
    state_order,
)
from careledger.functions.dates import DateLike, day
from careledger.functions.logic import is_live, is_encounter_type
from careledger.operators.grouping import last_per_key, union_all
from careledger.operators.skew import lookup_join
from careledger.scope import REGISTER_END, Scope
from careledger.sources.database import Source, open_database
from careledger.sources.schemas import REFERENCES


def orphan_references(spark: SparkSession, source: Source) -> DataFrame:
    """Find foreign keys to missing patients, encounters, enrolments and states, as left by synchronisation.

    Returns one row per child table, column and missing id, with counts of all and of live referencing rows.
    """
    parent_tables = sorted(
        {
            parent
            for foreign_keys in REFERENCES.values()
            for parent in foreign_keys.values()
        }
    )
    db = open_database(spark, source, *{*REFERENCES, *parent_tables})

    def find_orphans(parent: str) -> DataFrame:
        references = union_all(
            db.table(table).select(
                lit(table).alias("table_name"),
                lit(column).alias("column_name"),
                col(column).alias("missing_id"),
                "voided",
            )
            for table, foreign_keys in REFERENCES.items()
            for column, target in foreign_keys.items()
            if target == parent
        )
        keys = ["table_name", "column_name", "missing_id"]
        reference_counts = (
            references.filter(col("missing_id").isNotNull())
            .groupBy(*keys)
            .agg(count("*").alias("n_rows"), count_if(is_live()).alias("n_live"))
        )
        parent_ids = db.table(parent).select(col(f"{parent}_id").alias("missing_id"))
        return reference_counts.join(parent_ids, "missing_id", "left_anti").select(
            *keys, "n_rows", "n_live"
        )

    return union_all(map(find_orphans, parent_tables))


def obs_encounter_mismatch(spark: SparkSession, source: Source) -> DataFrame:
    """Find live encounters whose live observations have a different person, timestamp or facility.

    The call list joins due dates on these three columns, so a mismatch can hide a late patient.
    """
    db = open_database(spark, source, "encounter", "obs")
    obs = db.live("obs").select(
        "encounter_id",
        "person_id",
        "obs_datetime",
        col("location_id").alias("obs_location"),
    )
    encounters = db.live("encounter").select(
        "encounter_id",
        "patient_id",
        "encounter_type",
        "encounter_datetime",
        "location_id",
    )
    column_pairs = {
        "n_other_person": ("person_id", "patient_id"),
        "n_other_time": ("obs_datetime", "encounter_datetime"),
        "n_other_location": ("obs_location", "location_id"),
    }
    mismatch_counts = [
        count_if(~col(left).eqNullSafe(col(right))).alias(name)
        for name, (left, right) in column_pairs.items()
    ]
    return (
        lookup_join(obs, encounters, ["encounter_id"], "inner")
        .groupBy("encounter_id", "patient_id", "encounter_type")
        .agg(count("*").alias("n_obs"), *mismatch_counts)
        .filter(greatest(*column_pairs) > 0)
    )


def state_interval_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Validate the dates and programme of each live state, returning one row per state and ``problem``.

    A state should end on the day the enrolment's next state starts. Anything else is an overlap or a gap.
    """
    db = open_database(spark, source, *STATE_TABLES)
    states = state_order(db).with_next(
        get_enrolment_states(db), "successor", "start_date"
    )
    state_lookup = get_state_lookup(db, "program_id").withColumn("listed", lit(True))
    start = col("start_date")
    end = col("end_date")
    # Null start dates sort first, so a state with a start date is never followed by one without.
    next_start = when(start.isNotNull(), col("successor.start_date"))
    checks = {
        "no_start": start.isNull(),
        "backwards": end < start,
        "before_enrolment": start < to_date("date_enrolled"),
        "foreign_state": col("listed").isNull(),
        "overlap": next_start.isNotNull() & (end.isNull() | (end > next_start)),
        "gap": end < next_start,
    }
    problem = explode(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return (
        states.join(state_lookup, ["state", "program_id"], "left")
        .select(
            "patient_state_id",
            problem.alias("problem"),
            "patient_program_id",
            "patient_id",
        )
        .filter(col("problem").isNotNull())
    )


def encounters_after_death(spark: SparkSession, source: Source) -> DataFrame:
    """Find patients with visits or drug pickups after their recorded date of death.

    Either the death was recorded in error or someone else is using the record. Tracing visits are excluded because
    they are how deaths are discovered.
    """
    db = open_database(spark, source, *STATE_TABLES, "encounter")
    death_states = get_state_lookup(db, "concept_id").filter(
        col("concept_id") == db.codes.died_concept
    )
    deaths = (
        get_enrolment_states(db)
        .join(death_states, "state", "left_semi")
        .groupBy("patient_id")
        .agg(F.min("start_date").alias("died_on"))
    )
    encounter_time = col("encounter_datetime")
    encounters = db.live("encounter").filter(~is_encounter_type(db.codes.tracing_type))
    return (
        lookup_join(encounters, deaths, ["patient_id"], "inner")
        .filter(to_date(encounter_time) > col("died_on"))
        .groupBy("patient_id", "died_on")
        .agg(
            count("*").alias("n_encounters"),
            count_if(is_encounter_type(db.codes.pickup_type)).alias("n_pickups"),
            F.min(encounter_time).alias("first_after"),
            F.max(encounter_time).alias("last_after"),
        )
    )


def unrecorded_exits(
    spark: SparkSession, source: Source, end: DateLike = REGISTER_END
) -> DataFrame:
    """Find patients still enrolled in treatment at a facility whose pickup history suggests an unrecorded exit.

    More than 60 days after enrolment, ``finding`` is ``never_collected`` if there is no pickup, and ``lost`` if the due
    date from the latest pickup at any facility is also over 60 days past. Otherwise it is ``moved`` if the latest
    pickup was after enrolment and at another facility.
    """
    db = open_database(spark, source, *LATENESS_TABLES)
    scope = Scope(end=end)
    pickups = with_due_date(
        db, get_pickups(db).filter(scope.by_end("encounter_datetime"))
    ).select(
        "patient_id",
        "encounter_id",
        col("encounter_datetime").alias("picked_up_at"),
        col("location_id").alias("pickup_location"),
        expected_day().alias("due_day"),
    )
    latest_pickups = last_per_key(
        pickups, ["patient_id"], ["picked_up_at", "encounter_id"]
    ).drop("encounter_id")
    open_enrolments = summarize_programs(db, scope).filter(
        col("enrolled_at").isNotNull() & col("exited_on").isNull()
    )
    enrolled_patients = filter_live_patients(
        db, open_enrolments.select(*PATIENT_FACILITY_KEY, "enrolled_at")
    )

    is_long_overdue = (
        datediff(day(end), greatest("due_day", to_date("enrolled_at")))
        > LOST_AFTER_DAYS
    )
    has_moved = (col("pickup_location") != col("location_id")) & (
        col("picked_up_at") > col("enrolled_at")
    )
    finding = (
        when(is_long_overdue & col("picked_up_at").isNull(), "never_collected")
        .when(is_long_overdue, "lost")
        .when(has_moved, "moved")
    )
    return (
        enrolled_patients.join(latest_pickups, "patient_id", "left")
        .withColumn("finding", finding)
        .dropna(subset="finding")
    )
