"""Incrementally maintained views of facility activity: daily counts, attendances and current programme states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    floor,
    lit,
    make_dt_interval,
    to_date,
    year,
)

from careledger.cohorts.forms import PATIENT_FACILITY_KEY
from careledger.cohorts.programs import STATE_TABLES, get_state_lookup
from careledger.functions.dates import epoch_micros
from careledger.functions.logic import holds, is_live, is_encounter_type
from careledger.operators.grouping import last_per_key
from careledger.operators.lookups import Lookup
from careledger.operators.sequences import preceding_frame
from careledger.operators.skew import NO_HOT_KEYS
from careledger.scope import LATE_ENTRY_DAYS
from careledger.sources.batch_tables import KeyedTable, by_hash, by_range
from careledger.sources.database import Source, open_database
from careledger.sources.delivery import resolve_output_folder
from careledger.streaming.runner import read_table_stream, for_each_batch

# Maximum gap between consecutive encounters in the same attendance session.
ATTENDANCE_GAP_HOURS = 4
_MICROS_PER_HOUR = 3_600_000_000


def stream_daily_activity(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update and return ``daily_activity``: total and late-entered encounter counts per day, facility and type.

    There is no watermark, because encounters can arrive years late or be dated far in the future. None is needed:
    streaming state grows with the number of days, facilities and types, not with the number of encounters.
    """
    db = open_database(spark, source, "encounter")
    folder = resolve_output_folder(db, output, "stream_daily_activity")
    is_late_entry = datediff("date_created", "encounter_datetime") > LATE_ENTRY_DAYS
    keys = ["encounter_day", "location_id", "encounter_type"]
    counts = (
        read_table_stream(db, "encounter", files_per_batch)
        .filter(is_live() & col("encounter_datetime").isNotNull())
        .withColumn("encounter_day", to_date("encounter_datetime"))
        .groupBy(*keys)
        .agg(count("*").alias("n_encounters"), count_if(is_late_entry).alias("n_late"))
    )
    activity = KeyedTable(
        spark, folder / "daily_activity", counts.schema, keys, year("encounter_day")
    )

    def process_batch(label: str, batch_df: DataFrame) -> None:
        if activity.versions.has(label):
            # A replayed batch is already written, but must still be evaluated to update Spark's state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            activity.upsert(label, batch_df)

    for_each_batch(counts, folder, process_batch)
    return activity.read()


def stream_attendance_sessions(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update and return ``attendances``: encounters sessionized by patient and facility with a four-hour maximum gap.

    Only encounters entered within 30 days after they occurred are included. Each batch is merged with its patients'
    stored sessions, so a late encounter can merge two sessions. Spark's session windows would emit a session only once
    it is final, a month later.
    """
    db = open_database(spark, source, "encounter")
    folder = resolve_output_folder(db, output, "stream_attendance_sessions")
    event_time = col("encounter_datetime")
    is_on_time = col("date_created").between(
        event_time, event_time + make_dt_interval(lit(LATE_ENTRY_DAYS))
    )
    encounters = (
        read_table_stream(db, "encounter", files_per_batch)
        .filter(is_live() & col("location_id").isNotNull() & is_on_time)
        .select(
            *PATIENT_FACILITY_KEY,
            event_time.alias("started_at"),
            event_time.alias("ended_at"),
            lit(1).cast("long").alias("n_encounters"),
            is_encounter_type(db.codes.pickup_type).alias("has_pickup"),
        )
    )
    keys = [*PATIENT_FACILITY_KEY, "started_at"]
    attendances = KeyedTable(
        spark, folder / "attendances", encounters.schema, keys, by_hash("location_id")
    )

    def process_batch(label: str, batch_df: DataFrame) -> None:
        # Encounters in a four-hour bucket share a session, so pre-aggregate to at most six rows per key and day.
        time_bucket = floor(
            epoch_micros("started_at") / (ATTENDANCE_GAP_HOURS * _MICROS_PER_HOUR)
        )
        intervals = _aggregate_attendances(batch_df.withColumn("part", time_bucket))
        batch_keys = batch_df.select(*PATIENT_FACILITY_KEY)
        attendances.replace(
            label,
            _merge_adjacent_intervals(
                attendances.read(batch_keys).unionByName(intervals)
            ),
            within=batch_keys,
        )

    for_each_batch(encounters, folder, process_batch)
    return attendances.read()


def stream_current_state(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update and return ``current_states``: the state with the latest start date for each non-voided enrolment.

    Versions are ordered by start date, so a late-arriving older state never overwrites a newer one. Enrolments and
    the state lookup are read as of the start of the call. Each batch scans only the range of enrolment IDs it
    references, and shuffles at most its own enrolments.
    """
    db = open_database(spark, source, *STATE_TABLES)
    folder = resolve_output_folder(db, output, "stream_current_state")
    state_columns = ["patient_state_id", "state", "start_date", "end_date"]
    key = "patient_program_id"
    order_by = ["start_date", "patient_state_id"]
    enrolments = db.live("patient_program").select(key, "patient_id", "program_id")

    def with_concept(states: DataFrame) -> DataFrame:
        joined_df = states.join(get_state_lookup(db, "concept_id"), "state", "left")
        return joined_df.select(*enrolments.columns, *state_columns, "concept_id")

    schema = with_concept(
        enrolments.join(db.table("patient_state").select(key, *state_columns), key)
    ).schema
    current_states = KeyedTable(
        spark, folder / "current_states", schema, [key], by_range(key), order_by
    )

    def process_batch(label: str, batch_df: DataFrame) -> None:
        valid_states = batch_df.filter(
            is_live() & col("start_date").isNotNull()
        ).select(key, *state_columns)
        latest = Lookup.of(last_per_key(valid_states, [key], order_by), [key])
        enrolments_in_range = enrolments.filter(
            col(key).between(*latest.rows.agg(F.min(key), F.max(key)).first())
        )
        current_states.upsert(
            label,
            with_concept(
                latest.join_to_few(enrolments_in_range, "inner", hot=NO_HOT_KEYS)
            ),
        )

    for_each_batch(
        read_table_stream(db, "patient_state", files_per_batch), folder, process_batch
    )
    return current_states.read()


def _aggregate_attendances(intervals: DataFrame) -> DataFrame:
    """Aggregate intervals into one attendance per patient, facility and ``part``."""
    sessions = intervals.groupBy(*PATIENT_FACILITY_KEY, "part").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_encounters").alias("n_encounters"),
        F.max("has_pickup").alias("has_pickup"),
    )
    return sessions.drop("part")


def _merge_adjacent_intervals(intervals: DataFrame) -> DataFrame:
    """Merge intervals that overlap or are at most ``ATTENDANCE_GAP_HOURS`` apart."""
    window = Window.partitionBy(*PATIENT_FACILITY_KEY).orderBy("started_at")
    cutoff = F.max("ended_at").over(preceding_frame(window)) + make_dt_interval(
        hours=lit(ATTENDANCE_GAP_HOURS)
    )
    flagged_df = intervals.withColumn("begins", ~holds(col("started_at") <= cutoff))
    # The default RANGE frame includes ties, so intervals with the same start get the same session number in any order.
    return _aggregate_attendances(
        flagged_df.withColumn("part", count_if("begins").over(window))
    )
