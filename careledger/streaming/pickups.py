"""Streaming jobs for pickup appointments and missed-pickup alerts."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, expr, lead, timestamp_micros, to_date

from careledger.cohorts.appointments import MIN_DAYS_LATE
from careledger.cohorts.pickups import pickup_window
from careledger.functions.dates import DateLike, as_date, day, epoch_micros
from careledger.functions.logic import (
    all_not_null,
    matches_concept,
    holds,
    is_live,
    is_encounter_type,
)
from careledger.operators.grouping import union_all
from careledger.operators.lookups import Lookup
from careledger.operators.pushdown import prefilter_by_keys
from careledger.scope import REGISTER_END
from careledger.sources.batch_tables import AppendTable, KeyedTable, by_range
from careledger.sources.database import Database, Source, open_database
from careledger.sources.delivery import resolve_output_folder
from careledger.sources.schemas import SCHEMAS
from careledger.streaming.runner import (
    append_watermarked,
    read_table_stream,
    for_each_batch,
    deduplicate_within_batches,
)
from careledger.vocabulary import Vocabulary

logger = logging.getLogger(__name__)

# An observation joins to its encounter only if it was created within a week after the encounter was created.
ANSWER_DELAY_HOURS = 168

# Watermarks start at the Unix epoch, so rows up to 1970 would be dropped as late. Shift event times by 2,000 years.
_TIMESTAMP_OFFSET_MICROS = 2000 * 366 * 24 * 3_600_000_000


def stream_pickup_appointments(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
    disorder: str = "1 day",
) -> DataFrame:
    """Join the streams of pickup encounters and next-pickup observations, and append the result to ``appointments``.

    Both tables should arrive in ``date_created`` order, within the watermark delay ``disorder``. This lets the join
    evict a pickup a week after its creation, which keeps the state small. Late rows are not lost: the run logs a
    warning, reprocesses the encounters referenced by their micro-batch, and backfills the missing rows into
    ``recovered_appointments``. The full tables are joined only after an interrupted run. Returns all stored
    appointments.
    """
    db = open_database(spark, source, "encounter", "obs")
    folder = resolve_output_folder(db, output, "stream_pickup_appointments")
    streams = (
        read_table_stream(db, name, files_per_batch, note_files=True)
        for name in ("encounter", "obs")
    )
    appointments = _appointments(*streams, db.codes, disorder)
    join_keys = ["encounter_id", "due_at"]
    recovered_table = AppendTable(
        spark,
        folder / "recovered_appointments",
        appointments.schema,
        by_range("encounter_id"),
    )

    # An interrupted run loses its list of late files, so the next run must assume that any row may have been late.
    status_file = folder / "_status"
    interrupted = status_file.exists() and status_file.read_text() != "complete"
    status_file.write_text("running")
    streamed_df, late_files = append_watermarked(appointments, folder, "appointments")
    if late_files or interrupted:
        logger.warning(
            "recovering, as %s",
            "the last call was stopped" if interrupted else "some rows came too late",
        )
        refreshed_db = db.replace(encounter=db.path("encounter"), obs=db.path("obs"))
        tables = (
            refreshed_db.table("encounter"),
            refreshed_db.table("obs"),
            streamed_df.unionByName(recovered_table.read()),
        )
        encounters, obs, existing_df = (
            tables
            if interrupted
            else _filter_to_affected_encounters(db, late_files, tables)
        )
        missing_df = _appointments(encounters, obs, db.codes, disorder).join(
            existing_df, join_keys, "left_anti"
        )
        recovered_table.append(f"recovery-{recovered_table.n_batches}", missing_df)
    status_file.write_text("complete")
    # A duplicate observation that arrives on time can make the stream emit an appointment that was already recovered.
    return streamed_df.unionByName(
        recovered_table.read().join(streamed_df, join_keys, "left_anti")
    )


def _filter_to_affected_encounters(
    db: Database, files: dict[str, list[str]], tables: Iterable[DataFrame]
) -> list[DataFrame]:
    """Filter each table to the encounters that have a pickup or a next-pickup observation in ``files``."""
    predicates = {
        "encounter": is_encounter_type(db.codes.pickup_type),
        "obs": matches_concept(db.codes.next_pickup),
    }
    dfs_by_table = {
        name: db.spark.read.schema(SCHEMAS[name]).parquet(*paths)
        for name, paths in files.items()
        if paths
    }
    affected_ids = union_all(
        df.filter(predicates[name]).select("encounter_id")
        for name, df in dfs_by_table.items()
    )
    id_lookup = Lookup.of(affected_ids.dropna().distinct(), ["encounter_id"])
    return [
        id_lookup.join_to_few(prefilter_by_keys(table, id_lookup.rows), "left_semi")
        for table in tables
    ]


def _appointments(
    encounters: DataFrame, obs: DataFrame, codes: Vocabulary, disorder: str
) -> DataFrame:
    """Join each pickup to its distinct next-pickup dates. The inputs are either both streaming or both static."""

    def with_watermark(df: DataFrame, event_time_col: str) -> DataFrame:
        # A watermark needs an instant. Treat local time as UTC so DST changes don't affect the one-week join window.
        event_time = timestamp_micros(
            epoch_micros("date_created") + _TIMESTAMP_OFFSET_MICROS
        )
        return (
            df.withColumn(event_time_col, event_time)
            .drop("date_created")
            .withWatermark(event_time_col, disorder)
        )

    pickup_encounters = encounters.filter(
        is_live() & is_encounter_type(codes.pickup_type)
    )
    next_pickup_obs = obs.filter(
        is_live()
        & matches_concept(codes.next_pickup)
        & all_not_null("encounter_id", "value_datetime")
    ).select(
        col("encounter_id").alias("form_id"),
        col("value_datetime").alias("due_at"),
        "date_created",
    )
    pickups = with_watermark(pickup_encounters, "form_typed_at")
    due_dates = with_watermark(
        deduplicate_within_batches(next_pickup_obs), "answer_typed_at"
    )
    created_at = col("form_typed_at")
    in_join_window = col("answer_typed_at").between(
        created_at, created_at + expr(f"INTERVAL {ANSWER_DELAY_HOURS} HOURS")
    )
    return (
        pickups.join(
            due_dates, (col("encounter_id") == col("form_id")) & in_join_window
        )
        .select(
            "encounter_id",
            "due_at",
            "patient_id",
            "location_id",
            "encounter_datetime",
            created_at,
        )
        .dropDuplicates(["encounter_id", "due_at", "form_typed_at"])
        .drop("form_typed_at")
        .withColumnRenamed("encounter_datetime", "picked_up_at")
    )


def stream_missed_pickup_alerts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
    as_of: DateLike = REGISTER_END,
) -> DataFrame:
    """Incrementally update and return the ``alerts`` table of patients at least four days overdue for a pickup.

    A late-arriving record can correct an alert, or retract it by showing that the patient returned. The full pickup
    history is therefore stored, and each micro-batch recomputes the alerts of the patients it contains. Alerts also
    become due as time passes, so a run with a different ``as_of`` date first recomputes them for all patients.
    """
    db = open_database(spark, source, "obs")
    folder = resolve_output_folder(db, output, "stream_missed_pickup_alerts")
    due_dates = (
        read_table_stream(db, "obs", files_per_batch)
        .filter(is_live() & matches_concept(db.codes.next_pickup))
        .select(
            col("person_id").alias("patient_id"),
            to_date("obs_datetime").alias("pickup_day"),
            to_date("value_datetime").alias("due_day"),
        )
    )
    key_cols = ["patient_id", "pickup_day"]
    partitioning = by_range("patient_id", 2**16)
    pickup_days = KeyedTable(
        spark,
        folder / "pickup_days",
        due_dates.schema,
        key_cols,
        partitioning,
        precedence=["due_day"],
    )
    alerts = KeyedTable(
        spark,
        folder / "alerts",
        _alerts(pickup_days.read(), as_of).schema,
        key_cols,
        partitioning,
    )

    as_of_file = folder / "_as_of"
    as_of_iso = as_date(as_of).isoformat()
    if as_of_file.exists() and as_of_file.read_text() != as_of_iso:
        as_of_file.write_text("changing")
        alerts.replace(
            f"as-of-{as_of_iso}-{alerts.versions.n_batches}",
            _alerts(pickup_days.read(), as_of),
        )
    as_of_file.write_text(as_of_iso)

    def write_batch(batch_label: str, batch_df: DataFrame) -> None:
        pickup_days.upsert(
            batch_label,
            batch_df.groupBy(*key_cols).agg(F.max("due_day").alias("due_day")),
        )
        affected_patients = pickup_days.versions.read_batch(batch_label).select(
            "patient_id"
        )
        alerts.replace(
            batch_label,
            _alerts(pickup_days.read(within=affected_patients), as_of),
            within=affected_patients,
        )

    for_each_batch(due_dates, folder, write_batch)
    return alerts.read()


def _alerts(days: DataFrame, as_of: DateLike) -> DataFrame:
    alert_day = date_add("due_day", MIN_DAYS_LATE)
    candidates = days.withColumns(
        {
            "alert_day": alert_day,
            "returned_on": lead("pickup_day").over(pickup_window()),
        }
    )
    returned_before_alert = holds(col("returned_on") < alert_day)
    return candidates.filter(
        (col("due_day") > col("pickup_day"))
        & (alert_day <= day(as_of))
        & ~returned_before_alert
    )
