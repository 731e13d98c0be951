"""Streaming data quality checks for invalid observations, duplicate encounters and patient identifier collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, min_by, when

from careledger.cohorts.demographics import get_patient_numbers
from careledger.functions.dates import epoch_micros, month_start
from careledger.functions.logic import any_of, is_live, is_encounter_type
from careledger.operators.grouping import count_by, find_duplicate_groups, top_per_key
from careledger.operators.key_filter import KeyFilter
from careledger.repair.encounters import ENCOUNTER_DEDUP_KEYS
from careledger.scope import LATE_ENTRY_DAYS
from careledger.sources.batch_tables import (
    AppendTable,
    KeyedTable,
    by_hash,
    by_quarter,
    by_range,
)
from careledger.sources.database import Source, open_database
from careledger.sources.delivery import resolve_output_folder
from careledger.sources.parallel import run_concurrently
from careledger.sources.schemas import ANSWER_COLUMNS
from careledger.streaming.runner import (
    append_to_table,
    read_table_stream,
    for_each_batch,
)


def stream_ingest_obs(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append valid incoming observations to ``obs`` unchanged, and invalid ones to ``quarantine`` with a reason.

    An observation is invalid if it has no value (``no_value``) or is dated after its entry date (``future``).
    Valid observations are ``late`` if entered more than 30 days after their date, otherwise ``on_time``. Returns
    cumulative row counts by month and outcome.
    """
    db = open_database(spark, source, "obs")
    folder = resolve_output_folder(db, output, "stream_ingest_obs")
    obs = read_table_stream(db, "obs", files_per_batch)
    outcome = _intake_outcome()
    is_valid = outcome.isin("on_time", "late")
    accepted, quarantined = run_concurrently(
        spark,
        lambda: append_to_table(obs.filter(is_valid), folder, "obs"),
        lambda: append_to_table(
            obs.filter(~is_valid).withColumn("outcome", outcome), folder, "quarantine"
        ),
    )
    written = accepted.withColumn("outcome", outcome).unionByName(quarantined)
    return count_by(
        written, [month_start("obs_datetime").alias("obs_month"), "outcome"], "n_rows"
    )


def stream_void_duplicates(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update and return ``void_list``: pickups and home visits superseded by a duplicate with a higher ID.

    Duplicates can arrive years apart in any order, so each key's surviving record is retained in a table indefinitely.
    """
    db = open_database(spark, source, "encounter")
    folder = resolve_output_folder(db, output, "stream_void_duplicates")
    encounters = (
        read_table_stream(db, "encounter", files_per_batch)
        .filter(
            is_live()
            & is_encounter_type(*db.codes.deduplicated_types)
            & col("encounter_datetime").isNotNull()
        )
        .select("encounter_id", *ENCOUNTER_DEDUP_KEYS)
    )
    void_list = AppendTable(
        spark,
        folder / "void_list",
        encounters.schema,
        by_range("encounter_id"),
        ["encounter_id"],
    )
    survivors = KeyedTable(
        spark,
        folder / "survivors",
        encounters.schema,
        ENCOUNTER_DEDUP_KEYS,
        by_quarter("encounter_datetime"),
    )

    def process_batch(label: str, batch_df: DataFrame) -> None:
        candidates = survivors.read(
            within=batch_df.select(*ENCOUNTER_DEDUP_KEYS)
        ).unionByName(batch_df)
        new_survivors = candidates.groupBy(*ENCOUNTER_DEDUP_KEYS).agg(
            F.max("encounter_id").alias("encounter_id")
        )
        duplicates = candidates.join(new_survivors, "encounter_id", "left_anti")
        # A stored survivor is never on the void list, but a redelivered encounter may already be.
        if void_list.n_batches:
            already_listed = KeyFilter.of(batch_df.select("encounter_id")).narrow(
                void_list.read_near(batch_df)
            )
            duplicates = duplicates.join(already_listed, "encounter_id", "left_anti")
        # Write the duplicates first: a replay after a failure between the writes must still see the old survivors.
        void_list.append(label, duplicates.distinct())
        survivors.upsert(label, new_survivors)

    for_each_batch(encounters, folder, process_batch)
    return void_list.read()


def stream_identifier_collisions(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update and return ``collisions``: patient identifiers assigned to two or more patients.

    Each row has the patient count, the first patient assigned the identifier, and the time of the second assignment.
    Assignments are ordered by entry time, not arrival time.
    """
    db = open_database(spark, source, "patient_identifier")
    folder = resolve_output_folder(db, output, "stream_identifier_collisions")
    identifiers = get_patient_numbers(
        read_table_stream(db, "patient_identifier", files_per_batch), db.codes
    )
    assignments = identifiers.select(
        "identifier", "patient_id", col("date_created").alias("held_since")
    )
    keys = ["identifier", "patient_id"]
    partition = by_hash("identifier")
    holders = KeyedTable(
        spark,
        folder / "holders",
        assignments.schema,
        keys,
        partition,
        [-epoch_micros("held_since")],
    )
    collisions = KeyedTable(
        spark,
        folder / "collisions",
        _find_identifier_collisions(holders.read()).schema,
        ["identifier"],
        partition,
    )

    def process_batch(label: str, batch_df: DataFrame) -> None:
        holders.upsert(
            label, batch_df.groupBy(*keys).agg(F.min("held_since").alias("held_since"))
        )
        collisions.upsert(
            label,
            _find_identifier_collisions(
                holders.read(within=batch_df.select("identifier"))
            ),
        )

    for_each_batch(assignments, folder, process_batch)
    return collisions.read()


def _intake_outcome() -> Column:
    delay_days = datediff("date_created", "obs_datetime")
    return (
        when(~any_of(col(name).isNotNull() for name in ANSWER_COLUMNS), "no_value")
        .when(delay_days < 0, "future")
        .when(delay_days > LATE_ENTRY_DAYS, "late")
        .otherwise("on_time")
    )


def _find_identifier_collisions(holders: DataFrame) -> DataFrame:
    """Find shared identifiers. Placeholder values can cause skew, so ranking keeps just each one's first two holders."""
    first_two = top_per_key(
        holders, ["identifier"], ["held_since", "patient_id"], 2, rank="place"
    )
    first_collisions = first_two.groupBy("identifier").agg(
        min_by("patient_id", "place").alias("first_patient_id"),
        F.max("held_since").alias("collided_at"),
    )
    shared_identifiers = find_duplicate_groups(
        holders, ["identifier"]
    ).withColumnRenamed("group_size", "n_patients")
    return shared_identifiers.join(first_collisions, "identifier")
