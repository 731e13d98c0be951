"""Repair observations: cascade voids, deduplicate, and reassign those that encounter deduplication would lose."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from careledger.functions.logic import is_live
from careledger.operators.grouping import (
    count_by,
    find_duplicate_groups,
    last_per_key,
    stack_tables,
)
from careledger.operators.key_filter import KeyFilter
from careledger.operators.lookups import Lookup
from careledger.operators.sequences import Ordering
from careledger.operators.skew import find_hot_keys
from careledger.repair.encounters import FORM_TABLES, find_repairable_duplicates
from careledger.sources.database import Source, open_database
from careledger.sources.delivery import deliver
from careledger.sources.schemas import SCHEMAS
from careledger.sources.scratch import materialize


def cascade_void(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Void the live observations of voided encounters, which would otherwise still appear in reports.

    Writes ``voided_encounters`` and the full repaired ``obs`` table. Returns each affected encounter with the number
    of rows voided and the number of distinct concepts among them.
    """
    db = open_database(spark, source, *FORM_TABLES)
    encounter_cols = ["encounter_id", "patient_id", "encounter_type", "location_id"]
    with deliver(db, FORM_TABLES, output, "cascade_void") as writer:
        voided = writer.write(
            "voided_encounters",
            db.table("encounter").filter(~is_live()).select(*encounter_cols),
        )
        updates = Lookup.stored(voided.withColumn("_new", lit(1)), ["encounter_id"])
        writer.write("obs", _update_live(db.table("obs"), "voided", updates))

    orphaned_obs = updates.join_to_few(
        db.live("obs").select("encounter_id", "concept_id"), "inner"
    )
    concept_counts = count_by(orphaned_obs, [*encounter_cols, "concept_id"], "n_voided")
    return concept_counts.groupBy(*encounter_cols).agg(
        F.sum("n_voided").alias("n_voided"), count("*").alias("n_concepts")
    )


def dedup_observations(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Void duplicate observations within each encounter, keeping the most recently created.

    Different values for the same concept are all kept. Writes the full repaired ``obs`` table. Returns the newly voided
    and remaining live row counts for each encounter and concept that had duplicates.
    """
    db = open_database(spark, source, "obs")
    with deliver(db, ["obs"], output, "dedup_observations") as writer:
        repaired = writer.write("obs", void_duplicate_obs(db.table("obs")))

    keys = ["encounter_id", "concept_id"]
    stacked = stack_tables(
        {"before": db.table("obs").filter(~is_live()), "after": repaired},
        *keys,
        "voided",
    ).dropna()
    voided_before, voided_after = (
        count_if(~is_live() & (col("table_name") == version))
        for version in ("before", "after")
    )
    stacked = KeyFilter.of(repaired.filter(~is_live()).select(*keys)).narrow(stacked)
    counts = stacked.groupBy(*keys).agg(
        (voided_after - voided_before).alias("n_voided"),
        count_if(is_live()).alias("n_kept"),
    )
    return counts.filter(col("n_voided") > 0)


def rescue_lost_answers(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Reassign observations that exist only on superseded duplicates to the surviving encounter.

    Run this before voiding the duplicates. A concept missing from the survivor is taken from the last-entered duplicate
    that has it. The survivor's own values are never overwritten. Writes the full ``obs`` table and ``rescued_answers``,
    and returns the latter.
    """
    db = open_database(spark, source, *FORM_TABLES)
    live_obs = db.live("obs")
    keys = ["encounter_id", "concept_id"]
    duplicates = find_repairable_duplicates(
        db.table("encounter"), db.codes.deduplicated_types
    )
    survivors = Lookup.of(
        duplicates.select("encounter_id", col("highest_id").alias("survivor_id")),
        ["encounter_id"],
    )
    candidate_obs = survivors.join_to_few(live_obs.select(*keys), "inner")
    counts = count_by(
        candidate_obs, ["survivor_id", "concept_id", "encounter_id"], "n_moved"
    )
    latest = last_per_key(counts, ["survivor_id", "concept_id"], ["encounter_id"])
    with deliver(db, FORM_TABLES, output, "rescue_lost_answers") as writer:
        reassigned = writer.write(
            "rescued_answers", latest.filter(col("encounter_id") != col("survivor_id"))
        )
        updates = Lookup.stored(
            reassigned.withColumnRenamed("survivor_id", "_new"), keys
        )
        writer.write("obs", _update_live(db.table("obs"), "encounter_id", updates))
    return reassigned


def void_duplicate_obs(obs: DataFrame) -> DataFrame:
    """Return all rows, voiding each live row of an encounter that a later row duplicates on all declared columns.

    Candidates are found by hashing those columns. Only rows that share a hash are shuffled and compared exactly.
    """
    dedup_keys = [
        name for name in SCHEMAS["obs"].names if name not in ("voided", "date_created")
    ]
    hashed = obs.withColumn(
        "_answer",
        when(is_live() & col("encounter_id").isNotNull(), xxhash64(*dedup_keys)),
    )
    duplicate_hashes = Lookup.of(
        find_duplicate_groups(hashed.dropna(subset="_answer"), ["_answer"]).select(
            "_answer"
        ),
        ["_answer"],
    )
    # The table has no primary key. The scan position lets even a huge group of identical rows be split into blocks.
    candidates = duplicate_hashes.join_to_few(hashed, "left_semi").withColumn(
        "_position", monotonically_increasing_id()
    )
    candidates = materialize(candidates)
    creation_order = Ordering(
        dedup_keys,
        ["date_created", "_position"],
        find_hot_keys(candidates, ["encounter_id"]),
    )
    flagged = creation_order.with_next(candidates, "_repeat", "date_created")
    deduplicated = flagged.withColumn(
        "voided", col("_repeat").isNotNull().cast("int")
    ).select(*obs.columns)
    return deduplicated.unionByName(
        duplicate_hashes.join_to_few(hashed, "left_anti").drop("_answer")
    )


def _update_live(obs: DataFrame, column: str, updates: Lookup) -> DataFrame:
    """Return all rows, with ``column`` set to ``_new`` on the live rows that match ``updates``."""
    joined = replace(
        updates, rows=updates.rows.select(*updates.keys, "_new")
    ).join_to_few(obs, "left")
    return joined.withColumn(
        column, coalesce(when(is_live(), col("_new")), column)
    ).select(*obs.columns)
