"""Audits of duplicate encounters and patient identifiers, and of the impact of deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    to_date,
    when,
)

from careledger.cohorts.appointments import (
    MAX_DAYS_LATE,
    MIN_DAYS_LATE,
    PICKUP_KEY,
    get_due_dates,
)
from careledger.cohorts.demographics import get_patient_numbers
from careledger.cohorts.forms import PATIENT_FACILITY_KEY, filter_live_patients
from careledger.cohorts.pickups import get_pickups
from careledger.functions.dates import DateLike, is_within_days_before
from careledger.functions.logic import holds, is_encounter_type
from careledger.operators.grouping import count_by
from careledger.operators.lookups import Lookup
from careledger.operators.skew import find_hot_keys, lookup_join
from careledger.repair.encounters import (
    FORM_TABLES,
    find_repairable_duplicates,
    find_duplicate_encounters,
    find_superseded_duplicates,
)
from careledger.scope import CALL_LIST_END, Scope
from careledger.sources.database import Source, open_database
from careledger.sources.delivery import deliver
from careledger.sources.schemas import ANSWER_COLUMNS


def duplicate_members(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """List live encounters of any type with the same patient, type and timestamp, for review before voiding.

    ``keep_id`` is the encounter that deduplication would keep. It is null for groups with a null timestamp, which
    repairs skip. Writes and returns the list, and also writes a ``summary`` with the group count (0 on clean data).
    """
    db = open_database(spark, source, "encounter")
    keep_id = when(col("encounter_datetime").isNotNull(), col("highest_id"))
    with deliver(db, ["encounter"], output, "duplicate_members") as delivery:
        duplicates = find_duplicate_encounters(db.table("encounter")).withColumn(
            "keep_id", keep_id
        )
        members = delivery.write("duplicate_members", duplicates)
        n_groups = count_if(col("encounter_id") == col("highest_id"))
        delivery.write(
            "summary",
            members.agg(n_groups.alias("n_groups"), count("*").alias("n_encounters")),
        )
    return members.drop("highest_id")


def same_day_duplicates(spark: SparkSession, source: Source) -> DataFrame:
    """Find likely same-day duplicate pickups and home visits, which exact-timestamp deduplication misses."""
    db = open_database(spark, source)
    encounter_time = col("encounter_datetime")
    keys = ["patient_id", "encounter_type", "location_id"]
    encounters = db.live("encounter").filter(
        is_encounter_type(*db.codes.deduplicated_types) & encounter_time.isNotNull()
    )
    daily_stats = encounters.groupBy(
        *keys, to_date(encounter_time).alias("encounter_day")
    ).agg(
        count("*").alias("n_encounters"),
        count_distinct(encounter_time).alias("n_times"),
        F.min(encounter_time).alias("first_at"),
        F.max(encounter_time).alias("last_at"),
        F.max("encounter_id").alias("keep_id"),
    )
    return daily_stats.filter(col("n_times") >= 2)


def duplicate_identifiers(spark: SparkSession, source: Source) -> DataFrame:
    """List the patients assigned to each patient number that appears in multiple rows.

    ``n_patients`` distinguishes duplicate rows for one patient from a number shared by different patients.
    """
    db = open_database(spark, source)
    identifiers = get_patient_numbers(db.table("patient_identifier"), db.codes)
    patient_counts = count_by(identifiers, ["identifier", "patient_id"], "own_rows")
    totals = patient_counts.groupBy("identifier").agg(
        F.sum("own_rows").alias("n_rows"), count("*").alias("n_patients")
    )
    duplicates = totals.filter(col("n_rows") >= 2)
    return lookup_join(
        patient_counts,
        duplicates,
        ["identifier"],
        "inner",
        hot=find_hot_keys(identifiers, ["identifier"]),
    )


def dedup_lost_observations(spark: SparkSession, source: Source) -> DataFrame:
    """Find answers that deduplication would lose because they exist only on a superseded encounter.

    Returns one row per surviving encounter and question. ``kind`` is ``conflict`` if the surviving encounter has a
    different answer to that question, and ``missing`` if it has none.
    """
    db = open_database(spark, source, *FORM_TABLES)
    duplicates = find_repairable_duplicates(
        db.table("encounter"), db.codes.deduplicated_types
    ).select("encounter_id", "patient_id", col("highest_id").alias("survivor_id"))
    obs = db.live("obs").select("encounter_id", "concept_id", *ANSWER_COLUMNS)
    question_keys = ["survivor_id", "concept_id", "patient_id"]
    answers = (
        Lookup.of(duplicates, ["encounter_id"])
        .join_to_few(obs, "inner")
        .groupBy(*question_keys, *ANSWER_COLUMNS)
        .agg(F.max(col("encounter_id") == col("survivor_id")).alias("survives"))
    )
    questions = answers.groupBy(*question_keys).agg(
        count_if(~col("survives")).alias("n_lost"),
        when(F.max("survives"), "conflict").otherwise("missing").alias("kind"),
    )
    return questions.filter(col("n_lost") > 0)


def repair_impact(
    spark: SparkSession, source: Source, end: DateLike = CALL_LIST_END
) -> DataFrame:
    """Compare each patient's due date and late status as of ``end``, before and after deduplicating pickups.

    A duplicate may be the only record with a due date, or the patient's only pickup at that facility. Programme exits
    are ignored.
    """
    db = open_database(spark, source, "patient", *FORM_TABLES)
    scope = Scope(end=end)
    duplicates = find_superseded_duplicates(
        db.table("encounter"), [db.codes.pickup_type]
    )
    superseded = duplicates.select("encounter_id", "superseded_by")
    version_filters = {"before": lit(True), "after": col("superseded_by").isNull()}

    scoped_pickups = get_pickups(db).filter(
        scope.at_facility() & scope.by_end("encounter_datetime")
    )
    pickups = scoped_pickups.withColumnRenamed(
        "encounter_datetime", "picked_up_at"
    ).select(*PICKUP_KEY, "encounter_id")
    due_dates = get_due_dates(db).filter(
        scope.at_facility() & scope.by_end("picked_up_at")
    )
    combined = lookup_join(
        pickups.unionByName(due_dates, allowMissingColumns=True),
        superseded,
        ["encounter_id"],
        "left",
    )

    is_pickup = col("due_at").isNull()
    is_late = is_within_days_before("due_at", end, MIN_DAYS_LATE, MAX_DAYS_LATE)
    timestamp_aggs, patient_aggs = [], []
    for version, is_included in version_filters.items():
        timestamp_aggs += [
            F.max(when(is_included & is_pickup, col("picked_up_at"))).alias(
                f"pickup_{version}"
            ),
            F.max(when(is_included, col("due_at"))).alias(f"due_{version}"),
            F.max(holds(is_included & is_late)).alias(f"late_{version}"),
        ]
        patient_aggs += [
            max_by(f"due_{version}", f"pickup_{version}").alias(f"due_{version}"),
            holds(max_by(f"late_{version}", f"pickup_{version}")).alias(
                f"late_{version}"
            ),
        ]
    patients = (
        combined.groupBy(*PICKUP_KEY)
        .agg(*timestamp_aggs)
        .groupBy(*PATIENT_FACILITY_KEY)
        .agg(*patient_aggs)
    )
    patients_with_due_date = patients.dropna(
        how="all", subset=["due_before", "due_after"]
    )
    return filter_live_patients(db, patients_with_due_date).select(
        *PATIENT_FACILITY_KEY, "due_before", "due_after", "late_before", "late_after"
    )
