"""Deduplicate encounters by voiding the duplicates and their observations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from careledger.functions.logic import is_live, is_encounter_type
from careledger.operators.grouping import count_by, find_duplicate_groups
from careledger.operators.key_filter import KeyFilter
from careledger.operators.lookups import Lookup
from careledger.operators.skew import NO_HOT_KEYS, HotKeys, find_hot_keys, lookup_join
from careledger.sources.database import Database, Source, open_database
from careledger.sources.delivery import deliver

# Live encounters that match on these columns are duplicates, even if their facilities differ.
ENCOUNTER_DEDUP_KEYS = ("patient_id", "encounter_type", "encounter_datetime")
FORM_TABLES = ("encounter", "obs")


def dedup_pharmacy(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Void duplicate drug pickups. See :func:`dedup_encounters`."""
    db = open_database(spark, source, *FORM_TABLES)
    return dedup_encounters(spark, db, db.codes.pickup_type, output)


def dedup_tracing(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Void duplicate tracing home visits. See :func:`dedup_encounters`."""
    db = open_database(spark, source, *FORM_TABLES)
    return dedup_encounters(spark, db, db.codes.tracing_type, output)


def dedup_encounters(
    spark: SparkSession, source: Source, encounter_type: int, output: str | None = None
) -> DataFrame:
    """Deduplicate encounters of one type, keeping the last entered and voiding the rest with their observations.

    Writes ``voided_encounters``, the full repaired ``encounter`` and ``obs`` tables, and ``remaining_duplicates``:
    groups with a null timestamp, which may be distinct encounters and are left unchanged.

    Returns every encounter of the type after the repair, with its live observation count and, if this run voided it,
    ``superseded_by``.
    """
    db = open_database(spark, source, *FORM_TABLES)
    with deliver(db, FORM_TABLES, output, "dedup_encounters", encounter_type) as writer:
        voided = writer.write(
            "voided_encounters",
            find_superseded_duplicates(db.table("encounter"), [encounter_type]),
        )
        repaired = writer.write_all(void_forms(db, voided))
        writer.write(
            "remaining_duplicates",
            duplicate_forms(repaired["encounter"], [encounter_type]),
        )

    encounters = repaired["encounter"].filter(is_encounter_type(encounter_type))
    live_obs = repaired["obs"].filter(is_live())
    if not db.is_small("obs"):
        live_obs = KeyFilter.of(encounters.select("encounter_id")).narrow(live_obs)
    return (
        encounters.select("encounter_id", "patient_id", "encounter_datetime", "voided")
        .join(voided.select("encounter_id", "superseded_by"), "encounter_id", "left")
        .join(count_by(live_obs, ["encounter_id"], "live_obs"), "encounter_id", "left")
        .fillna({"live_obs": 0})
    )


def duplicate_forms(
    encounters: DataFrame,
    encounter_types: Sequence[int],
    database_keys: Sequence[str] = (),
) -> DataFrame:
    """Return each (patient, type, timestamp) with multiple live encounters and its ``group_size``. Null keys match."""
    return find_duplicate_groups(
        encounters.filter(is_live() & is_encounter_type(*encounter_types)),
        [*database_keys, *ENCOUNTER_DEDUP_KEYS],
    )


def find_duplicate_encounters(
    encounters: DataFrame, database_keys: Sequence[str] = ()
) -> DataFrame:
    """Return live encounters duplicated on patient, type and timestamp, with ``group_size`` and ``highest_id``.

    ``database_keys`` lists the columns that identify the source database when several are repaired together.
    """
    keys = [*database_keys, *ENCOUNTER_DEDUP_KEYS]
    live_encounters = encounters.filter(is_live()).select(
        "encounter_id", *keys, "location_id"
    )
    groups = find_duplicate_groups(
        live_encounters, keys, F.max("encounter_id").alias("highest_id")
    )
    return lookup_join(live_encounters, groups, keys, "inner", match_nulls=True)


def find_repairable_duplicates(
    encounters: DataFrame,
    encounter_types: Sequence[int],
    database_keys: Sequence[str] = (),
) -> DataFrame:
    """Run :func:`find_duplicate_encounters` on timestamped encounters of these types. A repair keeps ``highest_id``."""
    return find_duplicate_encounters(
        encounters.filter(
            is_encounter_type(*encounter_types) & col("encounter_datetime").isNotNull()
        ),
        database_keys,
    )


def find_superseded_duplicates(
    encounters: DataFrame,
    encounter_types: Sequence[int],
    database_keys: Sequence[str] = (),
) -> DataFrame:
    """Return the encounters to void, each with the surviving encounter's ID as ``superseded_by``."""
    superseded = find_repairable_duplicates(
        encounters, encounter_types, database_keys
    ).filter(col("encounter_id") < col("highest_id"))
    return superseded.drop("group_size").withColumnRenamed(
        "highest_id", "superseded_by"
    )


def void_forms(
    db: Database, encounters_to_void: DataFrame, database_keys: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Return ``encounter`` and ``obs`` with a materialized list of encounters and all their observations voided."""
    ids = void_list(encounters_to_void, database_keys)
    return {
        "encounter": void_by_encounter_ids(db.table("encounter"), ids, NO_HOT_KEYS),
        "obs": void_by_encounter_ids(db.table("obs"), ids),
    }


def void_list(
    encounters_to_void: DataFrame, database_keys: Sequence[str] = ()
) -> Lookup:
    """Build the lookup for :func:`void_by_encounter_ids` from a materialized DataFrame with one row per encounter."""
    keys = [*database_keys, "encounter_id"]
    return Lookup.stored(
        encounters_to_void.select(*keys, lit(1).alias("_void")), keys
    ).hashed_if_large()


def void_by_encounter_ids(
    df: DataFrame, ids: Lookup, hot: HotKeys | None = None
) -> DataFrame:
    """Set ``voided`` on rows whose encounter is in ``ids``. Other rows pass through without a shuffle."""
    if hot is None and not ids.is_small:
        # Detecting hot keys after the lookup's Bloom filter would send the filter through the driver again.
        hot = find_hot_keys(df.dropna(subset="encounter_id"), ids.keys)
    joined = ids.join_to_few(df, "left", hot=hot)
    return joined.withColumn("voided", coalesce("_void", "voided")).select(*df.columns)
