"""Deduplicate patient numbers so each is unique among non-voided rows, as required for a data handover."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    format_string,
    lit,
    regexp_extract,
    struct,
    when,
)

from careledger.cohorts.demographics import get_patient_numbers
from careledger.functions.dates import DateLike, timestamp_literal
from careledger.functions.text import normalize_for_comparison, has_nonzero_digit
from careledger.identity.clusters import (
    MERGE_TABLES,
    apply_patient_merges,
    write_merged,
)
from careledger.operators.lookups import Lookup
from careledger.operators.sequences import Ordering
from careledger.operators.skew import NO_HOT_KEYS, find_hot_keys
from careledger.sources.database import Database, Source, open_database
from careledger.sources.delivery import deliver
from careledger.sources.scratch import materialize

_ROW_ID_COLUMN = "patient_identifier_id"


def resolve_shared_identifiers(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    issued_at: DateLike | None = None,
) -> DataFrame:
    """Merge duplicate patients, void duplicate patient numbers, and issue new numbers to patients left without one.

    Records are merged as in :func:`merge_duplicate_patients`, and their identifiers are reassigned. Each non-voided row
    with a duplicated number then gets an ``action``. A ``placeholder`` is voided. Otherwise the oldest row is ``kept``,
    and the others are voided as a ``repeat`` (same patient) or a ``clash`` (different patient).

    New numbers have the form ``R1-1``, ``R1-2`` and so on, in the first unused series. They are dated ``issued_at``,
    which defaults to now. Writes all six tables in full, plus ``merged_patients``, ``new_numbers`` and
    ``number_changes``. Returns ``number_changes``, which is used to correct the paper files.
    """
    db = open_database(spark, source, *MERGE_TABLES)
    with deliver(
        db, MERGE_TABLES, output, "resolve_shared_identifiers", issued_at
    ) as delivery:
        identifiers = apply_patient_merges(
            db, "patient_identifier", write_merged(delivery, db)
        )
        classified = materialize(
            _with_actions(get_patient_numbers(identifiers, db.codes))
        )
        is_voided = coalesce(col("action") != "kept", lit(False))
        patients_without_number = (
            classified.groupBy("patient_id")
            .agg(F.min(is_voided).alias("all"))
            .filter("all")
            .select("patient_id")
        )
        # Write the new numbers before using them so that a restart issues the same ones.
        issued = delivery.write(
            "new_numbers",
            _build_new_identifiers(
                db, materialize(patients_without_number), issued_at or datetime.now()
            ),
        )

        voided_lookup = Lookup.of(
            classified.filter(is_voided).select(
                _ROW_ID_COLUMN, lit(1).alias("_voided")
            ),
            [_ROW_ID_COLUMN],
        )
        flagged = voided_lookup.join_to_few(identifiers, "left", hot=NO_HOT_KEYS)
        updated = flagged.withColumn("voided", coalesce("_voided", "voided")).select(
            *identifiers.columns
        )
        delivery.write(
            "patient_identifier", updated.unionByName(issued, allowMissingColumns=True)
        )

        issued_lookup = Lookup.stored(
            issued.select("patient_id", col("identifier").alias("new_identifier")),
            ["patient_id"],
        )
        changes = issued_lookup.join_to(classified.dropna(subset="action"), "left")
        is_reissued = col("new_identifier").isNotNull().alias("reissued")
        return delivery.write(
            "number_changes",
            changes.select(*classified.columns, is_reissued, "new_identifier"),
        )


def _with_actions(numbers: DataFrame) -> DataFrame:
    """Return all patient number rows with an ``action`` column, which is null for unique numbers."""
    numbers = materialize(numbers.select(_ROW_ID_COLUMN, "patient_id", "identifier"))
    duplicates_lookup = Lookup.of_repeats(
        numbers,
        ["identifier"],
        F.min(struct(_ROW_ID_COLUMN, "patient_id")).alias("oldest"),
    )
    action = (
        when(col("oldest").isNull(), None)
        .when(~has_nonzero_digit("identifier"), "placeholder")
        .when(col(_ROW_ID_COLUMN) == col(f"oldest.{_ROW_ID_COLUMN}"), "kept")
        .when(col("patient_id") == col("oldest.patient_id"), "repeat")
        .otherwise("clash")
    )
    return duplicates_lookup.join_to_few(numbers, "left").select(
        *numbers.columns, action.alias("action")
    )


def _build_new_identifiers(
    db: Database, patients: DataFrame, issued_at: DateLike
) -> DataFrame:
    existing = db.table("patient_identifier")
    max_id = existing.agg(coalesce(F.max(_ROW_ID_COLUMN), lit(0))).first()[0]
    single_group = patients.withColumn("queue", lit(0))
    numbered = Ordering(
        ["queue"], ["patient_id"], find_hot_keys(single_group, ["queue"])
    ).with_row_number(single_group, "serial")
    return numbered.select(
        (col("serial").cast("long") + max_id).alias(_ROW_ID_COLUMN),
        "patient_id",
        format_string(f"R{_find_unused_series(existing)}-%d", "serial").alias(
            "identifier"
        ),
        lit(db.codes.patient_number_type).alias("identifier_type"),
        lit(0).alias("voided"),
        timestamp_literal(issued_at).alias("date_created"),
    )


def _find_unused_series(identifiers: DataFrame) -> int:
    """Return the lowest series number not used by an identifier of any type, including voided ones."""
    series = (
        regexp_extract(normalize_for_comparison("identifier"), "^R([0-9]{1,18})-", 1)
        .try_cast("long")
        .alias("series")
    )
    used_series = identifiers.select(
        coalesce(series, lit(0)).alias("series")
    ).distinct()
    candidates = used_series.select(
        explode(array(lit(1), col("series") + 1)).alias("series")
    )
    return (
        candidates.join(used_series, "series", "left_anti")
        .agg(coalesce(F.min("series"), lit(1)))
        .first()[0]
    )
