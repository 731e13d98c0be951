"""Detect likely duplicate patients by birth date and fuzzy name matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, length

from careledger.cohorts.demographics import get_first_live_names, get_live_patients
from careledger.functions.text import to_ascii_letters
from careledger.operators.similarity import find_similar_pairs
from careledger.sources.database import Source, open_database

# Shorter names produce too many false positives at an edit distance of two.
MIN_NAME_LETTERS = 4


def similar_patients(
    spark: SparkSession, source: Source, max_edits: int = 2
) -> DataFrame:
    """Return all pairs of non-voided patients with the same birth date and names within edit distance ``max_edits``.

    Given and family names are concatenated and compared ignoring case, accents, spaces and punctuation. The search
    is exact, even for 1 January, which is skewed because it is the placeholder for unknown birthdays.
    """
    db = open_database(spark, source, "patient", "person_name")
    patients_with_names = get_live_patients(db).join(
        get_first_live_names(db, ("given_name", "family_name")), "patient_id"
    )
    records = patients_with_names.select(
        col("patient_id").alias("id"),
        col("birthdate").alias("block"),
        to_ascii_letters(concat_ws("", "given_name", "family_name")).alias("word"),
    )
    pairs = find_similar_pairs(
        records.filter(length("word") >= MIN_NAME_LETTERS), max_edits
    )
    return pairs.toDF("patient_id", "other_patient_id", "birthdate", "distance")
