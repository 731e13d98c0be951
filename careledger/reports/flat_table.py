"""Denormalized encounter table that analysts can query without joining observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from careledger.cohorts.forms import Answer
from careledger.functions.logic import matches_concept, nan_to_null
from careledger.sources.database import Source, open_database
from careledger.sources.delivery import deliver

_TABLES = ("encounter", "obs")


def encounter_flat_table(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write one row per live encounter, with typed columns for dates, number of children, flags and observation count.

    If an encounter has multiple values for a concept, the latest appointment, earliest start and largest number are
    used. Overwrites and returns the ``encounter_flat`` table.
    """
    db = open_database(spark, source, *_TABLES)
    codes = db.codes
    values = (
        Answer("next_pickup", matches_concept(codes.next_pickup), "value_datetime"),
        Answer(
            "next_consultation",
            matches_concept(codes.next_consultation),
            "value_datetime",
        ),
        Answer(
            "recorded_start",
            matches_concept(codes.recorded_start),
            "value_datetime",
            F.min,
        ),
        Answer(
            "children", matches_concept(codes.children), nan_to_null("value_numeric")
        ),
    )
    is_pregnant = (
        matches_concept(codes.pregnant, codes.pregnant_yes)
        | matches_concept(codes.weeks_pregnant)
        | matches_concept(codes.pregnancy_date)
    )
    flags = (
        Answer(
            "starts_treatment", matches_concept(codes.treatment_plan, codes.plan_start)
        ),
        Answer("pregnant", is_pregnant),
        Answer(
            "accepts_contact", matches_concept(codes.accepts_contact, codes.contact_yes)
        ),
        Answer("in_care_book", matches_concept(codes.care_book, *codes.care_books)),
    )
    obs_by_encounter = db.live("obs").groupBy("encounter_id")
    answers = obs_by_encounter.agg(
        *(answer.aggregate() for answer in (*values, *flags)), count("*").alias("n_obs")
    )
    flat_table = (
        db.live("encounter")
        .select(
            "encounter_id",
            "patient_id",
            "encounter_type",
            "encounter_datetime",
            "location_id",
        )
        .join(answers, "encounter_id", "left")
        .fillna({"n_obs": 0, **{flag.name: False for flag in flags}})
    )
    with deliver(db, _TABLES, output, "encounter_flat_table") as writer:
        return writer.write("encounter_flat", flat_table)
