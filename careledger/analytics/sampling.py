"""Patient sampling for chart reviews, which verify paper records against the database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit, xxhash64

from careledger.cohorts.forms import PATIENT_FACILITY_KEY, filter_live_patients
from careledger.cohorts.pickups import get_pickups
from careledger.functions.dates import DateLike
from careledger.operators.grouping import count_by, top_per_key
from careledger.scope import CALL_LIST_END, CALL_LIST_START, Scope
from careledger.sources.database import Source, open_database


def chart_review_sample(
    spark: SparkSession,
    source: Source,
    seed: int = 0,
    sample_size: int = 30,
    start: DateLike = CALL_LIST_START,
    end: DateLike = CALL_LIST_END,
) -> DataFrame:
    """Draw a simple random sample, per facility, of the patients with a drug pickup in the period.

    Patients are ranked by a hash of the seed, facility and patient ID, so the sample is deterministic regardless of
    row order or partitioning. ``weight`` is the number of eligible patients each sampled patient represents.
    """
    if sample_size < 1:
        raise ValueError("the sample size must be at least 1")
    db = open_database(spark, source, "patient", "encounter")
    scope = Scope(start, end)
    pickups = get_pickups(db).filter(
        scope.at_facility() & scope.in_period("encounter_datetime")
    )
    eligible = filter_live_patients(
        db, pickups.select(*PATIENT_FACILITY_KEY).distinct()
    )
    hashed = eligible.withColumn(
        "lot", xxhash64(lit(seed).cast("long"), "location_id", "patient_id")
    )
    sampled = top_per_key(
        hashed, ["location_id"], ["lot", "patient_id"], sample_size, rank="draw"
    )
    weight = col("n_eligible") / least("n_eligible", lit(sample_size))
    return sampled.join(
        count_by(eligible, ["location_id"], "n_eligible"), "location_id"
    ).select("location_id", "draw", "patient_id", "n_eligible", weight.alias("weight"))
