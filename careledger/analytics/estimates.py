"""Approximate aggregations using sketches. Sketch size is bounded, so merge cost does not grow with facility size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count,
    datediff,
    explode,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode,
    size,
    sort_array,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
)

from careledger.cohorts.forms import PATIENT_FACILITY_KEY
from careledger.cohorts.pickups import build_pickup_schedule
from careledger.functions.dates import month_start
from careledger.operators.grouping import shuffle_partitions
from careledger.sources.database import Source, open_database
from careledger.sources.scratch import materialize

# A theta sketch keeps the 2**13 lowest patient ID hashes. It is exact below that cardinality, has a standard error
# of 1.1% above it, and is unaffected by duplicates or input order.
_SKETCH_BITS = 13


def approx_patients_seen(spark: SparkSession, source: Source) -> DataFrame:
    """Count encounters and estimate distinct patients per facility and month, with totals under null keys.

    Totals are unions of the monthly sketches, so patients are not double-counted and encounters are scanned once.
    """
    db = open_database(spark, source)
    monthly_sketches = (
        db.live("encounter")
        .dropna(subset=["location_id", "encounter_datetime"])
        .groupBy("location_id", month_start("encounter_datetime").alias("seen_month"))
        .agg(
            count("*").alias("n_encounters"),
            theta_sketch_agg("patient_id", _SKETCH_BITS).alias("patients"),
        )
    )
    return monthly_sketches.cube("location_id", "seen_month").agg(
        F.sum("n_encounters").alias("n_encounters"),
        theta_sketch_estimate(theta_union_agg("patients", _SKETCH_BITS)).alias(
            "n_patients"
        ),
    )


def approx_lateness_quantiles(
    spark: SparkSession, source: Source, accuracy: int = 1000
) -> DataFrame:
    """Estimate the p50, p90 and p99 of days from due date to return, per facility and overall (null facility).

    The relative rank error is at most ``1 / accuracy``.
    """
    db = open_database(spark, source, "encounter", "obs")
    schedule = build_pickup_schedule(db, keys=PATIENT_FACILITY_KEY).filter(
        col("location_id").isNotNull()
    )
    lateness = schedule.select(
        "location_id", datediff("next_pickup_day", "due_day").alias("days_late")
    ).dropna()
    quantile_levels = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx("days_late", list(quantile_levels.values()), accuracy)
    return lateness.rollup("location_id").agg(
        count("*").alias("n_returns"),
        *(quantiles[index].alias(name) for index, name in enumerate(quantile_levels)),
    )


def approx_heavy_records(
    spark: SparkSession, source: Source, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters in each facility's observations, which may indicate many people sharing one person record.

    Returns every record with at least ``share`` of the observations, and none with less than half that share. A
    frequent-items sketch per facility tracks enough candidates to keep the ``n_rows`` error below a tenth of the share.
    """
    db = open_database(spark, source)
    top_k = call_function(
        "approx_top_k",
        col("person_id"),
        lit(math.ceil(2 / share)),
        lit(math.ceil(40 / share)),
    )
    facility_stats = (
        db.live("obs")
        .filter(col("location_id").isNotNull())
        .groupBy("location_id")
        .agg(top_k.alias("heaviest"), count("*").alias("n_facility_rows"))
    )
    records = facility_stats.select(
        "location_id",
        inline("heaviest").alias("person_id", "n_rows"),
        "n_facility_rows",
    )
    return records.filter(col("n_rows") >= 0.75 * share * col("n_facility_rows"))


def approx_facility_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of patients seen at either and at both facilities, for each pair of facilities.

    Patients seen at both are double-counted when facility reports are summed. The scan is aggregated to one theta
    sketch per facility, which avoids a patient-level self-join.
    """
    db = open_database(spark, source)
    sketches = materialize(
        db.live("encounter")
        .filter(col("location_id").isNotNull())
        .groupBy("location_id")
        .agg(theta_sketch_agg("patient_id", _SKETCH_BITS).alias("patients"))
    )
    # The collected array holds one integer per facility, regardless of the number of encounters.
    facility_ids = sketches.agg(sort_array(collect_list("location_id")).alias("ids"))
    pairs = (
        facility_ids.select("ids", posexplode("ids").alias("index", "location_id"))
        .repartition(shuffle_partitions(sketches), "location_id")
        .select(
            "location_id",
            explode(F.slice("ids", col("index") + 2, size("ids"))).alias(
                "other_location_id"
            ),
        )
        .join(sketches, "location_id")
        .join(sketches.toDF("other_location_id", "other_patients"), "other_location_id")
    )
    n_union = theta_sketch_estimate(
        theta_union("patients", "other_patients", _SKETCH_BITS)
    )
    n_overlap = theta_sketch_estimate(theta_intersection("patients", "other_patients"))
    estimates = pairs.select(
        "location_id",
        "other_location_id",
        n_union.alias("n_either"),
        n_overlap.alias("n_both"),
    )
    return estimates.withColumn("n_both", least("n_both", "n_either"))
