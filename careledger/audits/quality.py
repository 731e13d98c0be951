"""Data quality metrics per facility."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, least, lit, when

from careledger.cohorts.forms import filter_live_patients
from careledger.cohorts.pickups import with_due_date
from careledger.cohorts.treatment import START_TABLES, get_starts_with_measures
from careledger.functions.dates import DateLike, month_start
from careledger.functions.logic import histogram_median, is_live, is_encounter_type
from careledger.operators.grouping import count_by
from careledger.scope import LATE_ENTRY_DAYS, REGISTER_END, Scope
from careledger.sources.database import Source, open_database


def count_by_location(spark: SparkSession, source: Source) -> DataFrame:
    """Count all encounters per facility, including null, to preview what a location repair would overwrite."""
    return count_by(
        open_database(spark, source).table("encounter"), ["location_id"], "n_encounters"
    )


def facility_data_quality(spark: SparkSession, source: Source) -> DataFrame:
    """Compute data quality metrics per facility and month of data entry.

    Counts entered and voided forms. Among live forms, counts those with a null timestamp, pickups without a due date,
    and forms entered before the encounter date or over 30 days after it, and reports the median entry delay in days.
    """
    db = open_database(spark, source, "encounter", "obs")
    delay = when(is_live(), datediff("date_created", "encounter_datetime"))
    is_pickup = is_live() & is_encounter_type(db.codes.pickup_type)
    metric_conditions = {
        "n_entered": lit(True),
        "n_voided": ~is_live(),
        "n_no_time": is_live() & col("encounter_datetime").isNull(),
        "n_pickups": is_pickup,
        "n_no_due_date": is_pickup & col("due_at").isNull(),
        "n_future": delay < 0,
        "n_late": delay > LATE_ENTRY_DAYS,
    }
    counts_by_delay = (
        with_due_date(db, db.table("encounter"))
        .groupBy(
            "location_id",
            month_start("date_created").alias("entry_month"),
            when(delay >= 0, delay).alias("delay"),
        )
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in metric_conditions.items()
            )
        )
    )
    return counts_by_delay.groupBy("location_id", "entry_month").agg(
        *(F.sum(name).alias(name) for name in metric_conditions),
        histogram_median("delay", "n_entered").alias("median_delay"),
    )


def treatment_start_disagreement(
    spark: SparkSession,
    source: Source,
    end: DateLike = REGISTER_END,
    tolerance_days: int = 30,
) -> DataFrame:
    """Compare recorded treatment start dates with those inferred from other evidence, per facility.

    The register uses only the recorded date while the call list uses all evidence, so this shows where they differ.
    """
    db = open_database(spark, source, *START_TABLES)
    starts = filter_live_patients(
        db,
        get_starts_with_measures(db, Scope(end=end)).filter(
            col("started_at").isNotNull()
        ),
    )
    inferred_start = least("plan_at", "enrolled_at", "pickup_at")
    diff_days = datediff("recorded_at", inferred_start)
    finding = (
        when(col("recorded_at").isNull(), "not_recorded")
        .when(inferred_start.isNull(), "recorded_only")
        .when(diff_days < -tolerance_days, "recorded_earlier")
        .when(diff_days > tolerance_days, "recorded_later")
        .otherwise("agree")
    )
    return count_by(starts, ["location_id", finding.alias("finding")], "n_patients")
