"""Treatment initiation and retention metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    inline,
    lead,
    lit,
    product,
    struct,
    trunc,
    when,
    year,
)

from careledger.cohorts.care import intake_measure, get_registrations_with_measures
from careledger.cohorts.demographics import get_live_patients
from careledger.cohorts.forms import PATIENT_FACILITY_KEY, filter_live_patients
from careledger.cohorts.pickups import pickup_days, pickup_window, get_pickups
from careledger.cohorts.programs import get_first_enrolments
from careledger.cohorts.treatment import START_TABLES, get_starts_with_measures
from careledger.functions.dates import DateLike, age_years, day, month_start
from careledger.functions.logic import histogram_median, sum_if
from careledger.functions.text import sex
from careledger.operators.grouping import count_by
from careledger.operators.sequences import cumulative_frame
from careledger.scope import (
    CALL_LIST_END,
    CALL_LIST_START,
    REGISTER_END,
    REGISTER_START,
    Scope,
)
from careledger.sources.database import Source, open_database


def treatment_starts_by_age_and_sex(
    spark: SparkSession,
    source: Source,
    start: DateLike = CALL_LIST_START,
    end: DateLike = CALL_LIST_END,
) -> DataFrame:
    """Count monthly treatment starts by facility, sex and age band, including all subtotals.

    Subtotal rows use ``all`` for sex or age band, and null for the facility. Transfers in count as starts.
    """
    db = open_database(spark, source, *START_TABLES)
    scope = Scope(start, end)
    starts = (
        get_starts_with_measures(db, scope)
        .filter(scope.in_period("started_at"))
        .join(get_live_patients(db), "patient_id")
    )
    age = when(
        col("birthdate") <= col("started_at"), age_years("birthdate", "started_at")
    )
    age_band = (
        when(age <= 14, "0-14")
        .when(age <= 24, "15-24")
        .when(age > 24, "25+")
        .otherwise("unknown")
    )
    dimensions = starts.select(
        month_start("started_at").alias("start_month"),
        "location_id",
        sex("gender").alias("sex"),
        age_band.alias("age_band"),
    )
    counts = count_by(dimensions, dimensions.columns, "n_starts")
    totals = counts.cube(*dimensions.columns).agg(F.sum("n_starts").alias("n_starts"))
    return totals.filter(col("start_month").isNotNull()).fillna("all")


def care_cascade(
    spark: SparkSession,
    source: Source,
    start: DateLike = REGISTER_START,
    end: DateLike = REGISTER_END,
    recent_days: int = 90,
) -> DataFrame:
    """Count the patients reaching each stage of the care cascade, per facility and registration year.

    Each stage is a subset of the previous one: registered, enrolled in care at that facility, started on treatment at
    any facility, and had a pickup in the last ``recent_days``. Also reports the median days to the first pickup.
    """
    db = open_database(spark, source, *START_TABLES)
    scope = Scope(start, end)
    timestamp_col = "encounter_datetime"
    pickup_bounds = (
        get_pickups(db)
        .filter(scope.by_end(timestamp_col))
        .groupBy("patient_id")
        .agg(
            F.min(timestamp_col).alias("first_pickup"),
            F.max(timestamp_col).alias("last_pickup"),
        )
    )
    registrations = get_registrations_with_measures(
        db, scope, intake_measure(db.codes, scope)
    )
    enrolments = get_first_enrolments(db, scope, in_care_since=db.codes.care_program)
    patients = filter_live_patients(
        db, registrations.join(enrolments, PATIENT_FACILITY_KEY, "left")
    )

    is_enrolled = coalesce("intake_at", "in_care_since").isNotNull()
    stages = patients.join(pickup_bounds, "patient_id", "left").select(
        "location_id",
        year("registered_at").alias("registration_year"),
        is_enrolled.alias("enrolled"),
        when(is_enrolled, datediff("first_pickup", "registered_at")).alias(
            "days_to_start"
        ),
        (is_enrolled & (datediff(day(end), "last_pickup") <= recent_days)).alias(
            "collecting"
        ),
    )
    histogram = count_by(stages, stages.columns, "n")
    return histogram.groupBy("location_id", "registration_year").agg(
        F.sum("n").alias("n_registered"),
        sum_if(col("enrolled"), "n").alias("n_enrolled"),
        sum_if(col("days_to_start").isNotNull(), "n").alias("n_started"),
        sum_if(col("collecting"), "n").alias("n_collecting"),
        histogram_median("days_to_start", "n").alias("median_days_to_start"),
    )


def cohort_retention(
    spark: SparkSession,
    source: Source,
    end: DateLike = REGISTER_END,
    months_after: Sequence[int] = (6, 12, 24, 36),
    window_days: int = 90,
) -> DataFrame:
    """Compute the share of each quarterly cohort with a pickup in windows starting ``months_after`` their first pickup.

    A patient is eligible for a follow-up window only if it ends on or before ``end``.
    """
    db = open_database(spark, source, "patient", "encounter")
    pickups = pickup_days(db, end).withColumn(
        "first_day", F.min("pickup_day").over(Window.partitionBy("patient_id"))
    )

    def build_retention_flag(months: int) -> Column:
        day_offset = datediff("pickup_day", add_months("first_day", months))
        return struct(
            lit(months).alias("months_after"),
            F.max(day_offset.between(0, window_days - 1)).alias("came"),
        )

    flags = [build_retention_flag(months) for months in months_after]
    patients = filter_live_patients(
        db,
        pickups.groupBy("patient_id", "first_day").agg(array(*flags).alias("windows")),
    )
    return (
        patients.select("first_day", inline("windows"))
        .filter(
            date_add(add_months("first_day", "months_after"), window_days - 1)
            <= day(end)
        )
        .groupBy(trunc("first_day", "quarter").alias("cohort"), "months_after")
        .agg(count("*").alias("n_eligible"), count_if("came").alias("n_retained"))
        .withColumn("retention", col("n_retained") / col("n_eligible"))
    )


def retention_survival(
    spark: SparkSession,
    source: Source,
    start: DateLike = REGISTER_START,
    end: DateLike = REGISTER_END,
    dropout_days: int = 120,
) -> DataFrame:
    """Compute Kaplan-Meier curves, by sex, of the days from a first pickup in the period to the first dropout.

    A patient drops out once ``dropout_days`` pass without a pickup. All other patients are censored at ``end``.
    """
    db = open_database(spark, source, "patient", "encounter")
    days_to_next = datediff(
        coalesce(lead("pickup_day").over(pickup_window()), day(end)), "pickup_day"
    )
    patients = (
        pickup_days(db, end)
        .withColumn(
            "dropout_day",
            when(days_to_next > dropout_days, date_add("pickup_day", dropout_days)),
        )
        .groupBy("patient_id")
        .agg(
            F.min("pickup_day").alias("first_day"),
            F.min("dropout_day").alias("dropout_day"),
        )
        .filter(col("first_day") >= day(start))
        .join(get_live_patients(db), "patient_id")
    )
    duration = datediff(coalesce("dropout_day", day(end)), "first_day")
    counts = patients.groupBy(
        sex("gender").alias("sex"), duration.alias("duration_days")
    ).agg(count("*").alias("n_leaving"), count("dropout_day").alias("n_dropouts"))
    # Each window partition has at most one row per day of the period.
    window = Window.partitionBy("sex")
    conditional_survival = 1 - col("n_dropouts") / col("n_at_risk")
    return (
        counts.withColumn(
            "n_at_risk",
            F.sum("n_leaving").over(
                cumulative_frame(window.orderBy(desc("duration_days")))
            ),
        )
        .filter(col("n_dropouts") > 0)
        .withColumn(
            "survival",
            product(conditional_survival).over(
                cumulative_frame(window.orderBy("duration_days"))
            ),
        )
        .select("sex", "duration_days", "n_at_risk", "n_dropouts", "survival")
    )
