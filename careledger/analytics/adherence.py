"""Drug pickup adherence metrics per patient. All window functions run over daily rows rather than raw encounters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    greatest,
    lag,
    least,
    max_by,
    min_by,
    to_date,
    unix_date,
    when,
)

from careledger.cohorts.appointments import MIN_DAYS_LATE
from careledger.cohorts.pickups import (
    LOST_AFTER_DAYS,
    DEFAULT_SUPPLY_DAYS,
    pickup_window,
    build_pickup_schedule,
    get_pickups,
    with_due_date,
)
from careledger.functions.dates import DateLike, day
from careledger.functions.logic import holds, is_encounter_type
from careledger.operators.intervals import disjoint_spans
from careledger.operators.sequences import preceding_frame, cumulative_frame
from careledger.scope import CALL_LIST_END, CALL_LIST_START, REGISTER_END
from careledger.sources.database import Source, open_database


def pickup_lateness(
    spark: SparkSession, source: Source, end: DateLike = REGISTER_END
) -> DataFrame:
    """Compute, for each patient and pickup day, whether the patient returned on time and how many days late.

    The ``outcome`` is ``kept`` or ``late`` if they returned, ``waiting`` or ``missing`` if they had not returned by
    ``end``, and ``no_due_date`` if no due date was recorded.
    """
    db = open_database(spark, source, "encounter", "obs")
    days_late = datediff(coalesce("next_pickup_day", day(end)), "due_day")
    is_overdue = days_late >= MIN_DAYS_LATE
    outcome = (
        when(col("due_day").isNull(), "no_due_date")
        .when(
            col("next_pickup_day").isNull(),
            when(is_overdue, "missing").otherwise("waiting"),
        )
        .otherwise(when(is_overdue, "late").otherwise("kept"))
    )
    return build_pickup_schedule(db, end).withColumns(
        {"days_late": days_late, "outcome": outcome}
    )


def treatment_episodes(
    spark: SparkSession, source: Source, end: DateLike = REGISTER_END
) -> DataFrame:
    """Sessionize each patient's pickups into continuous treatment episodes, numbered from 1.

    A pickup more than 60 days after the previous pickup's due date starts a new episode; ``days_away`` is that gap.
    """
    db = open_database(spark, source, "encounter", "obs")
    pickup_day = col("pickup_day")
    due_day = col("due_day")
    effective_due_day = when(due_day > pickup_day, due_day).otherwise(
        date_add(pickup_day, DEFAULT_SUPPLY_DAYS)
    )
    is_episode_start = ~holds(col("days_away") <= LOST_AFTER_DAYS)
    return (
        build_pickup_schedule(db, end)
        .withColumn("due_day", effective_due_day)
        .withColumn(
            "days_away", datediff(pickup_day, lag(due_day).over(pickup_window()))
        )
        .withColumn(
            "episode",
            count_if(is_episode_start)
            .over(cumulative_frame(pickup_window()))
            .cast("int"),
        )
        .groupBy("patient_id", "episode")
        .agg(
            F.min(pickup_day).alias("first_pickup_day"),
            F.max(pickup_day).alias("last_pickup_day"),
            count("*").alias("n_pickup_days"),
            max_by(due_day, pickup_day).alias("due_day"),
            min_by("days_away", pickup_day).alias("days_away"),
        )
    )


def days_covered(
    spark: SparkSession,
    source: Source,
    start: DateLike = CALL_LIST_START,
    end: DateLike = CALL_LIST_END,
) -> DataFrame:
    """Compute each patient's proportion of days covered (PDC) and longest gap in drug supply for the period.

    A pickup covers the days up to, but not including, its due date. Leftover supply from an early pickup is not
    carried over. Patients are observed from their first covered day in the period.
    """
    db = open_database(spark, source, "encounter", "obs")
    period_start = unix_date(day(start))
    period_stop = unix_date(day(end)) + 1
    supply_spans = (
        with_due_date(db, get_pickups(db, end))
        .filter(col("due_at") > day(start))
        .select(
            "patient_id",
            greatest(unix_date("pickup_day"), period_start).alias("start"),
            least(unix_date(to_date("due_at")), period_stop).alias("stop"),
        )
    )
    covered_spans = disjoint_spans(supply_spans, ["patient_id"])
    patient_coverage = covered_spans.groupBy("patient_id").agg(
        (period_stop - F.min("start")).alias("days_observed"),
        F.sum(col("stop") - col("start")).cast("int").alias("days_covered"),
        greatest(F.max("gap"), period_stop - F.max("stop")).alias("longest_gap"),
    )
    return patient_coverage.withColumn(
        "coverage", col("days_covered") / col("days_observed")
    )


def tracing_outcomes(
    spark: SparkSession, source: Source, credit_days: int = 30
) -> DataFrame:
    """Return the previous and next pickup for each patient and tracing day, and flag returns attributed to tracing.

    A return within ``credit_days`` is attributed only to the most recent tracing day (last-touch attribution).
    """
    db = open_database(spark, source)
    is_pickup = is_encounter_type(db.codes.pickup_type)
    is_tracing = is_encounter_type(db.codes.tracing_type)
    daily_activity = (
        db.live("encounter")
        .filter((is_pickup | is_tracing) & col("encounter_datetime").isNotNull())
        .groupBy("patient_id", to_date("encounter_datetime").alias("day"))
        .agg(
            count_if(is_tracing).alias("n_encounters"),
            F.max(is_pickup).alias("picked_up"),
        )
    )
    was_traced = col("n_encounters") > 0
    pickup_day = when(col("picked_up"), col("day"))
    tracing_day = when(was_traced, col("day"))
    # Look ahead with a descending window, since Spark evaluates UNBOUNDED FOLLOWING frames in quadratic time.
    asc_window, desc_window = (
        Window.partitionBy("patient_id").orderBy(order)
        for order in (asc("day"), desc("day"))
    )
    tracings = daily_activity.withColumns(
        {
            "last_pickup_day": F.max(pickup_day).over(preceding_frame(asc_window)),
            "return_day": F.min(pickup_day).over(cumulative_frame(desc_window)),
            "next_tracing_day": F.min(tracing_day).over(preceding_frame(desc_window)),
        }
    ).filter(was_traced)
    days_to_return = datediff("return_day", "day")
    was_traced_again = holds(col("next_tracing_day") <= col("return_day"))
    return tracings.select(
        "patient_id",
        col("day").alias("traced_on"),
        "n_encounters",
        "last_pickup_day",
        "return_day",
        days_to_return.alias("days_to_return"),
        (holds(days_to_return <= credit_days) & ~was_traced_again).alias("credited"),
    )
