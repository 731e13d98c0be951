"""Historical and projected month-end caseloads.

To avoid exploding to one row per patient and month, these jobs compute the span of months in which a status applies,
count identical spans, and expand only the aggregated counts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from careledger.cohorts.appointments import MIN_DAYS_LATE
from careledger.cohorts.forms import filter_live_patients
from careledger.cohorts.pickups import (
    LOST_AFTER_DAYS,
    expected_day,
    get_pickups,
    with_due_date,
)
from careledger.cohorts.programs import get_enrolment_states
from careledger.functions.dates import (
    DateLike,
    day,
    last_month_end,
    month_end,
    month_number,
)
from careledger.functions.logic import holds, sum_if
from careledger.operators.grouping import count_by, last_per_key
from careledger.operators.intervals import count_spans, disjoint_spans
from careledger.scope import REGISTER_END, REGISTER_START
from careledger.sources.database import Source, open_database
from careledger.sources.scratch import materialize


def active_on_treatment(
    spark: SparkSession,
    source: Source,
    start: DateLike = REGISTER_START,
    end: DateLike = REGISTER_END,
) -> DataFrame:
    """Count on-time, late and lost patients per facility at each month end in the period.

    Each patient is counted once, at the facility of their latest pickup. They are late from 4 days past its due date
    and lost after 60. A missing due date defaults to 30 days after the pickup.
    """
    db = open_database(spark, source, "patient", "encounter", "obs")
    start_month, stop_month = _get_month_bounds(start, end)
    status_spans = {
        "n_on_time": (col("start"), least("stop", "late_from")),
        "n_late": (greatest("start", "late_from"), least("stop", "lost_from")),
        "n_lost": (greatest("start", "lost_from"), col("stop")),
    }
    return _count_spans_by_month(
        _get_month_end_pickups(db, start_month, stop_month, end), status_spans
    )


def caseload_balance(
    spark: SparkSession,
    source: Source,
    start: DateLike = REGISTER_START,
    end: DateLike = REGISTER_END,
) -> DataFrame:
    """Break down each facility's month-over-month change in patients on treatment into inflows and outflows.

    Patients are on treatment if :func:`active_on_treatment` counts them as on time or late. The counts always
    reconcile: opening + new + returned + moved in - moved out - interrupted = closing.
    """
    db = open_database(spark, source, "patient", "encounter", "obs")
    start_month, stop_month = _get_month_bounds(start, end)
    patient_window = Window.partitionBy("patient_id").orderBy("start")
    span_start = col("start")
    span_stop = col("stop")
    location = col("location_id")
    treatment_spans = (
        _get_month_end_pickups(db, start_month - 1, stop_month, end)
        .withColumns(
            {
                "is_first": row_number().over(patient_window) == 1,
                "stop": least(span_stop, "lost_from"),
            }
        )
        .filter(span_start < span_stop)
        .withColumns(
            {
                "continues": holds(lag(span_stop).over(patient_window) == span_start),
                "is_continued": holds(
                    lead(span_start).over(patient_window) == span_stop
                ),
                "came_from": lag(location).over(patient_window),
                "goes_to": lead(location).over(patient_window),
            }
        )
    )

    def single_month_span(month: Column, condition: Column) -> tuple[Column, Column]:
        return when(condition, month), month + 1

    is_first = col("is_first")
    adjoins_previous = col("continues")
    adjoins_next = col("is_continued")
    metric_spans = {
        "n_opening": (span_start + 1, span_stop + 1),
        "n_new": single_month_span(span_start, is_first),
        "n_returned": single_month_span(span_start, ~is_first & ~adjoins_previous),
        "n_moved_in": single_month_span(
            span_start, adjoins_previous & ~location.eqNullSafe(col("came_from"))
        ),
        "n_moved_out": single_month_span(
            span_stop, adjoins_next & ~location.eqNullSafe(col("goes_to"))
        ),
        "n_interrupted": single_month_span(span_stop, ~adjoins_next),
        "n_closing": (span_start, span_stop),
    }
    return _count_spans_by_month(treatment_spans, metric_spans).filter(
        col("month_end").between(day(start), day(end))
    )


def state_census(
    spark: SparkSession,
    source: Source,
    start: DateLike = REGISTER_START,
    end: DateLike = REGISTER_END,
) -> DataFrame:
    """Count patients per facility and programme state at each month end in the period.

    Duplicate states or enrolments are counted once. A patient in two different states is counted in both.
    """
    db = open_database(spark, source, "patient_program", "patient_state")
    start_month, stop_month = _get_month_bounds(start, end)
    group_keys = ["location_id", "program_id", "state"]
    state_spans = get_enrolment_states(db).select(
        "patient_id",
        *group_keys,
        when(
            col("start_date").isNotNull(),
            greatest(month_number("start_date"), start_month),
        ).alias("start"),
        least(month_number("end_date"), stop_month).alias("stop"),
    )
    counts = count_spans(
        disjoint_spans(state_spans, ["patient_id", *group_keys]), group_keys
    )
    return counts.select(
        month_end("position").alias("month_end"),
        *group_keys,
        col("n_spans").alias("n_patients"),
    )


def caseload_projection(
    spark: SparkSession,
    source: Source,
    end: DateLike = REGISTER_END,
    months_back: int = 12,
    months_ahead: int = 24,
) -> DataFrame:
    """Project monthly treatment enrolments per facility and state, from the last month end on or before ``end``.

    Uses a Markov chain with monthly transition probabilities estimated from the previous ``months_back`` months across
    all facilities. New enrolments are not modelled, so each facility's total stays constant.
    """
    db = open_database(spark, source, "patient_program", "patient_state")
    cutoff_day = day(last_month_end(end))
    base_month = month_number(cutoff_day)
    states = (
        get_enrolment_states(db, db.codes.treatment_program)
        .filter(col("location_id").isNotNull() & (col("start_date") <= cutoff_day))
        .select(
            "patient_program_id",
            "location_id",
            "state",
            "start_date",
            "patient_state_id",
        )
        .withColumn(
            "start", greatest(month_number("start_date"), base_month - months_back)
        )
    )
    spans = _build_monthly_intervals(
        states, "patient_program_id", ["start_date", "patient_state_id"], base_month + 1
    ).select(
        "location_id",
        "state",
        lead("state")
        .over(Window.partitionBy("patient_program_id").orderBy("start"))
        .alias("next_state"),
        (col("stop") - col("start") - 1).alias("months_kept"),
    )
    spans = materialize(count_by(spans, spans.columns, "n_stays"))

    open_spans = spans.filter(col("next_state").isNull())
    baseline = open_spans.groupBy("location_id", col("state").alias("origin")).agg(
        F.sum("n_stays").alias("n_enrolments")
    )
    return (
        baseline.join(
            _compute_transition_powers(
                _compute_transition_probabilities(spans), months_ahead
            ),
            "origin",
        )
        .groupBy("location_id", "months_ahead", "state")
        .agg(F.sum(col("n_enrolments") * col("chance")).alias("expected"))
        .filter(col("expected") > 0)
    )


def _get_month_bounds(start: DateLike, end: DateLike) -> tuple[Column, Column]:
    """Return the half-open range of month numbers whose month end falls in the period."""
    return month_number(day(start)), month_number(day(last_month_end(end))) + 1


def _get_month_end_pickups(
    db: Database, start_month: Column, stop_month: Column, end: DateLike
) -> DataFrame:
    """Return each live patient's latest pickups as of month ends, with the months they become late and lost."""
    due_day = expected_day()
    pickups = with_due_date(db, get_pickups(db, last_month_end(end))).select(
        "patient_id",
        greatest(month_number("pickup_day"), start_month).alias("start"),
        "encounter_datetime",
        "encounter_id",
        "location_id",
        month_number(date_add(due_day, MIN_DAYS_LATE)).alias("late_from"),
        month_number(date_add(due_day, LOST_AFTER_DAYS + 1)).alias("lost_from"),
    )
    return filter_live_patients(
        db,
        _build_monthly_intervals(
            pickups, "patient_id", ["encounter_datetime", "encounter_id"], stop_month
        ),
    )


def _count_spans_by_month(
    df: DataFrame, spans: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Count the rows whose span covers each month end, per facility, with one output column per named span."""
    span_structs = [
        struct(lit(name).alias("term"), start.alias("start"), stop.alias("stop"))
        for name, (start, stop) in spans.items()
    ]
    counts = count_spans(
        df.select("location_id", inline(array(*span_structs))), ["location_id", "term"]
    )
    return counts.groupBy(month_end("position").alias("month_end"), "location_id").agg(
        *(sum_if(col("term") == name, "n_spans").alias(name) for name in spans)
    )


def _build_monthly_intervals(
    df: DataFrame, key: str, order_by: list[str], stop_month: Column
) -> DataFrame:
    """Keep the last row per key and ``start`` month, and set ``stop`` to the next ``start``, or else ``stop_month``."""
    latest_per_month = last_per_key(df, [key, "start"], order_by)
    next_start = lead("start").over(Window.partitionBy(key).orderBy("start"))
    return latest_per_month.withColumn("stop", coalesce(next_start, stop_month))


def _compute_transition_probabilities(spans: DataFrame) -> DataFrame:
    """Estimate monthly ``origin`` to ``state`` transition probabilities. States with no observed exit are absorbing."""
    self_transitions = struct(
        col("state"), (col("n_stays") * col("months_kept")).alias("n_steps")
    )
    exit_transitions = struct(
        col("next_state").alias("state"), col("n_stays").alias("n_steps")
    )
    transition_counts = (
        spans.select(
            col("state").alias("origin"),
            inline(array(self_transitions, exit_transitions)),
        )
        .dropna()
        .groupBy("origin", "state")
        .agg(F.sum("n_steps").alias("n_steps"))
    )
    probability = coalesce(
        try_divide("n_steps", F.sum("n_steps").over(Window.partitionBy("origin"))),
        lit(1.0),
    )
    return transition_counts.select(
        "origin", "state", probability.alias("chance")
    ).filter(col("chance") > 0)


def _compute_transition_powers(transition_matrix: DataFrame, horizon: int) -> DataFrame:
    """Compute powers of a sparse transition matrix, keyed by ``months_ahead``. Each join doubles the highest power."""
    powers = transition_matrix.withColumn("months_ahead", lit(1))
    max_power = 1
    while max_power < horizon:
        powers = materialize(powers)
        multiplier = powers.filter(col("months_ahead") == max_power).select(
            col("origin").alias("state"),
            col("state").alias("target"),
            col("chance").alias("leap"),
        )
        higher_powers = (
            powers.filter(col("months_ahead") <= horizon - max_power)
            .join(multiplier, "state")
            .groupBy(
                "origin",
                col("target").alias("state"),
                (col("months_ahead") + max_power).alias("months_ahead"),
            )
            .agg(F.sum(col("chance") * col("leap")).alias("chance"))
        )
        powers = powers.unionByName(higher_powers)
        max_power = 2 * max_power
    return powers
