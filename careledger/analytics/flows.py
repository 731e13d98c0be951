"""Patient transfers between facilities and transitions between programme states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, date_add, date_sub, datediff

from careledger.cohorts.pickups import get_pickups
from careledger.cohorts.programs import get_enrolment_states, state_order
from careledger.functions.logic import histogram_median, holds, sum_if
from careledger.operators.grouping import count_by
from careledger.operators.intervals import as_of_join
from careledger.operators.sequences import Ordering
from careledger.operators.skew import find_hot_keys
from careledger.sources.database import Database, Source, open_database


def facility_moves(
    spark: SparkSession, source: Source, tolerance_days: int = 30
) -> DataFrame:
    """Count declared and silent transfers between facilities, inferred from consecutive pickups.

    A transfer is declared out if the origin facility recorded a transfer out between the two pickups, and declared in
    if the destination recorded a transfer in within ``tolerance_days`` of the second. If neither was recorded, it is a
    silent transfer, and the origin facility will consider the patient lost to follow-up.
    """
    db = open_database(spark, source, "encounter", "patient_program", "patient_state")
    states = get_enrolment_states(db, db.codes.treatment_program)

    def get_recorded_transfers(
        state: int, location_col: str, day_col: str
    ) -> DataFrame:
        recorded = states.filter(
            (col("state") == state) & col("start_date").isNotNull()
        )
        return recorded.select(
            "patient_id",
            col("location_id").alias(location_col),
            col("start_date").alias(day_col),
        )

    transfers_out = get_recorded_transfers(
        db.codes.transferred_out_state, "from_location", "sent_on"
    )
    transfers_in = get_recorded_transfers(
        db.codes.transferred_in_state, "to_location", "received_on"
    )
    transfers = as_of_join(
        _count_transfers_by_day(db),
        transfers_out,
        ["patient_id", "from_location"],
        col("to_day"),
        "sent_on",
    )
    deadline = date_add("to_day", tolerance_days)
    transfers = as_of_join(
        transfers, transfers_in, ["patient_id", "to_location"], deadline, "received_on"
    )

    is_declared_out = holds(col("sent_on") >= col("from_day"))
    is_declared_in = holds(col("received_on") >= date_sub("to_day", tolerance_days))
    return transfers.groupBy("from_location", "to_location").agg(
        F.sum("n_moves").alias("n_moves"),
        count_distinct("patient_id").alias("n_patients"),
        sum_if(is_declared_out, "n_moves").alias("n_declared_out"),
        sum_if(is_declared_in, "n_moves").alias("n_declared_in"),
        sum_if(~is_declared_out & ~is_declared_in, "n_moves").alias("n_silent"),
    )


def state_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the count, share and median duration in days of each enrolment state transition.

    Consecutive rows with the same state are collapsed into one span. Duration is measured from the start of one span
    to the start of the next.
    """
    db = open_database(spark, source, "patient_program", "patient_state")
    ordering = state_order(db)
    states = get_enrolment_states(db).filter(col("start_date").isNotNull())
    states = states.select(
        "patient_program_id", "program_id", "state", "start_date", "patient_state_id"
    )
    state_changes = ordering.with_previous(states, "row_before", "state").filter(
        ~col("state").eqNullSafe(col("row_before.state"))
    )
    transitions = (
        ordering.with_previous(state_changes, "stay_before", "start_date")
        .filter(col("stay_before").isNotNull())
        .select(
            "program_id",
            col("row_before.state").alias("from_state"),
            col("state").alias("to_state"),
            datediff("start_date", "stay_before.start_date").alias("days"),
        )
    )
    keys = ["program_id", "from_state", "to_state"]
    histogram = count_by(transitions, [*keys, "days"], "n")
    totals = histogram.groupBy(*keys).agg(
        F.sum("n").alias("n_transitions"),
        histogram_median("days", "n").alias("median_days"),
    )
    n_outgoing = F.sum("n_transitions").over(
        Window.partitionBy("program_id", "from_state")
    )
    return totals.select(
        *keys,
        "n_transitions",
        (col("n_transitions") / n_outgoing).alias("share"),
        "median_days",
    )


def _count_transfers_by_day(db: Database) -> DataFrame:
    """Count each patient's transfers by origin facility, destination facility and the pickup day at each."""
    pickups = get_pickups(db).filter(col("location_id").isNotNull())
    ordering = Ordering(
        ["patient_id"],
        ["encounter_datetime", "encounter_id"],
        find_hot_keys(pickups, ["patient_id"]),
    )
    transfers = (
        ordering.with_previous(pickups, "previous", "location_id", "pickup_day")
        .filter(col("previous.location_id") != col("location_id"))
        .select(
            "patient_id",
            col("previous.location_id").alias("from_location"),
            col("location_id").alias("to_location"),
            col("previous.pickup_day").alias("from_day"),
            col("pickup_day").alias("to_day"),
        )
    )
    return count_by(transfers, transfers.columns, "n_moves")
