"""Repair the date ranges of programme states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from careledger.cohorts.programs import state_order
from careledger.functions.logic import holds
from careledger.sources.database import Source, open_database
from careledger.sources.delivery import deliver


def close_overlapping_states(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Close each open-ended or overlapping live state on the start date of the enrolment's next state.

    An exit state left open would exclude a returning patient from the call list. Gaps are not filled, as there is no
    data to infer them from. Writes the full ``patient_state`` table and ``closed_states``, and returns the latter.
    """
    db = open_database(spark, source, "patient_state")
    dated_states = db.live("patient_state").filter(col("start_date").isNotNull())
    next_start = col("successor.start_date")
    overlapping = (
        state_order(db)
        .with_next(dated_states, "successor", "start_date")
        .filter(next_start.isNotNull() & ~holds(col("end_date") <= next_start))
        .withColumn("closed_on", next_start)
        .select(
            "patient_state_id",
            "patient_program_id",
            "state",
            "start_date",
            "end_date",
            "closed_on",
        )
    )
    with deliver(db, ["patient_state"], output, "close_overlapping_states") as writer:
        closed_states = writer.write("closed_states", overlapping)
        states = db.table("patient_state")
        joined = states.join(
            closed_states.select("patient_state_id", "closed_on"),
            "patient_state_id",
            "left",
        )
        repaired = joined.withColumn(
            "end_date", coalesce("closed_on", "end_date")
        ).select(*states.columns)
        writer.write("patient_state", repaired)
    return closed_states
