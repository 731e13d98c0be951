"""Programme enrolments and their workflow states."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, when

from careledger.cohorts.forms import PATIENT_FACILITY_KEY, filter_live_patients
from careledger.functions.dates import DateLike
from careledger.functions.text import normalize_for_comparison
from careledger.operators.grouping import last_per_key
from careledger.operators.key_filter import KeyFilter
from careledger.operators.sequences import Ordering
from careledger.operators.skew import lookup_join
from careledger.scope import CALL_LIST_END, CALL_LIST_START, REGISTER_END, Scope
from careledger.sources.database import (
    Database,
    Source,
    broadcast_if_small,
    open_database,
)
from careledger.vocabulary import Vocabulary

STATE_TABLES = ("patient_state", "patient_program", "program_workflow_state")

_STATE_COLUMNS = (
    "patient_state_id",
    "patient_program_id",
    "state",
    "start_date",
    "end_date",
)
_ENROLMENT_COLUMNS = (
    "patient_id",
    "program_id",
    "date_enrolled",
    "date_completed",
    "location_id",
)


def program_members(
    spark: SparkSession,
    source: Source,
    end: DateLike = REGISTER_END,
    facility: int | None = None,
) -> DataFrame:
    """Return patients enrolled by ``end``, with their first enrolment time per programme and facility.

    Completion dates are ignored because they are recorded too rarely to be reliable.
    """
    db = open_database(spark, source, "patient", "patient_program")
    scope = Scope(end=end, facility=facility)
    enrolments = db.live("patient_program").filter(
        scope.at_facility() & scope.by_end("date_enrolled")
    )
    members = enrolments.groupBy(*PATIENT_FACILITY_KEY, "program_id").agg(
        F.min("date_enrolled").alias("enrolled_at")
    )
    return filter_live_patients(db, members)


def transferred_in(
    spark: SparkSession,
    source: Source,
    start: DateLike = CALL_LIST_START,
    end: DateLike = CALL_LIST_END,
    facility: int | None = None,
) -> DataFrame:
    """Return patients who transferred into each facility during the period while already on treatment."""
    db = open_database(spark, source, "patient", "patient_program", "patient_state")
    transfers = summarize_programs(db, Scope(start, end, facility)).select(
        *PATIENT_FACILITY_KEY, "transferred_on"
    )
    return filter_live_patients(db, transfers.dropna())


def exited_treatment(
    spark: SparkSession,
    source: Source,
    end: DateLike = CALL_LIST_END,
    facility: int | None = None,
) -> DataFrame:
    """Return patients who have exited treatment at each facility, with the date and state of their latest exit."""
    db = open_database(spark, source, "patient", "patient_program", "patient_state")
    scope = Scope(end=end, facility=facility)
    exits = (
        get_enrolment_states(db, db.codes.treatment_program)
        .filter(scope.at_facility() & _is_open_exit(db.codes, scope))
        .select(
            *PATIENT_FACILITY_KEY,
            col("start_date").alias("exited_on"),
            "state",
            "patient_state_id",
        )
    )
    latest_exits = last_per_key(
        exits, PATIENT_FACILITY_KEY, ["exited_on", "patient_state_id"]
    )
    return filter_live_patients(db, latest_exits.drop("patient_state_id"))


def summarize_programs(db: Database, scope: Scope) -> DataFrame:
    """Aggregate treatment and pregnancy programme dates per patient and facility in a single pass.

    - ``enrolled_at``: the first treatment enrolment by the end of the period.
    - ``transferred_on``: the first date in the period on which a treatment enrolment began as a transfer in. The state's
      ``start_date`` must equal ``date_enrolled`` exactly, so an enrolment with a time component never matches.
    - ``exited_on``: the date of the earliest exit that began by the end of the period and has no ``end_date``.
    - ``enrolled_pregnant_at``: the latest enrolment in the pregnancy programme within the period.
    """
    codes = db.codes
    is_treatment = col("program_id") == codes.treatment_program
    is_pregnancy = is_pregnancy_enrolment(codes, scope)
    date_enrolled = col("date_enrolled")
    state_start = col("start_date")
    is_transfer = (col("state") == codes.transferred_in_state) & scope.in_period(
        "start_date"
    )
    is_exit = _is_open_exit(codes, scope)
    enrolments = db.live("patient_program").filter(
        scope.at_facility() & (is_treatment | is_pregnancy)
    )
    states = db.live("patient_state").filter(is_transfer | is_exit)
    if scope.facility is not None and not db.is_small("patient_state"):
        states = KeyFilter.of(enrolments.select("patient_program_id")).narrow(states)
    # Deduplicate states so that repeated data entry cannot inflate the number of rows per enrolment.
    states = states.select(
        "patient_program_id", "state", "start_date", "end_date"
    ).distinct()
    return (
        enrolments.select("patient_program_id", *_ENROLMENT_COLUMNS)
        .join(states, "patient_program_id", "left")
        .groupBy(*PATIENT_FACILITY_KEY)
        .agg(
            F.min(
                when(is_treatment & scope.by_end("date_enrolled"), date_enrolled)
            ).alias("enrolled_at"),
            F.min(
                when(
                    is_treatment & is_transfer & (state_start == date_enrolled),
                    state_start,
                )
            ).alias("transferred_on"),
            F.min(when(is_treatment & is_exit, state_start)).alias("exited_on"),
            F.max(when(is_pregnancy, date_enrolled)).alias("enrolled_pregnant_at"),
        )
    )


def is_pregnancy_enrolment(codes: Vocabulary, scope: Scope) -> Column:
    """Return whether an enrolment is in the pregnancy programme and dated within the period."""
    return (col("program_id") == codes.pregnancy_program) & scope.in_period(
        "date_enrolled"
    )


def get_first_enrolments(db: Database, scope: Scope, **programs: int) -> DataFrame:
    """Return the first enrolment time by the period end per patient and facility, with one column per named programme."""
    program_id = col("program_id")
    enrolments = db.live("patient_program").filter(
        program_id.isin(*programs.values())
        & scope.at_facility()
        & scope.by_end("date_enrolled")
    )
    agg_exprs = (
        F.min(when(program_id == code, col("date_enrolled"))).alias(name)
        for name, code in programs.items()
    )
    return enrolments.groupBy(*PATIENT_FACILITY_KEY).agg(*agg_exprs)


def get_enrolment_states(
    db: Database, program_id: int | None = None, include_voided: bool = False
) -> DataFrame:
    """Join patient states to their enrolments, optionally filtered to one programme."""
    read_table = db.table if include_voided else db.live
    enrolments = read_table("patient_program").select(
        "patient_program_id", *_ENROLMENT_COLUMNS
    )
    if program_id is not None:
        enrolments = enrolments.filter(col("program_id") == program_id)
    states = read_table("patient_state").select(*_STATE_COLUMNS)
    join_key = "patient_program_id"
    return lookup_join(
        states,
        enrolments,
        [join_key],
        "inner",
        hot=db.hot_keys("patient_state", join_key),
    )


def state_order(db: Database) -> Ordering:
    """Return the ordering of states within each enrolment: by start date, then by id."""
    partition_key = "patient_program_id"
    return Ordering(
        [partition_key],
        ["start_date", "patient_state_id"],
        db.hot_keys("patient_state", partition_key),
    )


def get_state_lookup(db: Database, *columns: str) -> DataFrame:
    """Return the given columns of the workflow state lookup table, with ``state`` as the join key."""
    return _load_workflow_states(db).select(
        col("program_workflow_state_id").alias("state"), *columns
    )


def get_concept_labels(
    db: Database, program_id: int, labels: Sequence[str]
) -> DataFrame:
    """Return distinct ``concept_id`` and normalized ``name`` pairs for a programme's states, filtered to ``labels``."""
    states = _load_workflow_states(db).filter(col("program_id") == program_id)
    names = states.select("concept_id", explode("concept_names").alias("name"))
    return (
        names.withColumn("name", normalize_for_comparison("name"))
        .filter(col("name").isin(*labels))
        .distinct()
    )


def _load_workflow_states(db: Database) -> DataFrame:
    return broadcast_if_small(
        db.table("program_workflow_state"), db.path("program_workflow_state")
    )


def _is_open_exit(codes: Vocabulary, scope: Scope) -> Column:
    return (
        col("state").isin(*codes.exit_states)
        & scope.by_end("start_date")
        & col("end_date").isNull()
    )
