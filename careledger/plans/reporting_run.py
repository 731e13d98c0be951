"""Periodic pipeline that repairs the pooled records and then generates reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from careledger.cohorts.programs import STATE_TABLES
from careledger.functions.dates import DateLike
from careledger.operators.grouping import stack_tables
from careledger.repair.encounters import find_superseded_duplicates, void_forms
from careledger.reports.call_list import (
    CALL_LIST_TABLES,
    LATE,
    NEW_START,
    write_call_lists,
)
from careledger.reports.register import REGISTER_TABLES, Labelling, write_registers
from careledger.scope import (
    CALL_LIST_END,
    CALL_LIST_START,
    REGISTER_END,
    REGISTER_START,
    Scope,
)
from careledger.sources.database import Source, open_database
from careledger.sources.delivery import deliver
from careledger.sources.parallel import run_concurrently

_TABLES = sorted({*CALL_LIST_TABLES, *REGISTER_TABLES})


def repair_and_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    call_start: DateLike = CALL_LIST_START,
    call_end: DateLike = CALL_LIST_END,
    register_start: DateLike = REGISTER_START,
    register_end: DateLike = REGISTER_END,
    state_source: Source | None = None,
    label_priority: Sequence[str] | None = None,
    exclude_abandoned: bool = False,
) -> DataFrame:
    """Void duplicate pickups and home visits, then write every facility's call list and register from the result.

    Locations are unchanged. See :func:`care_register` for the last three parameters. A restart skips tables that were
    already completed. Returns one row per facility in the records, with the number of voided encounters and the row
    counts of its call list and register.
    """
    db = open_database(spark, source, *_TABLES)
    states = open_database(spark, db.sibling(state_source or db), *STATE_TABLES)
    labelling = Labelling(states, label_priority, exclude_abandoned)
    periods = call_period, register_period = Scope(call_start, call_end), Scope(
        register_start, register_end
    )
    with deliver(
        db, _TABLES, output, "repair_and_report", periods, labelling.version()
    ) as writer:
        superseded = find_superseded_duplicates(
            db.table("encounter"), db.codes.deduplicated_types
        )
        voided = writer.write("voided_encounters", superseded)
        repaired = db.replace(**writer.write_all(void_forms(db, voided)))
        calls, in_care = run_concurrently(
            spark,
            lambda: write_call_lists(writer, repaired, call_period),
            lambda: write_registers(writer, repaired, register_period, labelling),
        )

    metrics = {
        "n_voided": voided,
        "n_new_starts": calls.filter(col("a_faltar") == NEW_START),
        "n_late": calls.filter(col("a_faltar") == LATE),
        "n_in_care": in_care,
    }
    facility_sources = {
        name: db.table(name) for name in ("encounter", "patient_program")
    }
    stacked = stack_tables({**metrics, **facility_sources}, "location_id").dropna()
    return stacked.groupBy("location_id").agg(
        *(count_if(col("table_name") == name).alias(name) for name in metrics)
    )
