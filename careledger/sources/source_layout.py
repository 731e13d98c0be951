"""Load a facility's database from its normalized fifteen-table source layout."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, collect_set, lit, sort_array

from careledger.operators.grouping import count_by, first_per_key, stack_tables
from careledger.operators.lookups import Lookup
from careledger.reports.states import labelled_states, state_history
from careledger.sources.database import Database, open_database
from careledger.sources.delivery import deliver
from careledger.sources.schemas import SCHEMAS, SOURCE_SCHEMAS

logger = logging.getLogger(__name__)


class SourceDatabase(Database):
    """A database whose tables follow ``SOURCE_SCHEMAS``."""

    schemas = SOURCE_SCHEMAS


def load_source_database(
    spark: SparkSession,
    source: str | SourceDatabase,
    output: str | None = None,
    tables: Mapping[str, str] | None = None,
) -> DataFrame:
    """Denormalize a source database's persons, workflows and concept names, and write the twelve tables all jobs read.

    ``tables`` overrides the paths of individual tables. Patients are enriched with gender and birth date, and workflow
    states with their workflow's programme and their concept's distinct names. Persons who aren't patients are dropped.
    The other ten tables, and any extra columns in the twelve, pass through unchanged.

    A patient without a person, or a state without a workflow, is kept with nulls and listed in ``load_problems``.
    Returns each loaded patient with the count and labels of their pre-treatment states.
    """
    source_db = (
        source if isinstance(source, SourceDatabase) else SourceDatabase(spark, source)
    )
    db = open_database(spark, source_db.replace(**dict(tables or {})), *SOURCE_SCHEMAS)
    persons = db.table("person").select(
        col("person_id").alias("patient_id"), "gender", "birthdate"
    )
    workflows = db.table("program_workflow").select("program_workflow_id", "program_id")
    patients = db.table("patient")
    states = db.table("program_workflow_state")
    # concept_name is large, so filter it to the few concepts that states reference before aggregating.
    state_concepts = Lookup.of(states.select("concept_id").distinct(), ["concept_id"])
    matched_names = state_concepts.join_to(
        db.table("concept_name").dropna(subset="name"), "left_semi"
    )
    concept_names = matched_names.groupBy("concept_id").agg(
        sort_array(collect_set("name")).alias("concept_names")
    )

    output_tables = {name: db.table(name) for name in SCHEMAS} | {
        "patient": _join_details(patients, persons),
        "program_workflow_state": _join_details(
            _join_details(states, workflows), concept_names
        ),
    }
    orphans = {
        "patient": patients.join(persons, "patient_id", "left_anti").select(
            "patient_id", lit("no_person")
        ),
        "program_workflow_state": states.join(
            workflows, "program_workflow_id", "left_anti"
        ).select("program_workflow_state_id", lit("no_workflow")),
    }
    problems = stack_tables(
        {name: df.toDF("row_id", "problem") for name, df in orphans.items()}, "*"
    )
    with deliver(db, SOURCE_SCHEMAS, output, "load_source_database") as delivery:
        delivery.write_all(
            {name: _reorder_columns(name, df) for name, df in output_tables.items()}
        )
        if n_problems := delivery.write("load_problems", problems).count():
            logger.warning(
                "%d rows lack their person or workflow; see load_problems", n_problems
            )
    return _states_per_patient(Database(spark, str(delivery.folder), codes=db.codes))


def _join_details(df: DataFrame, details: DataFrame) -> DataFrame:
    """Left join ``details`` on its first column, replacing same-named columns. Deduplicate it to prevent fan-out."""
    join_key, *columns = details.columns
    return df.drop(*columns).join(
        first_per_key(details, [join_key], columns), join_key, "left"
    )


def _reorder_columns(table: str, df: DataFrame) -> DataFrame:
    return df.select(*SCHEMAS[table].names, *df.drop(*SCHEMAS[table].names).columns)


def _states_per_patient(db: Database) -> DataFrame:
    state_counts = count_by(state_history(db.spark, db), ["patient_id"], "n_states")
    labels = array_join(sort_array(collect_set("name")), ",").alias("labels")
    patient_labels = labelled_states(db.spark, db).groupBy("patient_id").agg(labels)
    patients = db.table("patient").select(*SCHEMAS["patient"].names)
    summary = patients.join(state_counts, "patient_id", "left").join(
        patient_labels, "patient_id", "left"
    )
    return summary.fillna({"n_states": 0, "labels": ""})
