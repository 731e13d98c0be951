"""Pseudonymized, date-shifted extract of the clinical history for external analysts."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, datediff, make_dt_interval, year

from careledger.functions.pseudonyms import Pseudonymizer
from careledger.operators.grouping import count_by
from careledger.operators.lookups import Lookup
from careledger.sources.database import Database, Source, open_database
from careledger.sources.delivery import deliver
from careledger.sources.schemas import DAY, SCHEMAS, TIME

EXTRACT_TABLES = ("patient", "encounter", "obs", "patient_program", "patient_state")
_ID_TABLES = {f"{name}_id": name for name in EXTRACT_TABLES}


def research_extract(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Export live patients' histories without names, contact details, patient identifiers, notes or real dates.

    The ``extract`` directory contains their live encounters and enrolments, with the related live observations and
    states. Primary and foreign keys are pseudonymized consistently. All of a patient's dates are shifted back by the
    same offset of 1 to 365 days, which preserves intervals. Birth dates are truncated to the year. Columns outside the
    declared schema are dropped, as they may contain sensitive data.

    The ``private`` directory contains the ``keys`` re-identification table and must not be shared. Reusing a ``secret``
    reproduces the same pseudonyms and offsets. If none is given, a random secret is generated and not stored.

    Returns the re-identification keys, joined to a per-patient summary of the extract.
    """
    db = open_database(spark, source, *EXTRACT_TABLES)
    pseudonymizer = Pseudonymizer(secrets.token_hex() if secret is None else secret)
    tables = {
        name: _pseudonymize(name, df, pseudonymizer)
        for name, df in _with_patient_id(db).items()
    }
    pseudonym = pseudonymizer.of("patient", "patient_id")
    shift = pseudonymizer.shift_days("patient_id")
    keys = db.live("patient").select(
        "patient_id", pseudonym.alias("pseudonym"), shift.alias("shift_days")
    )
    with deliver(
        db, EXTRACT_TABLES, output, "research_extract", pseudonymizer.secret
    ) as writer:
        extract = writer.under("extract").write_all(tables)
        keys = writer.under("private").write("keys", keys)
    summary = _summarize_extract(extract).withColumnRenamed("patient_id", "pseudonym")
    return keys.join(summary, "pseudonym").select(*keys.columns, *summary.columns[1:])


def _with_patient_id(db: Database) -> dict[str, DataFrame]:
    """Return the tables to extract, each with a ``patient_id``. Observations inherit it from their encounter."""
    patients = Lookup.stored(db.live("patient").select("patient_id"), ["patient_id"])
    tables = {"patient": db.live("patient")}
    for parent, child in (("encounter", "obs"), ("patient_program", "patient_state")):
        join_key = f"{parent}_id"
        tables[parent] = patients.join_to(
            _select_declared_columns(db, parent),
            "left_semi",
            hot=db.hot_keys(parent, "patient_id"),
        )
        parent_lookup = Lookup.of(
            tables[parent].select(join_key, "patient_id"), [join_key]
        )
        tables[child] = parent_lookup.join_to(
            _select_declared_columns(db, child),
            "inner",
            hot=db.hot_keys(child, join_key),
        )
    return tables


def _select_declared_columns(db: Database, table_name: str) -> DataFrame:
    return db.live(table_name).select(*SCHEMAS[table_name].names)


def _pseudonymize(
    table_name: str, df: DataFrame, pseudonymizer: Pseudonymizer
) -> DataFrame:
    def mask_column(name: str, data_type: object) -> Column:
        if name == "birthdate":
            return year(name).alias("birth_year")
        if name == "person_id":
            return pseudonymizer.of("patient", "patient_id").alias(name)
        if name in _ID_TABLES:
            return pseudonymizer.of(_ID_TABLES[name], name).alias(name)
        if data_type == DAY:
            return date_sub(name, "_shift").alias(name)
        return (
            (col(name) - make_dt_interval("_shift")).alias(name)
            if data_type == TIME
            else col(name)
        )

    columns = [
        mask_column(field.name, field.dataType)
        for field in SCHEMAS[table_name]
        if field.name != "value_text"
    ]
    masked = df.withColumn("_shift", pseudonymizer.shift_days("patient_id")).select(
        *columns
    )
    # Sort by pseudonym, as the original ID order would leak when the rows were entered.
    return masked.sortWithinPartitions(masked.columns[0])


def _summarize_extract(extract: dict[str, DataFrame]) -> DataFrame:
    """Summarize each patient's rows, joining on the extract's own pseudonymized foreign keys."""

    def with_child_counts(parent: str, child: str) -> DataFrame:
        join_key = f"{parent}_id"
        return extract[parent].join(
            count_by(extract[child], [join_key], "n"), join_key, "left"
        )

    encounter_time = col("encounter_datetime")
    span = datediff(F.max(encounter_time), F.min(encounter_time)).alias("span_days")
    encounters = with_child_counts("encounter", "obs")
    enrolments = with_child_counts("patient_program", "patient_state")
    encounters = encounters.groupBy("patient_id").agg(
        count("*").alias("n_encounters"), F.sum("n").alias("n_obs"), span
    )
    enrolments = enrolments.groupBy("patient_id").agg(
        count("*").alias("n_enrolments"), F.sum("n").alias("n_states")
    )
    count_cols = ["n_encounters", "n_obs", "n_enrolments", "n_states"]
    patients = (
        extract["patient"]
        .join(encounters, "patient_id", "left")
        .join(enrolments, "patient_id", "left")
    )
    return patients.select(
        "patient_id", "gender", "birth_year", *count_cols, "span_days"
    ).fillna(0, count_cols)
