"""Load the event tables and quarantine rows that lack the valid dates or location that reports need."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, lit, when

from careledger.functions.dates import DateLike, timestamp_literal
from careledger.operators.grouping import count_by, stack_tables
from careledger.sources.database import Source, open_database
from careledger.sources.delivery import deliver
from careledger.sources.schemas import END_COLUMNS, EVENT_TABLES, START_COLUMNS

ACCEPTED = "accepted"


def load_validated_tables(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    overrides: Mapping[str, str] | None = None,
    earliest: DateLike = "1990-01-01",
    extracted_on: DateLike = "2019-07-01",
) -> DataFrame:
    """Validate the five dated tables, write their valid rows unchanged, and quarantine the rest with a reason.

    The reason is the first failed check: ``no_time``; ``bad_time`` (before ``earliest``, or on or after
    ``extracted_on``); ``ends_early`` (end date before start date); ``no_location``. A missing column or type mismatch
    fails the job before anything is written. ``overrides`` maps individual tables to alternative paths.
    Returns the number of rows written per table and outcome.
    """
    db = open_database(
        spark,
        open_database(spark, source).replace(**dict(overrides or {})),
        *START_COLUMNS,
    )
    tables = {}
    for name in START_COLUMNS:
        outcome = _validation_outcome(name, earliest, extracted_on)
        tables[name] = db.table(name).filter(outcome == ACCEPTED)
        tables[f"quarantine/{name}"] = (
            db.table(name).filter(outcome != ACCEPTED).withColumn("outcome", outcome)
        )
    with deliver(
        db, START_COLUMNS, output, "load_validated_tables", earliest, extracted_on
    ) as delivery:
        written = delivery.write_all(tables)

    accepted = stack_tables(
        {name: written[name] for name in START_COLUMNS}, lit(ACCEPTED).alias("outcome")
    )
    quarantined = stack_tables(
        {name: written[f"quarantine/{name}"] for name in START_COLUMNS}, "outcome"
    )
    return count_by(
        accepted.unionByName(quarantined), ["table_name", "outcome"], "n_rows"
    )


def _validation_outcome(
    table: str, earliest: DateLike, extracted_on: DateLike
) -> Column:
    start = col(START_COLUMNS[table])
    outcome = when(start.isNull(), "no_time")
    outcome = outcome.when(
        (start < timestamp_literal(earliest))
        | (start >= timestamp_literal(extracted_on)),
        "bad_time",
    )
    if table in END_COLUMNS:
        outcome = outcome.when(datediff(END_COLUMNS[table], start) < 0, "ends_early")
    if table in EVENT_TABLES:
        outcome = outcome.when(col("location_id").isNull(), "no_location")
    return outcome.otherwise(ACCEPTED)
