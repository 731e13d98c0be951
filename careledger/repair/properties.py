"""Upsert a database's facility code and import cut-off date into its global properties."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, uuid, when

from careledger.functions.dates import DateLike, as_date
from careledger.scope import HANDOVER_CODE, HANDOVER_CUTOFF
from careledger.sources.database import Database, Source, open_database
from careledger.sources.delivery import deliver
from careledger.sources.facility_databases import DATABASE_ID


def upsert_properties(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    facility_code: str = HANDOVER_CODE,
    cutoff: DateLike = HANDOVER_CUTOFF,
) -> DataFrame:
    """Idempotently upsert the facility code and cut-off date into ``global_property``.

    Returns the written table with an ``action`` for each property: ``kept``, ``updated`` or ``inserted``.
    """
    db = open_database(spark, source, "global_property")
    updates = handover_properties(db, facility_code, cutoff)
    with deliver(
        db, ["global_property"], output, "upsert_properties", facility_code, cutoff
    ) as writer:
        written = writer.write(
            "global_property", merge_properties(db.table("global_property"), updates)
        )

    existing_keys = db.table("global_property").select(
        "property", lit(True).alias("existed")
    )
    upserted_keys = updates.select("property", lit(True).alias("stamped"))
    action = (
        when(col("existed").isNull(), "inserted")
        .when(col("stamped"), "updated")
        .otherwise("kept")
    )
    joined = written.join(existing_keys, "property", "left").join(
        upserted_keys, "property", "left"
    )
    return joined.select(
        "property", "property_value", "description", "uuid", action.alias("action")
    )


def handover_properties(
    db: Database, facility_code: str = HANDOVER_CODE, cutoff: DateLike = HANDOVER_CUTOFF
) -> DataFrame:
    """Build the two properties that the central import reads, with the descriptions it expects."""
    return handover_properties_by_database(db, {0: facility_code}, cutoff).drop(
        DATABASE_ID
    )


def handover_properties_by_database(
    db: Database, facility_codes: Mapping[int, str], cutoff: DateLike
) -> DataFrame:
    """Build the :func:`handover_properties` for multiple databases, keyed by ``database_id``."""
    string_fields = dict.fromkeys(
        ("property", "property_value", "description"), pa.string()
    )
    schema = pa.schema({DATABASE_ID: pa.int32(), **string_fields})
    records = [
        dict(zip(schema.names, (database_id, *values), strict=True))
        for database_id, code in facility_codes.items()
        for values in (
            (db.codes.facility_code_property, str(code), "health facility code"),
            (
                db.codes.cutoff_property,
                as_date(cutoff).isoformat(),
                "Date when data should be fetched to provide it",
            ),
        )
    ]
    return db.spark.createDataFrame(pa.Table.from_pylist(records, schema))


def merge_properties(
    properties: DataFrame, updates: DataFrame, database_keys: Sequence[str] = ()
) -> DataFrame:
    """Upsert ``updates`` into ``properties``. The ``database_keys`` columns identify the source database."""
    return insert_missing(
        update_existing(properties, updates, database_keys), updates, database_keys
    )


def update_existing(
    properties: DataFrame, updates: DataFrame, database_keys: Sequence[str] = ()
) -> DataFrame:
    """Update the values of existing keys, preserving their description and UUID."""
    keys = [*database_keys, "property"]
    joined = properties.join(
        updates.select(*keys, col("property_value").alias("_wanted")), keys, "left"
    )
    return joined.withColumn(
        "property_value", coalesce("_wanted", "property_value")
    ).select(*properties.columns)


def insert_missing(
    properties: DataFrame, updates: DataFrame, database_keys: Sequence[str] = ()
) -> DataFrame:
    """Insert the rows of ``updates`` whose keys don't exist yet, each with a new UUID."""
    keys = [*database_keys, "property"]
    inserts = updates.join(properties.select(*keys), keys, "left_anti").withColumn(
        "uuid", uuid()
    )
    return properties.unionByName(inserts, allowMissingColumns=True)


def property_value(db: Database, key: str) -> str | None:
    """Return a property's value, or ``None`` if it is missing or null."""
    row = (
        db.table("global_property")
        .filter(col("property") == key)
        .select("property_value")
        .first()
    )
    return row.property_value if row else None
