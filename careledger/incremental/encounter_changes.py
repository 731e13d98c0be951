"""Maintain the central encounter table from the facilities' change logs of new and voided encounters."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, StructField, StructType

from careledger.functions.dates import DateLike, as_datetime
from careledger.incremental.arrivals import IncrementalSource
from careledger.operators.grouping import last_per_key
from careledger.sources.batch_tables import KeyedTable, by_range
from careledger.sources.database import Database
from careledger.sources.delivery import resolve_output_folder
from careledger.sources.files import SharedPath
from careledger.sources.schemas import SCHEMAS, TIME

_ENCOUNTER_COLUMNS = (
    "encounter_id",
    "patient_id",
    "encounter_type",
    "encounter_datetime",
    "location_id",
    "voided",
)

# Each change is an insert or an update and holds the full row image as of changed_at.
CHANGE_SCHEMA = StructType(
    [
        *(SCHEMAS["encounter"][name] for name in _ENCOUNTER_COLUMNS),
        StructField("changed_at", TIME),
        StructField("is_update", BooleanType()),
    ]
)
_CHANGE_ORDER_COLUMNS = ("changed_at", "is_update")


class CentralEncounters:
    """Stores the latest version of each encounter. On equal timestamps, an update takes precedence over the insert.

    Precedence depends only on timestamp and change type, so merges are idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        key = "encounter_id"
        self._table = KeyedTable(
            spark,
            SharedPath(spark, folder),
            CHANGE_SCHEMA,
            [key],
            by_range(key),
            _CHANGE_ORDER_COLUMNS,
        )

    def merge(self, label: str, changes: DataFrame) -> None:
        """Upsert a batch of changes, unless a batch with this label has already been merged."""
        typed_changes = changes.select(*CHANGE_SCHEMA.names).to(CHANGE_SCHEMA)
        self._table.upsert(
            label, last_per_key(typed_changes, ["encounter_id"], _CHANGE_ORDER_COLUMNS)
        )

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._table.read().drop("is_update")


def merge_encounter_changes(
    spark: SparkSession,
    source: str | DataFrame,
    start: DateLike,
    end: DateLike,
    output: str | None = None,
) -> DataFrame:
    """Bootstrap the central table from changes before ``start``, then merge monthly batches up to ``end`` inclusive.

    ``source`` is the change log, as a Parquet path or a DataFrame. A restart resumes from the first incomplete month.
    Subsequent calls ingest all unmerged changes, including late arrivals for earlier months. For a path source, only
    files that may contain unmerged changes are read. Returns the updated table.
    """
    batch_ends = [as_datetime(start)]
    end = as_datetime(end)
    if batch_ends[0] > end:
        raise ValueError(f"the merge would start on {start}, after its end on {end}")
    while (next_batch_end := _next_month(batch_ends[-1])) <= end:
        batch_ends.append(next_batch_end)

    changes, path = (
        (source, None)
        if isinstance(source, DataFrame)
        else (spark.read.parquet(source), source)
    )
    folder = resolve_output_folder(
        Database(spark, overrides={"encounter": source}),
        output,
        "merge_encounter_changes",
    )
    target = CentralEncounters(spark, str(folder / "encounters"))
    IncrementalSource(changes, path, "changed_at", folder / "_taken_in").feed(
        target.merge, batch_ends, through=end
    )
    return target.read()


def _next_month(timestamp: datetime) -> datetime:
    return (datetime(timestamp.year, timestamp.month, 1) + timedelta(days=31)).replace(
        day=1
    )
