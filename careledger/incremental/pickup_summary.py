"""Incrementally maintained summary of each patient's pickups, including late-arriving forms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct
from pyspark.sql.types import StructType

from careledger.cohorts.forms import PATIENT_FACILITY_KEY
from careledger.functions.dates import DateLike, as_datetime
from careledger.functions.logic import is_live, is_encounter_type
from careledger.incremental.arrivals import IncrementalSource
from careledger.operators.key_filter import KeyFilter
from careledger.operators.skew import null_safe_join
from careledger.sources.batch_tables import AppendTable, KeyedTable, by_hash, by_quarter
from careledger.sources.database import Source, open_database
from careledger.sources.delivery import resolve_output_folder
from careledger.sources.files import SharedPath
from careledger.vocabulary import Vocabulary

QUARTERS_OF_2018 = (
    "2018-01-01",
    "2018-04-01",
    "2018-07-01",
    "2018-10-01",
    "2019-01-01",
)

_PICKUP_TIME_KEY = [*PATIENT_FACILITY_KEY, "encounter_datetime"]
_TIMES_SCHEMA = "patient_id long, location_id int, encounter_datetime timestamp_ntz, encounter_id long, is_new boolean"
_SUMMARY_SCHEMA = """
    patient_id long, location_id int, first_pickup timestamp_ntz, last_pickup timestamp_ntz,
    n_pickups long, last_encounter_id long
"""


class PickupSummary:
    """Tracks first and last pickup, distinct pickup time count and last encounter id per patient and facility.

    Processed pickup times are stored alongside the summary to deduplicate forms across batches.
    """

    def __init__(
        self, spark: SparkSession, folder: str, codes: Vocabulary | None = None
    ) -> None:
        root = SharedPath(spark, folder)
        self._codes = codes or Vocabulary()
        times_schema = StructType.fromDDL(_TIMES_SCHEMA)
        summary_schema = StructType.fromDDL(_SUMMARY_SCHEMA)
        self._times = AppendTable(
            spark,
            root / "pickup_times",
            times_schema,
            by_quarter("encounter_datetime"),
            _PICKUP_TIME_KEY,
        )
        self._summary = KeyedTable(
            spark,
            root / "summary",
            summary_schema,
            PATIENT_FACILITY_KEY,
            by_hash("location_id"),
        )

    def counted(self, encounters: DataFrame) -> DataFrame:
        """Filter encounters to non-voided pickups with a non-null timestamp."""
        return encounters.filter(
            is_live()
            & is_encounter_type(self._codes.pickup_type)
            & col("encounter_datetime").isNotNull()
        )

    def add(self, label: str, encounters: DataFrame) -> None:
        """Ingest a batch unless its label has already been processed. Only affected patients' rows are written."""
        self._finish()
        if self._times.has(label):
            return
        pickups = self.counted(encounters)
        existing = self._times.read_near(pickups).filter("is_new")
        existing = (
            KeyFilter.of(pickups.select(*_PICKUP_TIME_KEY))
            .narrow(existing)
            .select(*_PICKUP_TIME_KEY, lit(True).alias("known"))
        )
        incoming = pickups.groupBy(*_PICKUP_TIME_KEY).agg(
            F.max("encounter_id").alias("encounter_id")
        )
        self._times.append(
            label,
            null_safe_join(incoming, existing, _PICKUP_TIME_KEY, "left").withColumn(
                "is_new", isnull("known")
            ),
        )
        self._finish()

    def read(self) -> DataFrame:
        """Return the current summary."""
        return self._summary.read()

    def _finish(self) -> None:
        """Apply pending pickup time batches to the summary.

        An interruption between writing the pickup times and writing the summary leaves the summary one batch behind.
        """
        for label in self._times.labels[len(self._summary.versions.labels) :]:
            self._summarize(label)

    def _summarize(self, label: str) -> None:
        increments = self._times.read_batch(label).select(
            *PATIENT_FACILITY_KEY,
            col("encounter_datetime").alias("first_pickup"),
            col("encounter_datetime").alias("last_pickup"),
            col("is_new").cast("long").alias("n_pickups"),
            col("encounter_id").alias("last_encounter_id"),
        )
        partial_aggregates = self._summary.read(
            within=increments.select(*PATIENT_FACILITY_KEY)
        ).unionByName(increments)
        combined = partial_aggregates.groupBy(*PATIENT_FACILITY_KEY).agg(
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            F.sum("n_pickups").alias("n_pickups"),
            F.max(struct("last_pickup", "last_encounter_id"))[
                "last_encounter_id"
            ].alias("last_encounter_id"),
        )
        self._summary.upsert(label, combined)


def refresh_pickup_summary(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batch_ends: Sequence[DateLike] = QUARTERS_OF_2018,
) -> DataFrame:
    """Incrementally refresh a stored :class:`PickupSummary` from the encounter table, batched by ``date_created``.

    Each call reads only files added or modified since the previous call, regardless of how old their rows are. As long
    as the encounter table is append-only, the result matches a full recomputation.
    """
    db = open_database(spark, source, "encounter")
    folder = resolve_output_folder(db, output, "refresh_pickup_summary")
    summary = PickupSummary(spark, str(folder), db.codes)
    encounter_source = IncrementalSource(
        db.table("encounter"),
        db.path("encounter"),
        "date_created",
        folder / "_taken_in",
    )
    encounter_source.feed(
        summary.add, [*map(as_datetime, batch_ends)], select=summary.counted
    )
    return summary.read()
