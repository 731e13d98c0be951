"""Drug pickups aggregated by calendar day.

Patient history analyses order pickup days rather than encounters. Each patient has at most one row per day regardless
of encounter count, so window partitions stay small even for a skewed record shared by all walk-in visitors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, lead, to_date

from careledger.cohorts.forms import Answer, with_answers
from careledger.functions.dates import DateLike, is_on_or_before_day
from careledger.functions.logic import matches_concept, is_encounter_type
from careledger.sources.database import Database

# Days of supply assumed when a pickup has no usable next-pickup date.
DEFAULT_SUPPLY_DAYS = 30
# A patient who is overdue by more than this many days has interrupted treatment.
LOST_AFTER_DAYS = 60


def get_pickups(db: Database, end_date: DateLike | None = None) -> DataFrame:
    """Return live pickup encounters with a non-null timestamp, up to and including ``end_date`` if given."""
    time_col = "encounter_datetime"
    date_filter = (
        col(time_col).isNotNull()
        if end_date is None
        else is_on_or_before_day(time_col, end_date)
    )
    encounters = db.live("encounter").filter(
        is_encounter_type(db.codes.pickup_type) & date_filter
    )
    return encounters.select(
        "encounter_id",
        "patient_id",
        "location_id",
        time_col,
        to_date(time_col).alias("pickup_day"),
    )


def with_due_date(db: Database, encounters: DataFrame) -> DataFrame:
    """Add ``due_at``, the latest next-pickup date on each encounter, or null if it has none."""
    return with_answers(
        db,
        encounters,
        Answer("due_at", matches_concept(db.codes.next_pickup), "value_datetime"),
    )


def expected_day() -> Column:
    """Return the date of ``due_at``, falling back to ``pickup_day`` plus the default days of supply."""
    return coalesce(to_date("due_at"), date_add("pickup_day", DEFAULT_SUPPLY_DAYS))


def pickup_days(db: Database, end_date: DateLike | None = None) -> DataFrame:
    """Return distinct ``patient_id`` and ``pickup_day`` pairs across all facilities."""
    return get_pickups(db, end_date).select("patient_id", "pickup_day").distinct()


def build_pickup_schedule(
    db: Database,
    end_date: DateLike | None = None,
    keys: Sequence[str] = ("patient_id",),
) -> DataFrame:
    """Return one row per key and pickup day, with that day's latest ``due_day`` and the ``next_pickup_day``."""
    grouped_by_day = with_due_date(db, get_pickups(db, end_date)).groupBy(
        *keys, "pickup_day"
    )
    due_dates = grouped_by_day.agg(to_date(F.max("due_at")).alias("due_day"))
    return due_dates.withColumn(
        "next_pickup_day", lead("pickup_day").over(pickup_window(keys))
    )


def pickup_window(keys: Sequence[str] = ("patient_id",)) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ascending ``pickup_day``."""
    return Window.partitionBy(*keys).orderBy("pickup_day")
