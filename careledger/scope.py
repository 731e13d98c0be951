"""Reporting period and facility filters, with defaults for the recurring jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col

from careledger.functions.dates import (
    DateLike,
    as_datetime,
    format_path_label,
    timestamp_literal,
)

# The call list's reporting period and facility.
CALL_LIST_START = "2017-07-21"
CALL_LIST_END = "2018-06-20"
CALL_LIST_FACILITY = 418

# The register's reporting period and facility. Full-history analyses also use this period.
REGISTER_START = "2010-09-21"
REGISTER_END = "2018-12-20"
REGISTER_FACILITY = 212

# The national code, location id and cut-off date for a facility's database handover.
HANDOVER_CODE = "200693"
HANDOVER_FACILITY = 410
HANDOVER_CUTOFF = "2018-12-20"

# A form entered more than this many days after its event is a late entry.
LATE_ENTRY_DAYS = 30


@dataclass(frozen=True)
class Scope:
    """A reporting period with inclusive bounds, for one facility or all facilities.

    Bounds are timestamps: a date is interpreted as midnight, so later times on the end date are excluded. A bound of
    ``None`` leaves that side unbounded.
    """

    start: DateLike | None = None
    end: DateLike | None = None
    facility: int | None = None

    def __post_init__(self) -> None:
        bounds = [
            as_datetime(bound) for bound in (self.start, self.end) if bound is not None
        ]
        if bounds != sorted(bounds):
            raise ValueError(
                f"the period starts on {self.start}, after its end on {self.end}"
            )

    @property
    def label(self) -> str:
        """The period formatted as a folder name."""
        return "_".join(
            "open" if bound is None else format_path_label(bound)
            for bound in (self.start, self.end)
        )

    def at_facility(self) -> Column:
        """Return the facility predicate. Rows with a null ``location_id`` never match."""
        location = col("location_id")
        return (
            location.isNotNull() if self.facility is None else location == self.facility
        )

    def by_end(self, column: str) -> Column:
        """Return a predicate for timestamps in ``column`` at or before the end of the period."""
        return (
            col(column).isNotNull()
            if self.end is None
            else col(column) <= timestamp_literal(self.end)
        )

    def in_period(self, column: str) -> Column:
        """Return a predicate for timestamps in ``column`` within the period."""
        return (
            self.by_end(column)
            if self.start is None
            else (col(column) >= timestamp_literal(self.start)) & self.by_end(column)
        )
