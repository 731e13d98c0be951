"""Date arithmetic on naive local timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_format,
    datediff,
    last_day,
    lit,
    make_date,
    make_ym_interval,
    month,
    to_date,
    trunc,
    year,
)

DateLike = datetime | date | str


def as_datetime(moment: DateLike) -> datetime:
    """Convert ``moment`` to a naive local datetime. Strings must be in ISO format, and dates map to midnight."""
    parsed = datetime.fromisoformat(
        moment if isinstance(moment, str) else moment.isoformat()
    )
    if parsed.tzinfo is not None:
        raise ValueError(
            f"records are kept in local time, but {moment} names a time zone"
        )
    return parsed


def as_date(moment: DateLike) -> date:
    """Convert ``moment`` to a date."""
    return as_datetime(moment).date()


def last_month_end(moment: DateLike) -> date:
    """Return the latest month-end date on or before ``moment``."""
    return (as_date(moment) + timedelta(days=1)).replace(day=1) - timedelta(days=1)


def format_path_label(moment: DateLike) -> str:
    """Format ``moment`` for use in a directory name."""
    local_dt = as_datetime(moment)
    return (
        local_dt.date().isoformat()
        if local_dt.time() == time.min
        else local_dt.isoformat().replace(":", "")
    )


def timestamp_literal(moment: DateLike) -> Column:
    """Return a ``timestamp_ntz`` literal. Passing a datetime to ``F.lit`` would make it depend on the time zone."""
    return lit(as_datetime(moment).isoformat(" ")).cast("timestamp_ntz")


def day(moment: DateLike) -> Column:
    """Return a date literal."""
    return lit(as_date(moment).isoformat()).cast("date")


def is_on_or_before_day(column: str, end_date: DateLike) -> Column:
    """Return whether a timestamp falls on or before ``end_date``, in a form that allows Parquet predicate pushdown."""
    return col(column) < timestamp_literal(as_date(end_date) + timedelta(days=1))


def is_within_days_before(
    column: str, moment: DateLike, min_days: int, max_days: int
) -> Column:
    """Return whether a timestamp is ``min_days`` to ``max_days`` calendar days before ``moment``, inclusive."""
    start_date, end_date = (
        as_date(moment) - timedelta(days=days) for days in (max_days, min_days)
    )
    return (col(column) >= timestamp_literal(start_date)) & is_on_or_before_day(
        column, end_date
    )


def month_start(column: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(to_date(column), "month")


def month_number(column: Column | str) -> Column:
    """Return a sequential month index, so that a span of months is a range of integers."""
    return year(column) * 12 + month(column) - 1


def month_end(month_index: Column | str) -> Column:
    """Return the last day of the month for an index from :func:`month_number`."""
    return last_day(add_months(make_date(lit(0), lit(1), lit(1)), month_index))


def epoch_micros(column: str) -> Column:
    """Return wall-clock microseconds since 1970-01-01 00:00."""
    elapsed = col(column) - timestamp_literal("1970-01-01")
    seconds = elapsed.cast("long")
    return seconds * 1_000_000 + (
        (elapsed - seconds.cast("interval second")) * 1_000_000
    ).cast("long")


def format_date(column: Column | str) -> Column:
    """Format a date for the call lists, e.g. ``09/06/2018`` for 9 June."""
    return date_format(to_date(column), "dd/MM/yyyy")


def shift_years(column: Column, years: int) -> Column:
    """Add ``years`` to a timestamp, preserving the time of day. 29 February becomes the 28th in non-leap years."""
    return column + make_ym_interval(lit(years))


def age_years(birthdate: Column | str, as_of: Column | str) -> Column:
    """Return age rounded to the nearest 365-day year, rather than in completed years, to match the registers."""
    return F.round(datediff(as_of, birthdate) / 365).cast("int")
