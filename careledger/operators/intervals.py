"""Operators on spans of integers, such as days, months or microseconds.

A span is a half-open interval from ``start`` (inclusive) to ``stop`` (exclusive).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, sequence

from careledger.operators.grouping import count_by
from careledger.operators.sequences import preceding_frame, cumulative_frame


def disjoint_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Trim overlaps from each key's spans and add the ``gap`` since the previous span (null for the first).

    A task processes one row per key and distinct start, so the spans should be in calendar units.
    """
    longest = (
        spans.filter(col("start") < col("stop"))
        .groupBy(*keys, "start")
        .agg(F.max("stop").alias("stop"))
    )
    prev_max_stop = F.max("stop").over(
        preceding_frame(Window.partitionBy(*keys).orderBy("start"))
    )
    start = greatest("start", "_reached")
    trimmed = longest.withColumn("_reached", prev_max_stop).select(
        *keys, start.alias("start"), "stop", (start - col("_reached")).alias("gap")
    )
    return trimmed.filter(col("start") < col("stop"))


def count_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the spans covering each ``position`` per key, as ``n_spans``. Uncovered positions are omitted.

    Identical spans are aggregated before the explode, so its output scales with the calendar, not the row count.
    """
    span_counts = count_by(
        spans.filter(col("start") < col("stop")), [*keys, "start", "stop"], "n_spans"
    )
    exploded = span_counts.withColumn(
        "position", explode(sequence("start", col("stop") - 1))
    )
    return exploded.groupBy(*keys, "position").agg(F.sum("n_spans").alias("n_spans"))


def as_of_join(
    df: DataFrame, events: DataFrame, keys: Sequence[str], as_of: Column, date_col: str
) -> DataFrame:
    """Add the latest ``date_col`` value from ``events`` that is on or before each row's ``as_of``.

    Both sides are unioned and sorted per key to avoid a many-to-many join. ``df`` must already be aggregated by day;
    ``events`` is deduplicated here.
    """
    days = events.select(
        *keys, date_col, col(date_col).alias("_day"), lit(False).alias("_asks")
    ).distinct()
    combined = df.withColumns({"_day": as_of, "_asks": lit(True)}).unionByName(
        days, allowMissingColumns=True
    )
    latest = F.max(date_col).over(
        cumulative_frame(Window.partitionBy(*keys).orderBy("_day", "_asks"))
    )
    return combined.withColumn(date_col, latest).filter("_asks").drop("_day", "_asks")
