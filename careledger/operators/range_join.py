"""A point-in-interval range join that avoids a per-key Cartesian product.

An equi-join with a range condition compares every point with every span of the same key. This sweep-line approach
sorts points and spans together, then searches backward from each point for the nearest span that is still open.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, when

from careledger.functions.logic import all_not_null
from careledger.operators.grouping import last_per_key, union_all
from careledger.operators.sequences import Ordering
from careledger.operators.skew import find_hot_keys

_SORT_COLUMNS = ("position", "is_point", "id")


def join_innermost_span(
    points: DataFrame, spans: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Match each point to the latest-starting span that has the same key and covers it; ties go to the highest id.

    ``points`` has an ``id`` and a time or integer ``at``. ``spans`` has an ``id`` and inclusive ``start`` and ``end``
    bounds; a null end is unbounded. The result has the keys, ``id`` and ``span_id`` of every point. ``span_id``
    is null if no span covers the point, including when its key or position is null.
    """
    is_valid = all_not_null(*keys, "at")
    invalid_points = points.filter(~is_valid).select(
        *keys, "id", lit(None).cast("long").alias("span_id")
    )
    point_rows = points.filter(is_valid).select(*keys, "at", lit(True), "id", lit(None))
    span_rows = spans.filter(all_not_null(*keys, "start")).select(
        *keys, "start", lit(False), "id", "end"
    )
    combined = span_rows.union(point_rows).toDF(*keys, *_SORT_COLUMNS, "end")

    ordering = Ordering(keys, _SORT_COLUMNS, find_hot_keys(combined, keys))
    blocks = combined.withColumn("_block", lit(0))
    if ordering.hot:
        hot_df = ordering.hot_blocks(combined)
        blocks = union_all(
            [
                blocks.filter(~ordering.hot.matches()),
                hot_df,
                _spans_from_earlier_blocks(hot_df, keys),
            ]
        )
    return _sweep_blocks(blocks, keys, like=invalid_points).unionByName(invalid_points)


def _spans_from_earlier_blocks(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replicate spans into the later blocks they overlap. Of those covering a whole block, keep only the innermost."""

    def is_open_at(position_col: str) -> Column:
        return ~F.col("is_point") & (
            F.col("end").isNull() | (F.col("end") >= F.col(position_col))
        )

    # One row per (hot key, block), so at most the number of shuffle partitions plus the number of hot keys.
    bounds = blocks.groupBy(*keys, "_block").agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )
    open_spans = (
        blocks.join(broadcast(bounds), [*keys, "_block"])
        .filter(is_open_at("last"))
        .drop("first", "last")
    )
    replicated = (
        last_per_key(open_spans, [*keys, "_block", "end"], _SORT_COLUMNS)
        .withColumnRenamed("_block", "home_block")
        .join(broadcast(bounds), list(keys))
        .filter((F.col("_block") > F.col("home_block")) & is_open_at("first"))
        .withColumn("end", when(~is_open_at("last"), F.col("end")))
    )
    return last_per_key(
        replicated.select(*blocks.columns), [*keys, "_block", "end"], _SORT_COLUMNS
    )


def _sweep_blocks(blocks: DataFrame, keys: Sequence[str], like: DataFrame) -> DataFrame:
    """Sort the blocks and match points to spans one batch at a time, carrying only open spans between batches.

    The UDF is nested so that it is pickled by value, and executors don't need this package installed.
    """
    block_key = [*keys, "_block"]
    int64_min, int64_max = -(2**63), 2**63 - 1

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_spans: list[pa.RecordBatch] = []
        for batch in batches:
            table = pa.Table.from_batches([*open_spans, batch])
            position, end = (
                table[col].cast(pa.int64()).fill_null(int64_max).to_numpy()
                for col in ("position", "end")
            )
            end = np.where(table["is_point"].to_numpy(), int64_min, end)
            key_columns = (table[col].to_numpy() for col in block_key)
            group_id = np.cumsum(
                np.any([key != np.roll(key, 1) for key in key_columns], axis=0)
            )

            # Sparse table: max_end[n] is the maximum end of the 2**n rows up to each row, used to skip whole ranges.
            match_idx, max_end = np.arange(len(table)), [end]
            for level in range(len(table).bit_length()):
                max_end.append(
                    np.maximum(
                        max_end[level],
                        max_end[level][np.maximum(match_idx - 2**level, 0)],
                    )
                )
            for level in reversed(range(len(max_end))):
                match_idx = np.where(
                    max_end[level][match_idx] < position,
                    np.maximum(match_idx - 2**level, 0),
                    match_idx,
                )
            is_unmatched = (end[match_idx] < position) | (
                group_id[match_idx] != group_id
            )
            matched = table.append_column(
                "span_id", table["id"].take(pa.array(match_idx, mask=is_unmatched))
            )
            yield from matched.filter(table["is_point"]).select(
                [*keys, "id", "span_id"]
            ).to_batches()

            superseded_until = np.maximum.accumulate(
                np.append(end, position[-1] - 1)[::-1]
            )[::-1][1:]
            open_spans = table.filter(
                (group_id == group_id[-1]) & (end > superseded_until)
            ).to_batches()

    return (
        blocks.repartition(*block_key)
        .sortWithinPartitions(*block_key, *_SORT_COLUMNS)
        .mapInArrow(sweep, like.schema)
    )
