"""Ordered window functions that tolerate data skew.

A window sorts all rows of a key in one task. To avoid that, hot keys are first range-partitioned into blocks. The
function runs within each block, and a second window, over one summary row per block, carries results across block
boundaries. Other keys use a regular window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from careledger.operators.grouping import shuffle_partitions
from careledger.operators.skew import HotKeys, null_safe_join
from careledger.sources.scratch import materialize


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


@dataclass(frozen=True)
class Ordering:
    """A window's partition keys and sort order, plus the hot keys that have too many rows for one task.

    ``order`` is ascending. It should end in a unique column, since tied rows can't be split across blocks.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    hot: HotKeys

    def with_previous(self, df: DataFrame, output_col: str, *columns: str) -> DataFrame:
        """Add a struct of the previous row's ``columns`` (lag). It is null on a key's first row."""
        value = struct(*columns)
        last = max_by(value, struct(*self.order))
        return self._scan(
            df, output_col, lag(value).over, last, lag("_summary").over, coalesce
        )

    def with_next(self, df: DataFrame, output_col: str, *columns: str) -> DataFrame:
        """Add a struct of the next row's ``columns`` (lead). It is null on a key's last row."""
        value = struct(*columns)
        first = min_by(value, struct(*self.order))
        return self._scan(
            df, output_col, lead(value).over, first, lead("_summary").over, coalesce
        )

    def with_row_number(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a 64-bit row number that starts at 1 for each key."""
        return self._scan(
            df,
            output_col,
            within=lambda window: F.row_number().over(window).cast("long"),
            summary=count("*"),
            across=lambda window: F.sum("_summary").over(preceding_frame(window)),
            merge=lambda row_number, offset: row_number + coalesce(offset, lit(0)),
        )

    def hot_blocks(self, df: DataFrame) -> DataFrame:
        """Range-partition the rows of hot keys and add a ``_block`` id that is non-decreasing in sort order.

        There is one block per shuffle partition. Range boundaries are sampled, so the result is checkpointed to keep
        them stable across reuse and retries.
        """
        ranges = df.filter(self.hot.matches()).repartitionByRange(
            shuffle_partitions(df), *self.keys, *self.order
        )
        return materialize(ranges.withColumn("_block", spark_partition_id()))

    def _scan(
        self,
        df: DataFrame,
        output_col: str,
        within: Callable[[WindowSpec], Column],
        summary: Column,
        across: Callable[[WindowSpec], Column],
        merge: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Evaluate ``within`` per block and ``across`` over the blocks' ``summary`` values, then ``merge`` the two."""
        window_expr = within(Window.partitionBy(*self.keys).orderBy(*self.order))
        if not self.hot:
            return df.withColumn(output_col, window_expr)

        blocks = self.hot_blocks(df)
        block_key = [*self.keys, "_block"]
        carryover = (
            blocks.groupBy(*block_key)
            .agg(summary.alias("_summary"))
            .select(
                *block_key,
                across(Window.partitionBy(*self.keys).orderBy("_block")).alias(
                    "_carried"
                ),
            )
            .filter(col("_carried").isNotNull())
        )
        # Force one task per block. Duplicate rows compress so well that Spark would otherwise coalesce the partitions.
        partitioned = blocks.repartitionById(shuffle_partitions(df), "_block")
        windowed = partitioned.withColumn(
            output_col, within(Window.partitionBy(*block_key).orderBy(*self.order))
        )
        # Only one key can cross each block boundary, so there are fewer carryover rows than blocks.
        joined = null_safe_join(windowed, broadcast(carryover), block_key, "left")
        hot_df = joined.withColumn(
            output_col, merge(col(output_col), col("_carried"))
        ).drop("_block", "_carried")
        return (
            df.filter(~self.hot.matches())
            .withColumn(output_col, window_expr)
            .unionByName(hot_df)
        )
