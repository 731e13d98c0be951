"""Two-pass distributed prefix sums, for sequences too large to sort in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, spark_partition_id

from careledger.operators.sequences import preceding_frame
from careledger.operators.skew import null_safe_join
from careledger.sources.scratch import materialize


def with_block_offsets(
    df: DataFrame,
    block_col: str,
    value: Column,
    output_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add the per-key sum of ``value`` over all lower-numbered blocks.

    Blocks are the partitions of a materialized table, and at most one key may span each block boundary. This keeps the
    number of broadcast offsets below the number of partitions.
    """
    block_totals = df.groupBy(*keys, block_col).agg(F.sum(value).alias(output_col))
    preceding_sum = F.sum(output_col).over(
        preceding_frame(Window.partitionBy(*keys).orderBy(block_col))
    )
    offsets = block_totals.withColumn(output_col, preceding_sum).filter(
        col(output_col).isNotNull()
    )
    joined = null_safe_join(df, broadcast(offsets), [*keys, block_col], "left")
    return joined.withColumn(output_col, coalesce(output_col, lit(0)))


def with_exclusive_prefix_sum(
    df: DataFrame,
    order_by: Sequence[Column | str],
    value: Column,
    output_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add the per-key sum of ``value`` over preceding rows. Large keys are range-partitioned by ``order_by``."""
    blocks = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_block", spark_partition_id()
        )
    )
    local_sum = F.sum(value).over(
        preceding_frame(Window.partitionBy(*keys, "_block").orderBy(*order_by))
    )
    with_offsets = with_block_offsets(blocks, "_block", value, output_col, keys)
    return with_offsets.withColumn(
        output_col, col(output_col) + coalesce(local_sum, lit(0))
    ).drop("_block")
