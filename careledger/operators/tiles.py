"""A skew-aware many-to-many join, partitioned by output pairs per key because input row counts understate the work."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from careledger.operators.grouping import shuffle_partitions, stack_tables
from careledger.operators.lookups import Lookup

# Approximate number of rows from each side that a task joins.
TILE_ROWS = 1000

_SIDES = ("_left", "_right")


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner join distinct rows, salting hot keys on both sides so that each pair of buckets is joined separately.

    Each side is read twice, so it should be a scan or a checkpoint.
    """
    counts = (count_if(col("table_name") == side).alias(side) for side in _SIDES)
    key_counts = (
        stack_tables(dict(zip(_SIDES, (left, right))), *keys)
        .groupBy(*keys)
        .agg(*counts)
    )
    hot_keys = key_counts.filter(
        col("_left").cast("double") * col("_right") > tile_rows**2
    )
    buckets = Lookup.of(
        hot_keys.select(
            *keys, *(ceil(col(side) / tile_rows).alias(side) for side in _SIDES)
        ),
        keys,
    )
    join_keys = [*keys, *_SIDES] if buckets.size else list(keys)

    def assign_tiles(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        if buckets.size:
            salt = pmod(xxhash64(*df.columns), coalesce(this_side, lit(1)))
            other_salts = explode(sequence(lit(0), coalesce(other_side, lit(1)) - 1))
            df = (
                buckets.join_to(df, "left")
                .withColumn(this_side, salt)
                .withColumn(other_side, other_salts)
            )
        # An explicit partition count stops AQE from coalescing partitions that are only small before the join.
        return df.repartition(shuffle_partitions(df), *join_keys)

    return (
        assign_tiles(left, *_SIDES)
        .join(assign_tiles(right, *reversed(_SIDES)).hint("merge"), join_keys)
        .drop(*_SIDES)
    )
