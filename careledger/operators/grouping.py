"""Reductions to a few rows per key. Each aggregates partially before the shuffle, so hot keys cost nothing extra."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    xxhash64,
)

Aggregate = Callable[[Column | str], Column]


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, for parallelizing work far larger than its input suggests."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def stack_tables(tables: Mapping[str, DataFrame], *columns: Column | str) -> DataFrame:
    """Union the given columns of several tables, with a leading ``table_name`` column."""
    return union_all(
        df.select(lit(name).alias("table_name"), *columns)
        for name, df in tables.items()
    )


def count_by(df: DataFrame, keys: Sequence[Column | str], output_col: str) -> DataFrame:
    """Return the row count per key in ``output_col``."""
    return df.groupBy(*keys).agg(count("*").alias(output_col))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by`` with nulls first."""
    return _pick_row(df, keys, order_by, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key, ordered by ``order_by`` with nulls first."""
    return _pick_row(df, keys, order_by, max_by)


def _pick_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    aggregated = df.groupBy(*keys).agg(
        agg_func(struct(*value_cols), struct(*order_by)).alias("_row")
    )
    return aggregated.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], size: int, rank: str
) -> DataFrame:
    """Return the first ``size`` rows per key by ``order_by``, numbered from 1 in column ``rank``.

    Rows are first ranked within salt buckets, as many as there are shuffle partitions. Only the top rows of each
    bucket reach the final ranking, which runs in a single task for each key.
    """
    salt = pmod(xxhash64(*order_by), lit(shuffle_partitions(df)))
    for partition_cols in ([*keys, salt], keys):
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        df = df.withColumn(rank, row_number).filter(col(rank) <= size)
    return df


def aggregate_across_sources(
    sources: Iterable[DataFrame], keys: Sequence[str], column: str, agg_func: Aggregate
) -> DataFrame:
    """Aggregate ``column`` per key across all sources, e.g. with min or max. Keys with only nulls are omitted."""
    combined = union_all(source.select(*keys, column) for source in sources)
    return (
        combined.filter(col(column).isNotNull())
        .groupBy(*keys)
        .agg(agg_func(column).alias(column))
    )


def find_duplicate_groups(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the duplicate keys, including null keys, with ``group_size`` and any additional aggregates."""
    groups = df.groupBy(*keys).agg(count("*").alias("group_size"), *aggregates)
    return groups.filter(col("group_size") >= 2)
