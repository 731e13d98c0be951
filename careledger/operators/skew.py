"""Hot key detection and salted joins for skewed data.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle. That excludes joining
rows to an aggregate over the same key, which is how most of these jobs attach a group's result to its rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from careledger.operators.grouping import shuffle_partitions

HOT_KEY_ROWS_SETTING = "spark.careledger.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 200_000

# The most frequent hot keys are listed individually; the rest are tracked in a fixed number of hash buckets. A non-hot
# key in such a bucket is also treated as hot, which costs little and does not affect results.
MAX_LISTED_KEYS = 1000
_HASH_BUCKETS = 2**16
_SAMPLED_ROWS_AT_THRESHOLD = 100


@dataclass(frozen=True)
class HotKeys:
    """Hot keys, identified by ``hashes`` or hash buckets (``classes``), and how many tasks to spread each across.

    They affect only how rows are partitioned, never the result.
    """

    columns: tuple[tuple[str, str], ...]
    hashes: tuple[int, ...]
    spread: int = 1
    classes: tuple[int, ...] = ()
    class_spread: int = 1

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def matches(self) -> Column:
        """Return a hot key predicate. It is never null, and is consistent across DataFrames with the key columns."""
        is_listed, in_hot_bucket = self._tiers()
        return is_listed | in_hot_bucket

    def tasks(self) -> Column:
        """Return the number of tasks (the salt factor) for a row's key."""
        is_listed, in_hot_bucket = self._tiers()
        return (
            when(is_listed, self.spread)
            .when(in_hot_bucket, self.class_spread)
            .otherwise(1)
        )

    def _tiers(self) -> tuple[Column, Column]:
        # Build SQL strings, since a Column expression needs a JVM call for every value.
        key_hash = f"xxhash64({', '.join(f'CAST(`{name}` AS {dtype})' for name, dtype in self.columns)})"
        tiers = (
            (key_hash, self.hashes),
            (f"pmod({key_hash}, {_HASH_BUCKETS})", self.classes),
        )
        conditions = (
            f"{key} IN ({', '.join(map(str, values))})" if values else "false"
            for key, values in tiers
        )
        return tuple(map(expr, conditions))


# For keys that are known to be unique.
NO_HOT_KEYS = HotKeys((), ())


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Estimate from a sample which keys, including null, have more rows than ``spark.careledger.hotKeyRows``.

    This eagerly runs a Spark job over the key columns, so ``rows`` should be a scan or a checkpoint.
    """
    fraction = min(1.0, _SAMPLED_ROWS_AT_THRESHOLD / hot_key_threshold(rows))
    counts = (
        rows.select(*keys)
        .sample(fraction=fraction, seed=0)
        .groupBy(*keys)
        .agg(F.count("*").alias("_sampled"))
    )
    return hot_keys_from_counts(counts, keys, col("_sampled") / fraction)


def hot_keys_from_counts(
    counts: DataFrame, keys: Sequence[str], n_rows: Column
) -> HotKeys:
    """Like :func:`find_hot_keys`, but using precomputed row counts per key."""
    threshold = hot_key_threshold(counts)
    keys_df = counts.select(*keys)
    hot_counts = counts.filter(n_rows > threshold).select(
        xxhash64(*keys).alias("key"), n_rows.alias("count")
    )
    top_keys = hot_counts.orderBy(desc("count")).take(MAX_LISTED_KEYS)
    top_counts = dict(top_keys)
    n_partitions = shuffle_partitions(counts)

    def get_spread(count: float, max_tasks: int) -> int:
        return min(math.ceil(count / threshold), max_tasks)

    hot = HotKeys(
        tuple(keys_df.dtypes),
        tuple(top_counts),
        get_spread(max(top_counts.values(), default=1), n_partitions),
    )
    if len(top_keys) < MAX_LISTED_KEYS:
        return hot
    buckets = hot_counts.select(pmod("key", lit(_HASH_BUCKETS))).distinct().collect()
    # Unlisted keys have fewer rows than any listed key, so this keeps each split below the average partition size.
    bucket_spread = get_spread(
        min(top_counts.values()), n_partitions // MAX_LISTED_KEYS + 2
    )
    return replace(
        hot, classes=tuple(bucket for (bucket,) in buckets), class_spread=bucket_spread
    )


def hot_key_threshold(rows: DataFrame) -> int:
    """Return the row count above which a key is considered hot in this session."""
    return int(
        rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match each other."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    hot: HotKeys | None = None,
    match_nulls: bool = False,
) -> DataFrame:
    """Perform a salted inner, left, semi or anti join of many rows per key to a lookup with one or a few per key.

    A hot key's rows are salted across several tasks, and its lookup entry is replicated to each. Other keys are joined
    as usual. Pass ``hot`` if it is already known, or is cheaper to detect in the source table of ``rows``.
    """
    keys = list(keys)
    hot = find_hot_keys(rows, keys) if hot is None else hot
    if hot:
        # Salt by partition id, which is stable across retries and can separate even identical rows.
        salt = spark_partition_id() % hot.tasks()
        salts = sequence(lit(0), hot.tasks() - 1)
        rows = rows.withColumn("_salt", salt)
        lookup = lookup.withColumn("_salt", explode(salts))
        keys.append("_salt")
    joined = (
        null_safe_join(rows, lookup, keys, how)
        if match_nulls
        else rows.join(lookup, keys, how)
    )
    return joined.drop("_salt")


def shuffled_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run :func:`lookup_join` as a shuffle hash join, for a lookup that grows with the data (e.g. a row per patient).

    The lookup is never broadcast, however small its compressed files are. Each task builds a hash table from its
    partition of the lookup, so ``rows`` is streamed without sorting or spilling.
    """
    return lookup_join(rows, lookup.hint("shuffle_hash"), keys, how, hot=hot)
