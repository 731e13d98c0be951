"""Join a large table to a computed lookup while shuffling as little of the table as possible.

The lookup is materialized and counted first. If it is small, it is broadcast. If it is large but matches only part of
the table, a Bloom filter of its keys is broadcast instead, and only rows that may match are shuffled. The join strategy
never changes the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from careledger.operators.grouping import find_duplicate_groups
from careledger.operators.key_filter import KeyFilter, fits_broadcast
from careledger.operators.skew import (
    NO_HOT_KEYS,
    HotKeys,
    hot_keys_from_counts,
    lookup_join,
)
from careledger.sources.scratch import materialize


@dataclass(frozen=True)
class Lookup:
    """A narrow, materialized lookup table with one or a few rows per key, and its row count.

    With ``match_nulls``, joins are null-safe.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    size: int
    match_nulls: bool = False
    has_group_sizes: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], *, match_nulls: bool = False
    ) -> Lookup:
        """Create a lookup by eagerly checkpointing and counting ``df``.

        A checkpoint can have one file per shuffle partition, however few rows it holds. It is therefore coalesced to
        the default parallelism for the count and, if it is small, for later reads too.
        """
        df = materialize(df)
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        lookup = cls.stored(df.coalesce(parallelism), keys, match_nulls=match_nulls)
        return lookup if lookup.is_small else replace(lookup, rows=df)

    @classmethod
    def stored(
        cls, df: DataFrame, keys: Sequence[str], *, match_nulls: bool = False
    ) -> Lookup:
        """Create a lookup from a direct table scan or a checkpoint, counting its rows eagerly."""
        return cls(df, tuple(keys), df.count(), match_nulls)

    @classmethod
    def of_repeats(
        cls, df: DataFrame, keys: Sequence[str], *aggregates: Column
    ) -> Lookup:
        """Create a lookup from :func:`find_duplicate_groups` to join back to ``df``. Group sizes identify hot keys."""
        return replace(
            cls.of(find_duplicate_groups(df, keys, *aggregates), keys),
            has_group_sizes=True,
        )

    @property
    def is_small(self) -> bool:
        """Whether there are at most ``spark.careledger.broadcastRows`` rows."""
        return fits_broadcast(self.rows, self.size)

    def keyed_as(self, *keys: str) -> Lookup:
        """Return a copy of the lookup with its join key columns renamed to ``keys``."""
        renamed = self.rows.withColumnsRenamed(dict(zip(self.keys, keys, strict=True)))
        return replace(self, rows=renamed, keys=keys)

    def hashed_if_large(self) -> Lookup:
        """Return the lookup with a shuffle hash join hint, unless its row count is within the broadcast threshold.

        Without the hint, Spark broadcasts even a million narrow rows on each use, because they compress so well.
        """
        return (
            self
            if self.is_small
            else replace(self, rows=self.rows.hint("shuffle_hash"))
        )

    def join_to(
        self, df: DataFrame, how: str, *, hot: HotKeys | None = None
    ) -> DataFrame:
        """Join ``df`` to the lookup (inner, left, semi or anti). Broadcast it if small; otherwise salt hot keys."""
        lookup, hot = (
            (broadcast(self.rows), NO_HOT_KEYS) if self.is_small else (self.rows, hot)
        )
        if hot is None and self.has_group_sizes:
            hot = hot_keys_from_counts(self.rows, self.keys, col("group_size"))
        return lookup_join(
            df, lookup, self.keys, how, hot=hot, match_nulls=self.match_nulls
        )

    def join_to_few(
        self, df: DataFrame, how: str, *, hot: HotKeys | None = None
    ) -> DataFrame:
        """Like :meth:`join_to`, for when few rows of ``df`` match. Rows rejected by the Bloom filter skip the shuffle.

        A left or anti join to a large lookup reads ``df`` twice, so ``df`` should be a scan.
        """
        key_filter = KeyFilter(self.rows.select(*self.keys), self.size)
        if self.is_small or not key_filter.is_useful:
            return self.join_to(df, how, hot=hot)
        candidates, unmatched = key_filter.split(df)
        joined = self.join_to(candidates, how, hot=hot)
        return (
            joined
            if how in ("inner", "left_semi")
            else joined.unionByName(unmatched, allowMissingColumns=True)
        )
