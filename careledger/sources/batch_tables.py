"""Parquet tables updated in batches, for incremental and streaming jobs.

Parquet can't be updated in place, and rewriting a large table for every small batch is too expensive. Each batch is
therefore written to its own folder and committed with an empty marker file. Interrupted batches are rewritten, and
committed batches are skipped by label, so writes are idempotent. Concurrent writers are not supported.

Within a batch, rows are partitioned by a coarse key and sorted into small Parquet pages. A batch reads only the
partitions it affects and, if it has few keys, only the pages that contain those keys.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, lit, pmod, xxhash64
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from careledger.functions.dates import month_number
from careledger.operators.grouping import last_per_key, union_all
from careledger.operators.lookups import Lookup
from careledger.operators.pushdown import any_condition, build_key_predicates
from careledger.operators.skew import NO_HOT_KEYS
from careledger.sources.files import SharedPath

# Compact a partition once it exceeds this many batches, to limit the folders and row versions merged on read.
COMPACT_AFTER = 24
# Partition ids are taken modulo this value, which caps the number of partition folders.
MAX_PARTITIONS = 4096
# Rows per Parquet page. A key lookup reads about this many rows from each candidate file.
PAGE_ROWS = 256
# Maximum number of scans per lookup, each filtered by the keys of its own partitions.
_SCANS = 16
_COMPACTED = "compacted"
_PARTITION = "partition"


def by_quarter(time_column: str) -> Column:
    """Return a quarterly partition expression, for rows that arrive close to their event time."""
    return floor(month_number(time_column) / 3)


def by_range(row_id: str, ids_per_partition: int = 2**20) -> Column:
    """Return a range partition expression for sequential ids. Central id blocks start in different partitions."""
    return floor(col(row_id) / ids_per_partition) + 61 * floor(col(row_id) / 2**32)


def by_hash(key: str, n_partitions: int = 16) -> Column:
    """Return a hash partition expression, for batches with few distinct key values."""
    return pmod(xxhash64(key), lit(n_partitions))


class _Batch(NamedTuple):
    number: int
    label: str

    def __str__(self) -> str:
        return f"{self.number:09d}-{self.label}"


class AppendTable:
    """A table that appends each labelled batch exactly once. Its ``partitioning`` must never change."""

    def __init__(
        self,
        spark: SparkSession,
        folder: SharedPath,
        schema: StructType,
        partitioning: Column,
        sort_by: Sequence[str] = (),
        condense: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._partition = pmod(
            coalesce(partitioning, lit(-1)), lit(MAX_PARTITIONS)
        ).alias(_PARTITION)
        self._sort_by = sort_by
        self._condense = condense
        self._batches: dict[_Batch, list[int]] = {}
        self._current: dict[int, list[_Batch]] = {}
        partitions_by_batch = defaultdict(list)
        for batch, partition in self._stored_partitions("*"):
            partitions_by_batch[batch].append(partition)
        for marker in (folder / "_committed").names():
            number, _, label = marker.partition("-")
            self._note(_Batch(int(number), label), partitions_by_batch[marker])

    @property
    def labels(self) -> list[str]:
        """The batch labels in commit order, excluding compactions."""
        return [batch.label for batch in self._batches if batch.label != _COMPACTED]

    @property
    def n_batches(self) -> int:
        """The number of committed batches, including compactions."""
        return len(self._batches)

    def has(self, label: str) -> bool:
        """Return whether a batch with this label has been committed."""
        return label in self.labels

    def is_compact(self, partition: int) -> bool:
        """Return whether all current rows of a partition are in a single batch."""
        return len(self._current[partition]) == 1

    def partitions(self, near: DataFrame | None = None) -> list[int]:
        """List the stored partitions, optionally limited to those that the rows of ``near`` map to."""
        if near is None or not self._current:
            return sorted(self._current)
        target_partitions = near.select(self._partition).distinct().collect()
        return sorted(
            self._current.keys() & {partition for (partition,) in target_partitions}
        )

    def append(self, label: str, rows: DataFrame) -> None:
        """Append a batch, unless its label is already committed."""
        if label == _COMPACTED or not re.fullmatch(r"[\w.-]+", label):
            raise ValueError(
                f"{label!r} can't label a batch: it is reserved, or is no plain folder name"
            )
        if self.has(label):
            return
        if fragmented := [
            partition
            for partition, batches in self._current.items()
            if len(batches) > COMPACT_AFTER
        ]:
            self._commit(
                _COMPACTED, self._condense(self.read(fragmented)), replacing=fragmented
            )
        self._commit(label, rows)

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the committed rows from the given :meth:`partitions`, or from all partitions by default."""
        selected = self._current if partitions is None else partitions
        return self._load(
            [
                (batch, partition)
                for partition in selected
                for batch in self._current[partition]
            ]
        )

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read all stored rows that match ``rows`` on partition and first sort key. May include non-matching rows."""
        filters = (
            build_key_predicates(rows, self._sort_by[0], self._partition)
            if self._current
            else {}
        )
        if filters is None:
            return self.read(self.partitions(near=rows))
        scan_groups = defaultdict(list)
        for partition in filters.keys() & self._current.keys():
            scan_groups[partition % _SCANS].append(partition)
        scans = [
            self.read(group).filter(any_condition([*map(filters.get, group)]))
            for group in scan_groups.values()
        ]
        return union_all(scans or [self.read([])])

    def read_batch(self, label: str) -> DataFrame:
        """Read the rows of the batch with this label."""
        matching_batches = [batch for batch in self._batches if batch.label == label]
        return self._load(
            [
                (batch, partition)
                for batch in matching_batches
                for partition in self._batches[batch]
            ]
        )

    def superseded_folders(self) -> list[str]:
        """List the folders superseded by compaction. They are safe to delete once all earlier reads have finished."""
        stored = [
            (batch, partition)
            for batch, partitions in self._batches.items()
            for partition in partitions
        ]
        return [
            self._path(batch, partition)
            for batch, partition in stored
            if batch not in self._current[partition]
        ]

    def _commit(
        self, label: str, rows: DataFrame, replacing: Sequence[int] = ()
    ) -> None:
        batch = _Batch(self.n_batches, label)
        rows = rows.select(*self._schema.names, self._partition)
        order = [_PARTITION, *self._sort_by]
        # Compaction range-partitions so each key is in one file. That needs a second pass, which a micro-batch can't do.
        shuffled = (
            rows.repartitionByRange(*order)
            if replacing and self._sort_by
            else rows.hint("rebalance", _PARTITION)
        )
        writer = (
            shuffled.sortWithinPartitions(*order)
            .write.partitionBy(_PARTITION)
            .mode("overwrite")
        )
        options = {
            "partitionOverwriteMode": "static",
            "parquet.page.row.count.limit": PAGE_ROWS,
        }
        writer.options(**options).parquet(f"{self._folder}/{batch}")
        for partition in replacing:
            # The folder must exist even if compaction leaves the partition empty.
            (
                SharedPath(self._spark, self._path(batch, partition)) / "_compacted"
            ).write_text()
        (self._folder / f"_committed/{batch}").write_text()
        self._note(
            batch, [partition for _, partition in self._stored_partitions(str(batch))]
        )

    def _note(self, batch: _Batch, partitions: list[int]) -> None:
        self._batches[batch] = partitions
        for partition in partitions:
            previous_batches = (
                [] if batch.label == _COMPACTED else self._current.get(partition, [])
            )
            self._current[partition] = [*previous_batches, batch]

    def _stored_partitions(self, batch_glob: str) -> list[tuple[str, int]]:
        folders = [
            path.split("/")[-2:]
            for path in self._folder.matching(f"{batch_glob}/{_PARTITION}=*")
        ]
        return [
            (batch, int(partition.partition("=")[2])) for batch, partition in folders
        ]

    def _path(self, batch: _Batch, partition: int) -> str:
        return f"{self._folder}/{batch}/{_PARTITION}={partition}"

    def _load(self, folders: Sequence[tuple[_Batch, int]]) -> DataFrame:
        if not folders:
            return self._spark.createDataFrame([], self._schema).limit(0)
        return self._spark.read.schema(self._schema).parquet(
            *(self._path(*folder) for folder in folders)
        )


class KeyedTable:
    """A merge-on-read table with one row per key. Batches store only changes; reads return each key's latest version.

    The latest version is the greatest by the ``precedence`` columns, with ties broken by the most recent batch.
    ``partitioning`` may reference only key columns that are present in every ``within`` DataFrame.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: SharedPath,
        schema: StructType,
        keys: Sequence[str],
        partitioning: Column,
        precedence: Sequence[Column | str] = (),
    ) -> None:
        self._columns = schema.names
        self._keys = list(keys)
        self._precedence = [*precedence, "_batch"]
        log_schema = StructType(
            [
                *schema,
                StructField("_batch", IntegerType()),
                StructField("_removed", BooleanType()),
            ]
        )
        self.versions = AppendTable(
            spark,
            folder,
            log_schema,
            partitioning,
            self._keys,
            condense=self._last_versions,
        )

    def upsert(self, label: str, rows: DataFrame) -> None:
        """Upsert ``rows``, unless the label is already committed. Expects at most one row per key."""
        self._store(label, rows.withColumn("_removed", lit(False)))

    def replace(
        self, label: str, rows: DataFrame, within: DataFrame | None = None
    ) -> None:
        """Insert, update and delete rows so that ``read(within)`` equals ``rows``. Unchanged rows are not rewritten."""
        if not self.versions.n_batches:
            self.upsert(label, rows)
            return
        combined = (
            self.read(within)
            .withColumn("_removed", lit(True))
            .unionByName(rows.select(*self._columns).withColumn("_removed", lit(False)))
        )
        counts = combined.groupBy(*self._columns).agg(
            count("*").alias("_sides"), F.max("_removed").alias("_removed")
        )
        self._store(label, counts.filter(col("_sides") == 1))

    def read(self, within: DataFrame | None = None) -> DataFrame:
        """Read the current rows. ``within`` contains some or all key columns and limits the read to matching keys."""
        partitions = self.versions.partitions()
        if within is not None and partitions:
            lookup = Lookup.of(within.distinct(), within.columns, match_nulls=True)
            # A full key has only a few versions, but a partial key can match any number of rows and may be skewed.
            hot_keys = NO_HOT_KEYS if set(within.columns) == set(self._keys) else None
            candidates = self.versions.read_near(lookup.rows)
            return self._last_versions(
                lookup.join_to_few(candidates, "left_semi", hot=hot_keys)
            ).select(*self._columns)
        compact_partitions = set(filter(self.versions.is_compact, partitions))
        merged = self._last_versions(
            self.versions.read(set(partitions) - compact_partitions)
        )
        return (
            self.versions.read(compact_partitions)
            .unionByName(merged)
            .select(*self._columns)
        )

    def _store(self, label: str, rows: DataFrame) -> None:
        self.versions.append(
            label, rows.withColumn("_batch", lit(self.versions.n_batches))
        )

    def _last_versions(self, versions: DataFrame) -> DataFrame:
        # An update writes a tombstone and a new row in the same batch; the new row takes precedence.
        not_removed = ~col("_removed")
        return last_per_key(
            versions, self._keys, [*self._precedence, not_removed]
        ).filter(not_removed)
