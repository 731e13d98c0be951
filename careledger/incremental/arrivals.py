"""Incremental ingestion of unprocessed rows, including late-arriving data.

A facility may send a year's forms at once, so a row's timestamp doesn't show whether it has been ingested. Progress is
tracked by source file instead. A checkpoint log next to the target table records the ingested files and a watermark.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    unix_millis,
    when,
    xxhash64,
)

from careledger.functions.dates import format_path_label, timestamp_literal
from careledger.operators.grouping import union_all
from careledger.sources.files import SharedPath
from careledger.sources.scratch import new_scratch_folder


@dataclass(frozen=True)
class IncrementalSource:
    """A source ``table`` with timestamp column ``time``, data files at ``path``, and checkpoints in ``ledger``.

    Without a path, new rows can't be detected, so every call reads the full table.
    """

    table: DataFrame
    path: str | None
    time: str
    ledger: SharedPath

    def feed(
        self,
        write_batch: Callable[[str, DataFrame], None],
        batch_ends: Sequence[datetime],
        through: datetime = datetime.max,
        select: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Split unprocessed rows up to ``through`` into batches and call ``write_batch`` with each label and batch.

        ``batch_ends`` are exclusive upper bounds; any remaining rows form a final batch. Unprocessed rows are read once
        and filtered by ``select``. Labels include a content hash, so ``write_batch`` can skip labels it has already
        processed. Rewritten files are ingested again, so ``write_batch`` must tolerate rows it has already written.
        """
        checkpoints = self.ledger.names()
        files = self._files()
        time_col = col(self.time)
        ends = sorted(batch_ends)
        batch_names = [*(f"before-{format_path_label(end)}" for end in ends), "rest"]
        batch_cases = (
            when(time_col < timestamp_literal(end), batch_id)
            for batch_id, end in enumerate(ends)
        )
        batch_col = coalesce(*batch_cases, lit(len(ends)))
        unprocessed = (
            self.table
            if self.path is None
            else self._unseen(files, checkpoints, through)
        )
        rows = select(unprocessed.filter(time_col <= timestamp_literal(through)))

        spark = rows.sparkSession
        staging_path = new_scratch_folder(rows.sparkSession, "arrivals")
        batched = rows.withColumn("batch", batch_col)
        batched.write.partitionBy("batch").parquet(staging_path)
        batched = spark.read.schema(batched.schema).parquet(staging_path)
        content_hash = F.sum(xxhash64(*rows.columns).cast("decimal(38,0)"))
        for batch_id, digest in sorted(
            batched.groupBy("batch").agg(content_hash).collect()
        ):
            write_batch(
                f"{batch_names[batch_id]}-{int(digest) % 2**64:016x}",
                batched.filter(col("batch") == batch_id).drop("batch"),
            )
        checkpoint = {"through": through.isoformat(), "files": sorted(files)}
        (self.ledger / f"{len(checkpoints):09d}.json").write_text(
            json.dumps(checkpoint)
        )

    def _files(self) -> dict[str, str]:
        """Map each source file's fingerprint (path, size and modification time) to its path."""
        if self.path is None:
            return {}
        listing = (
            self.table.sparkSession.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.path)
        )
        fingerprint = concat_ws(" ", "path", "length", unix_millis("modificationTime"))
        return dict(listing.select(fingerprint, "path").collect())

    def _unseen(
        self, files: dict[str, str], checkpoints: list[str], through: datetime
    ) -> DataFrame:
        ingested_files, watermark = self._last_entry(checkpoints)

        def read_files(fingerprints: set[str]) -> DataFrame:
            if len(fingerprints) in (0, len(files)):
                return self.table if fingerprints else self.table.limit(0)
            reader = self.table.sparkSession.read.schema(self.table.schema).option(
                "basePath", self.path
            )
            return reader.parquet(*(files[fingerprint] for fingerprint in fingerprints))

        rescanned = read_files(
            files.keys() & ingested_files if watermark < through else set()
        )
        return union_all(
            [
                read_files(files.keys() - ingested_files),
                rescanned.filter(col(self.time) > timestamp_literal(watermark)),
            ]
        )

    def _last_entry(self, checkpoints: list[str]) -> tuple[set[str], datetime]:
        """Return the file fingerprints and watermark of the latest checkpoint, skipping partially written ones."""
        for name in reversed(checkpoints):
            try:
                checkpoint = json.loads((self.ledger / name).read_text())
            except json.JSONDecodeError:
                continue
            return set(checkpoint["files"]), datetime.fromisoformat(
                checkpoint["through"]
            )
        return set(), datetime.max
