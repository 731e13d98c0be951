"""Overwrite a job's output tables as a set, with support for resuming interrupted runs."""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from careledger.session import settings_for_now
from careledger.sources.database import Database, table_path
from careledger.sources.files import SharedPath
from careledger.sources.manifest import Manifest, UnfinishedOutputError
from careledger.sources.parallel import map_concurrently
from careledger.sources.scratch import with_compression, materialize, new_scratch_folder

logger = logging.getLogger(__name__)

# A task that reads only a few partitions can keep a writer open for each, avoiding Spark's sort before the write.
_UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


def resolve_output_folder(db: Database, output: str | None, job: str) -> SharedPath:
    """Return the ``output`` folder, which must not overlap the source tables, or a new scratch folder if unset."""
    folder = SharedPath(db.spark, output or new_scratch_folder(db.spark, job))
    for path in db.paths() if output else ():
        if folder.overlaps(SharedPath(db.spark, path)):
            raise ValueError(
                f"a job must not write into a source folder, but {folder} overlaps the input {path}"
            )
    logger.info("%s writes to %s", job, folder)
    return folder


def partitioned_writer(
    df: DataFrame, column: str, sort_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Return a writer partitioned by ``column``.

    Rebalancing writes each small partition as one file and splits large partitions across tasks.
    """
    return (
        df.hint("rebalance", column)
        .sortWithinPartitions(column, *sort_by)
        .write.partitionBy(column)
    )


def _is_partitioned_by(df: DataFrame, column: str) -> bool:
    files = df.inputFiles()
    return bool(files) and all(f"/{column}=" in path for path in files)


@dataclass(frozen=True)
class OutputWriter:
    """Writes the output tables of a single run. Created by :func:`deliver`."""

    spark: SparkSession
    folder: SharedPath
    run: str
    grouped: frozenset[tuple[str, str]] = frozenset()

    @contextmanager
    def keeping_layout(
        self, sources: Mapping[str, DataFrame], column: str | None
    ) -> Iterator[OutputWriter]:
        """Yield a writer for the same run that preserves the source partitioning of the named tables.

        Each table must be a row-wise transformation of its source. If the source is already partitioned by
        ``column``, the table is written to the same partitions without a shuffle.
        """
        partitioned = frozenset(
            (name, column)
            for name, df in sources.items()
            if column and _is_partitioned_by(df, column)
        )
        with settings_for_now(self.spark, _UNSORTED_WRITES if partitioned else {}):
            yield replace(self, grouped=partitioned)

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite a table and read it back. The write is skipped if this run has already completed it."""
        path = self._target(name)
        success_marker = path / f"_finished_{self.run}"
        if not success_marker.exists():
            writer = self._writer(name, df, partition_by, sort_by)
            writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
                str(path)
            )
            success_marker.write_text()
        return self._read(path, like=df)

    def write_all(
        self, tables: Mapping[str, DataFrame], partition_by: str | None = None
    ) -> dict[str, DataFrame]:
        """Write independent tables concurrently."""
        return map_concurrently(
            self.spark,
            tables,
            lambda name: self.write(name, tables[name], partition_by),
        )

    def write_partitions(
        self, name: str, df: DataFrame, column: str, values: Sequence[object]
    ) -> DataFrame:
        """Overwrite only the listed partitions of a table, including any that are now empty, and read them back."""
        path = self._target(name)
        stale_partitions = set(path.names()) & {f"{column}={value}" for value in values}
        df = df.filter(df[column].isin(*values))
        if stale_partitions:
            df = materialize(df)
            stale_partitions -= {
                f"{column}={value}"
                for (value,) in df.select(column).distinct().collect()
            }
        writer = self._writer(name, df, column).mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(str(path))
        # Dynamic overwrite leaves stale rows in partitions that receive no new data, so clear those explicitly.
        for partition in stale_partitions:
            df.drop(column).limit(0).write.mode("overwrite").parquet(
                f"{path}/{partition}"
            )
        stored = self._read(path, like=df)
        return stored.filter(stored[column].isin(*values))

    def under(self, name: str) -> OutputWriter:
        """Return a writer for the same run that writes to a subfolder."""
        return replace(self, folder=self.folder / name)

    def once(self, step: str, action: Callable[[], object]) -> None:
        """Run a step that writes its own output, unless this run has already completed it."""
        success_marker = self.folder / f"_finished_{step}_{self.run}"
        if not success_marker.exists():
            action()
            success_marker.write_text()

    def _writer(
        self, name: str, df: DataFrame, column: str | None, sort_by: Sequence[str] = ()
    ) -> DataFrameWriter:
        if (name, column) in self.grouped and not sort_by:
            return with_compression(df.write, df).partitionBy(column)
        return partitioned_writer(df, column, sort_by) if column else df.write

    def _target(self, name: str) -> SharedPath:
        return SharedPath(self.spark, table_path(str(self.folder), name))

    def _read(self, path: SharedPath, like: DataFrame) -> DataFrame:
        return (
            self.spark.read.schema(like.schema).parquet(str(path)).select(*like.columns)
        )


@contextmanager
def deliver(
    db: Database, reads: Iterable[str], output: str | None, job: str, *settings: object
) -> Iterator[OutputWriter]:
    """Yield a writer for a job's output folder, and mark the output complete if the block succeeds.

    ``reads`` names the job's input tables. A :class:`Database` can't open the folder until it is complete. An
    incomplete run is resumed if its settings and inputs are unchanged. Otherwise, or if the previous run completed,
    the job's tables are rewritten.
    """
    folder = resolve_output_folder(db, output, job)
    manifest = Manifest.read(folder)
    if manifest is None and folder.names():
        raise FileExistsError(
            f"{folder} holds files that are no job's output; name a new or empty folder"
        )
    if manifest and not manifest.complete and manifest.job not in ("", job):
        raise UnfinishedOutputError(
            f"{folder} holds an unfinished run of {manifest.job}; finish that first"
        )

    input_versions = [db.version(name) for name in sorted(reads)]
    request_hash = hashlib.sha256(
        repr((job, settings, db.codes, input_versions)).encode()
    ).hexdigest()
    if manifest is None or manifest.complete or manifest.request != request_hash:
        manifest = Manifest(job, request_hash, run=uuid.uuid4().hex)
        manifest.write(folder)
    yield OutputWriter(db.spark, folder, manifest.run)
    replace(manifest, complete=True).write(folder)
