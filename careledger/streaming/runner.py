"""Helpers for streaming a table's files and running queries with the ``availableNow`` trigger."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from careledger.session import is_local, settings_for_now
from careledger.sources.database import Database, table_path
from careledger.sources.files import SharedPath
from careledger.sources.schemas import SCHEMAS

# Starting a query touches state shared between threads: the session config and PySpark's Python callbacks.
_QUERY_START_LOCK = threading.Lock()


def read_table_stream(
    db: Database,
    table: str,
    files_per_batch: int | None = None,
    note_files: bool = False,
) -> DataFrame:
    """Read a table's files as a stream with the declared schema, oldest file first.

    ``note_files`` records each micro-batch's source files as an observed metric for :func:`append_watermarked`.
    """
    path = db.path(table)
    if path is None:
        raise ValueError(
            f"table {table} was given as a DataFrame, but a stream needs its files"
        )
    if SharedPath(db.spark, path).is_file():
        # The file source requires a directory or a glob, so build a glob that matches only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = db.spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark ignores files a week older than the newest one, such as a late copy that kept its mtime.
    df = reader.option("maxFileAge", "36500d").parquet(path)
    if note_files:
        df = df.select("*", "_metadata.file_path").observe(
            table, collect_set("file_path").alias("files")
        )
    return df.select(*SCHEMAS[table].names)


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch map-side, ahead of an exact ``dropDuplicates`` downstream.

    Streaming joins and deduplication have no map-side combine, so heavily duplicated rows would skew the shuffle.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def for_each_batch(
    stream_df: DataFrame,
    folder: SharedPath,
    write_batch: Callable[[str, DataFrame], None],
) -> None:
    """Pass each micro-batch's new or updated rows to ``write_batch``, with a label that is stable across replays."""
    with _QUERY_START_LOCK:
        writer = stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: write_batch(f"batch-{batch_id}", batch_df)
        )
    _run_available_now(
        stream_df.sparkSession, writer.outputMode("update"), folder / "_checkpoint"
    )


def append_to_table(stream_df: DataFrame, folder: SharedPath, name: str) -> DataFrame:
    """Append a stream to a Parquet table with exactly-once semantics, and return the table."""
    return append_watermarked(stream_df, folder, name)[0]


def append_watermarked(
    stream_df: DataFrame, folder: SharedPath, name: str
) -> tuple[DataFrame, dict[str, list[str]]]:
    """Like :func:`append_to_table`, but also return, per table, the tracked files of batches that dropped late rows."""
    spark = stream_df.sparkSession
    path = table_path(str(folder), name)
    query = _run_available_now(
        spark,
        stream_df.writeStream.format("parquet").option("path", path),
        folder / f"_checkpoint_{name}",
    )
    late_files = {}
    for progress in query.recentProgress:
        if any(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        ):
            for table, metrics in progress.observedMetrics.items():
                late_files.setdefault(table, []).extend(map(unquote, metrics["files"]))
    return spark.read.schema(stream_df.schema).parquet(path), late_files


def _run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: SharedPath
) -> StreamingQuery:
    """Resume from the checkpoint, process all available data and stop. The query retains every batch's progress."""
    settings = {
        # No output here depends on the watermark advancing, so state eviction can wait for the next batch with data.
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        "spark.sql.streaming.numRecentProgressUpdates": str(2**31 - 1),
    }
    if is_local(spark):
        # Each state partition writes files in every batch and is never coalesced. Local mode needs only one per core.
        partitions_key = "spark.sql.shuffle.partitions"
        settings[partitions_key] = str(
            min(
                int(spark.conf.get(partitions_key)),
                spark.sparkContext.defaultParallelism,
            )
        )
    # A query snapshots the session config when it starts.
    with _QUERY_START_LOCK, settings_for_now(spark, settings):
        query = (
            writer.option("checkpointLocation", str(checkpoint))
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return query
