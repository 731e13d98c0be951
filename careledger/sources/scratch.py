"""Checkpoint and stage intermediate results so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from careledger.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def scratch_root(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="careledger-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path in the shared scratch space."""
    return f"{scratch_root(spark).rstrip('/')}/careledger/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly evaluate the DataFrame and truncate its lineage with a reliable checkpoint."""
    scratch_root(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, prefix: str) -> DataFrame:
    """Write the DataFrame to the scratch space as Parquet and read it back.

    Unlike a checkpoint, this gives Spark accurate size statistics for choosing between a broadcast and a shuffle join.
    """
    path = new_scratch_folder(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_compressed(
    df: DataFrame, prefix: str, partition_by: str | None = None
) -> DataFrame:
    """Like :func:`stage`, but apply :func:`with_compression` and optionally partition by ``partition_by``."""
    path = new_scratch_folder(df.sparkSession, prefix)
    with_compression(df.write, df).parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def with_compression(writer: DataFrameWriter, df: DataFrame) -> DataFrameWriter:
    """Enable Zstandard compression and disable dictionary encoding for high-cardinality ID and timestamp columns."""
    high_cardinality = (
        name for name, dtype in df.dtypes if dtype in ("bigint", "timestamp_ntz")
    )
    return writer.options(
        compression="zstd",
        **{f"parquet.enable.dictionary#{name}": False for name in high_cardinality},
    )
