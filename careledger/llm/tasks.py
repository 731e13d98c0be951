"""Run this package's NumPy and Arrow code in Spark tasks, on a bounded amount of text at a time."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from careledger.llm.arrays import lengths_to_bounds
from careledger.sources.files import SharedPath
from careledger.sources.scratch import new_scratch_folder

SLICE_BYTES = 2**20
SLICE_ROWS = 2**12

Batches = Iterator[pa.RecordBatch]

_contexts_with_library = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute the library's modules to the executors, once per application, so they don't need it installed."""
    sc = spark.sparkContext
    if sc in _contexts_with_library:
        return
    package_dir = Path(__file__).resolve().parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    zip_path = SharedPath(spark, f"{new_scratch_folder(spark, 'library')}.zip")
    zip_path.write_bytes(zip_buffer.getvalue())
    sc.addPyFile(str(zip_path))
    _contexts_with_library.add(sc)


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply a function from this package to each partition's Arrow batches."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply a function from this package to each batch produced by :func:`slices`."""
    return map_partitions(
        df, lambda batches: map(func, slices(batches, column, max_bytes)), schema
    )


def slices(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Batches:
    """Split batches to at most ``SLICE_ROWS`` rows and ``max_bytes`` in ``column``, or a single oversized row."""
    for batch in batches:
        bounds = lengths_to_bounds(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )
        start = 0
        while start < batch.num_rows:
            rows_within_limit = (
                np.searchsorted(bounds, bounds[start] + max_bytes, side="right")
                - 1
                - start
            )
            length = int(np.clip(rows_within_limit, 1, SLICE_ROWS))
            yield batch.slice(start, length)
            start += length
