"""A pre-partitioned table that is cogrouped with requests by shuffling only the requests."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from careledger.llm.arrays import run_starts
from careledger.llm.tasks import Batches, map_partitions
from careledger.session import settings_for_now
from careledger.sources.scratch import materialize

# (partition key, all stored rows, request batches) for each key that has both stored rows and requests.
CogroupedBatches = Iterator[tuple[int, pa.RecordBatch, Batches]]


@dataclass(frozen=True)
class PartitionedStore:
    """Checkpointed ``rows``, partitioned by ``place``. Stored rows per key are bounded; requests per key are not."""

    rows: DataFrame
    n_partitions: int

    @classmethod
    def of(cls, df: DataFrame, n_partitions: int) -> PartitionedStore:
        """Repartition and checkpoint the rows. This is the only time they are shuffled."""
        # Disable AQE, because checkpointing an adaptive plan loses its output partitioning.
        with settings_for_now(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
            return cls(materialize(df.repartition(n_partitions, "place")), n_partitions)

    def visit(
        self,
        requests: DataFrame,
        handler: Callable[[CogroupedBatches], Batches],
        schema: str,
    ) -> DataFrame:
        """Cogroup the requests with the stored rows by ``place`` and apply ``handler`` to each partition."""
        tagged_requests = requests.repartition(self.n_partitions, "place").withColumn(
            "is_request", lit(True)
        )
        unioned = self.rows.withColumn("is_request", lit(False)).unionByName(
            tagged_requests, allowMissingColumns=True
        )
        # Spark eliminates this shuffle when it detects that both inputs are already co-partitioned.
        partitioned = unioned.repartition(
            self.n_partitions, "place"
        ).sortWithinPartitions("place", "is_request")
        return map_partitions(
            partitioned, lambda batches: handler(_cogroup_batches(batches)), schema
        )


def _cogroup_batches(batches: Iterable[pa.RecordBatch]) -> CogroupedBatches:
    stored_key, stored_batches = None, []
    for (key, is_request), runs in groupby(
        chain.from_iterable(map(_runs, batches)), itemgetter(0)
    ):
        group_batches = map(itemgetter(1), runs)
        if not is_request:
            stored_key = key
            stored_batches = list(group_batches)
        elif key == stored_key:
            yield key, pa.concat_batches(stored_batches), group_batches


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple[int, bool], pa.RecordBatch]]:
    keys = batch["place"]
    request_flags = batch["is_request"]
    composite_keys = pc.add(pc.multiply(keys, 2), request_flags.cast(pa.int64()))
    for start, stop in pairwise(
        [*run_starts(composite_keys), len(batch)] if len(batch) else []
    ):
        yield (keys[start].as_py(), request_flags[start].as_py()), batch[start:stop]
