"""Partition signatures (Deng et al., 2015): join keys shared by similar sets but not by mere template variants.

Two sets are similar if and only if they differ in no more shared elements than the sum of their allowances. If elements
are hash-partitioned into more parts than that, similar sets match in at least one part. Template variants differ in
nearly every part, so they do not become candidate pairs, even though each of their elements is in thousands of sets.

Allowances are bucketed into power-of-two grades, and each set probes once per grade of its potential matches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    collect_set,
    floor,
    least,
    length,
    lit,
    shiftright,
    when,
)

from careledger.llm import arrays
from careledger.llm.tasks import Batches, map_partitions
from careledger.operators.lookups import Lookup
from careledger.sources.scratch import materialize

_SIGNATURE_SCHEMA = "doc_id long, leads boolean, grade long, needed long, key long"


def build_partition_signatures(
    probes: DataFrame, targets: DataFrame, sets: DataFrame
) -> DataFrame:
    """Build new join keys for ``probes`` and ``targets`` that share a ``key``. Both have ``doc_id`` and ``allowance``.

    Returns ``doc_id``, ``leads`` (true on the probe side) and ``key``. Any ``needed`` of a probe's keys for a ``grade``
    are sufficient: every similar target of that grade with an equal or smaller allowance shares at least one of them.
    ``sets`` maps each ``doc_id`` to its shared ``elements``.
    """
    allowance = F.col("allowance")
    grade = F.col("grade")
    targets = targets.select(
        "key", "doc_id", _allowance_upper_bound(allowance).alias("grade")
    )
    grades = Lookup.of(targets.select("key", "grade").distinct(), ["key"])
    n_keys = floor(allowance + least(grade, allowance)) + 1
    probe_requests = grades.join_to(probes, "inner").filter(
        (grade <= _allowance_upper_bound(allowance)) & (n_keys > 0)
    )
    probe_requests = probe_requests.select(
        "key",
        "doc_id",
        "grade",
        n_keys.alias("needed"),
        _next_power_of_two(n_keys).alias("parts"),
    )
    probe_requests = materialize(probe_requests)
    target_requests = Lookup.of(
        probe_requests.select("key", "grade", "parts").distinct(), ["key", "grade"]
    ).join_to(targets, "inner")
    requests = probe_requests.unionByName(target_requests.withColumn("needed", lit(0)))
    doc_requests = requests.groupBy("doc_id").agg(
        collect_set(array("grade", "parts", "needed")).alias("requests")
    )
    return map_partitions(
        doc_requests.join(sets.select("doc_id", "elements"), "doc_id"),
        _generate_signatures,
        _SIGNATURE_SCHEMA,
    )


def _next_power_of_two(value: Column) -> Column:
    """Round ``value`` up to a power of two, with a minimum of 1."""
    return when(value <= 1, 1).otherwise(
        F.pow(2, length(F.bin(ceil(value) - 1))).cast("long")
    )


def _allowance_upper_bound(allowance: Column) -> Column:
    """Return an upper bound on ``allowance`` that is either 0 or a signed power of two."""
    non_positive_bound = -shiftright(_next_power_of_two(-allowance), 1)
    return when(allowance > 0, _next_power_of_two(allowance)).otherwise(
        non_positive_bound
    )


def _generate_signatures(batches: Batches) -> Batches:
    for batch in batches:
        for doc_id, requests, elements in zip(
            batch["doc_id"].to_pylist(), batch["requests"], batch["elements"]
        ):
            grades, n_parts, n_keys = np.array(requests.as_py(), np.int64).T
            values, bucket_hashes = elements.values.to_numpy().view(
                np.uint64
            ), np.zeros(n_parts.max(), np.uint64)
            np.add.at(
                bucket_hashes,
                values % np.uint64(len(bucket_hashes)),
                arrays.splitmix64(values),
            )
            part_hashes = np.concatenate(
                [bucket_hashes.reshape(-1, count).sum(axis=0) for count in n_parts]
            )
            # Offset part ids by the part count so that different partitionings get distinct ids.
            part_ids = arrays.concat_ranges(n_parts, n_parts) + (
                np.repeat(grades, n_parts) << 32
            )
            keys = arrays.splitmix64(
                arrays.splitmix64(part_ids.view(np.uint64)) + part_hashes
            ).view(np.int64)
            columns = (
                np.repeat(col, n_parts)
                for col in (np.full(len(grades), doc_id), n_keys > 0, grades, n_keys)
            )
            yield pa.record_batch(
                [*columns, keys], ["doc_id", "leads", "grade", "needed", "key"]
            )
