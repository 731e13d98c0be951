"""Connected components using alternating star contractions (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014). The number of passes is logarithmic rather than linear in the length of a path.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from careledger.operators.skew import lookup_join
from careledger.sources.scratch import materialize, stage

# Maximum number of edges that a task holds in memory at a time.
LINKS_PER_CHUNK = 500_000
# Far more passes than any graph with 64-bit node ids needs to converge.
MAX_PASSES = 200


def links_by_shared_key(df: DataFrame, node_col: str, keys: Sequence[str]) -> DataFrame:
    """Connect nodes that share a key with one edge from each to the minimum node id, rather than one per pair."""
    groups = df.groupBy(*keys).agg(
        F.min(node_col).alias("root"), F.max(node_col).alias("_highest")
    )
    shared_keys = groups.filter(col("root") < col("_highest"))
    return lookup_join(df, shared_keys, keys, "inner").select(
        col(node_col).alias("node"), "root"
    )


def connected_components(
    edges: DataFrame,
    links_per_chunk: int = LINKS_PER_CHUNK,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the minimum id in its component.

    Root nodes get no row of their own. Passes run eagerly, and each is persisted to shared storage. Raises
    ``RuntimeError`` if there is no convergence within ``max_passes``; a partial result is never returned.
    """
    endpoints = [col(name).cast("long") for name in edges.columns]
    edges = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    edges = materialize(edges.filter(col("node") != col("root")))
    for _ in range(max_passes):
        if edges.count() <= links_per_chunk:
            return materialize(_contract_chunks(edges.repartition(1), links_per_chunk))
        edges = materialize(
            _contract_chunks(edges.hint("rebalance", "node"), links_per_chunk)
        )
        if _has_converged(edges):
            return edges
        # Stage to a table, since a checkpoint preserves Spark's size estimate, which every self-join squares.
        edges = stage(_small_star(materialize(_large_star(edges))), "links")
    raise RuntimeError(f"the components have not settled after {max_passes} passes")


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and is not itself the root of another node."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.min("side").alias("side"), count("*").alias("n_links")
    )
    return degrees.filter((col("side") == 0) & (col("n_links") > 1)).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Run the large-star step: repoint each edge from its root to that root's own minimum root."""
    parents = (
        edges.groupBy("node")
        .agg(F.min("root").alias("_lower"))
        .withColumnRenamed("node", "root")
    )
    return lookup_join(edges, parents, ["root"], "left").select(
        "node", coalesce("_lower", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Run the small-star step: connect each node, and all its other roots, to its minimum root."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("_lowest"))
    new_node = when(col("root") == col("_lowest"), col("node")).otherwise(col("root"))
    joined = lookup_join(edges, min_roots, ["node"], "inner")
    return joined.select(
        new_node.alias("node"), col("_lowest").alias("root")
    ).distinct()


def _contract_chunks(edges: DataFrame, links_per_chunk: int) -> DataFrame:
    """Contract each chunk of edges into one star per local component, to reduce the number of passes.

    Connectivity is preserved for any chunking, so Spark is free to split a high-degree node across partitions. The
    UDF and its helper are nested so that they are pickled by value, and executors don't need this package installed.
    """

    def contract_chunk(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(batches).columns]
        )
        ids, indexes = np.unique(endpoints, return_inverse=True)
        left, right = indexes.reshape(2, -1)
        root = np.arange(len(ids))
        while (left != right).any():
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root[root] != root).any():
                root = root[root]
            left, right = root[left], root[right]
        is_non_root = ids[root] != ids
        return pa.record_batch(
            {"node": ids[is_non_root], "root": ids[root[is_non_root]]}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, n_edges = [], 0
        for batch in batches:
            chunk.append(batch)
            n_edges += batch.num_rows
            if n_edges >= links_per_chunk:
                yield contract_chunk(chunk)
                chunk, n_edges = [], 0
        if n_edges:
            yield contract_chunk(chunk)

    return edges.mapInArrow(contract_partition, "node long, root long")
