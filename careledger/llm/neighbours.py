"""Approximate maximum inner product search using multi-index hashing.

Every row gets a learned binary code, and :mod:`careledger.llm.code_index` finds all codes within each query's Hamming
radius. Only those candidates are reranked using their original vectors. Vectors are stored in shards of bounded size
(the ``home`` column), ordered by code so that neighbours tend to share a shard. Each query vector is routed to the
shards that hold its candidates.

Identical vectors are indexed once, under their lowest id, so any number of duplicates costs no more than one row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exists,
    explode,
    expr,
    forall,
    lit,
    rint,
    row_number,
    sequence,
    size,
    try_divide,
)

from careledger.llm import arrays
from careledger.llm.code_index import CodeIndex
from careledger.llm.hamming import CODE_BITS, CODE_BYTES, Rotation, SubstringTables
from careledger.llm.prefix_sums import with_exclusive_prefix_sum
from careledger.llm.resident import CogroupedBatches, PartitionedStore
from careledger.llm.tables import parallelism, seeded_uniform
from careledger.llm.tasks import Batches, map_partitions
from careledger.operators.grouping import top_per_key
from careledger.operators.lookups import Lookup
from careledger.sources.scratch import stage

ROWS_PER_CELL = 2**13
_BANDS_PER_DOUBLING = 2
# Multi-index hashing works best when a substring has about as many possible values as there are rows.
_MAX_ROWS_FOR_16_BITS = 2**24


@dataclass(frozen=True)
class VectorIndex:
    """An index of sharded distinct ``vectors``, their ``codes``, and duplicate ids (``copies``) keyed by ``original``.

    Input DataFrames need an integer ``vec_id`` and an array ``embedding``; other columns are ignored. A row is skipped
    if its id or vector is null, or the vector is all zeros or has a null or non-finite component. Shorter vectors are
    zero-padded. If rows share an id, the lexicographically greatest vector is used. Empty input produces no results.
    """

    rotation: Rotation
    codes: CodeIndex
    vectors: PartitionedStore
    copies: DataFrame | None

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        sample_rows: int = 4096,
        rows_per_cell: int = ROWS_PER_CELL,
        seed: int = 0,
    ) -> VectorIndex:
        """Learn the rotation from at most ``sample_rows`` vectors, then index all vectors."""
        valid = _filter_valid_vectors(vectors)
        n_rows, dimensions = valid.agg(
            F.count("*"), coalesce(F.max(size("embedding")), lit(1))
        ).first()
        sample_key = seeded_uniform(seed, "vec_id")
        sample = (
            valid.filter(sample_key * n_rows < sample_rows)
            .orderBy(sample_key, "embedding")
            .limit(sample_rows)
            .toArrow()
        )
        unit_vectors, _ = _normalize_vectors(
            _to_matrix(sample["embedding"].combine_chunks(), dimensions)
        )
        rotation = Rotation.learn(np.unique(unit_vectors, axis=0), seed)

        encoded = _encode_vectors(valid, rotation)
        canonical_ids = Lookup.of_repeats(
            encoded, ["digest"], F.min("vec_id").alias("original")
        )
        duplicates = (
            canonical_ids.join_to_few(encoded, "inner").select("original", "vec_id")
            if canonical_ids.size
            else None
        )
        distinct = canonical_ids.join_to_few(encoded, "left").filter(
            coalesce("original", "vec_id") == col("vec_id")
        )
        norm_band = (
            rint(col("log_length") * _BANDS_PER_DOUBLING).cast("int").alias("band")
        )
        banded = distinct.select("vec_id", "code", "log_length", norm_band)
        n_shards = max(math.ceil(n_rows / rows_per_cell), parallelism(vectors))
        ranked = with_exclusive_prefix_sum(
            banded, ["band", "code", "vec_id"], lit(1), "home"
        )
        sharded = stage(
            ranked.withColumn("home", expr(f"int(home div {n_rows // n_shards + 1})")),
            "vector-homes",
        )
        codes = CodeIndex.build(
            sharded,
            SubstringTables(16 if n_rows <= _MAX_ROWS_FOR_16_BITS else 32),
            rows_per_cell,
        )
        embeddings = encoded.join(sharded, "vec_id").select(
            col("home").cast("long").alias("place"), "vec_id", "embedding"
        )
        return cls(
            rotation, codes, PartitionedStore.of(embeddings, n_shards), duplicates
        )

    def search(
        self, queries: DataFrame, k: int = 20, margin: float = 1 / 16
    ) -> DataFrame:
        """Find each query's approximate top ``k`` neighbours, excluding the row with the query's own id.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the inner product in double precision. Ties
        go to the smaller id. The Hamming radius extends at least ``margin`` (a fraction of the code length) beyond the
        top ``k`` codes. A wider margin improves recall at a higher cost.
        """
        queries = self._asked(queries, k)
        thresholds = self.codes.with_floors(
            queries.select("query_id", "code"), k + 1, round(margin * CODE_BITS)
        )
        return self._rank(
            self.codes.above_floors(thresholds).join(queries, "query_id"), k
        )

    def search_exhaustively(self, queries: DataFrame, k: int = 20) -> DataFrame:
        """Compute the ground truth for :meth:`search` by sending the queries to every shard and ranking every row."""
        shard_id = explode(sequence(lit(0), lit(self.vectors.n_partitions - 1)))
        replicated_queries = self._asked(queries, k).withColumn("home", shard_id)
        return self._rank(
            replicated_queries.withColumn("vec_ids", lit([]).cast("array<long>")), k
        )

    def recall(self, queries: DataFrame, k: int = 20, margin: float = 1 / 16) -> float:
        """Return the fraction of the queries' true neighbours that :meth:`search` finds, or 1 if they have none."""
        retrieved = self.search(queries, k, margin).select(
            "query_id", "vec_id", lit(1).alias("found")
        )
        ground_truth = self.search_exhaustively(queries, k).join(
            retrieved, ["query_id", "vec_id"], "left"
        )
        return ground_truth.agg(
            coalesce(try_divide(F.count("found"), F.count("*")), lit(1.0))
        ).first()[0]

    def _asked(self, queries: DataFrame, k: int) -> DataFrame:
        if k < 1:
            raise ValueError("ask for at least one neighbour")
        return _encode_vectors(
            _filter_valid_vectors(queries), self.rotation
        ).withColumnRenamed("vec_id", "query_id")

    def _rank(self, candidates: DataFrame, k: int) -> DataFrame:
        shard_id = col("home").cast("long").alias("place")
        query = col("embedding").alias("query")
        rerank = partial(
            _rank_within_shards, dimensions=len(self.rotation.axes), count=k + 1
        )
        requests = candidates.select(shard_id, "query_id", query, "vec_ids")
        scored = self.vectors.visit(
            requests, rerank, "query_id long, vec_id long, score double"
        )
        if self.copies:
            top_duplicates = top_per_key(
                self.copies, ["original"], ["vec_id"], k + 1, "rank"
            ).drop("rank")
            lookup = Lookup.of(top_duplicates.toDF("vec_id", "copy"), ["vec_id"])
            scored = lookup.join_to(_select_top_k(scored, k + 1), "left").withColumn(
                "vec_id", coalesce("copy", "vec_id")
            )
        return _select_top_k(scored.filter(col("vec_id") != col("query_id")), k)


def _select_top_k(scored: DataFrame, count: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return scored.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= count
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    dtype = (
        "array<float>"
        if vectors.select("embedding").dtypes[0][1] == "array<float>"
        else "array<double>"
    )
    df = vectors.select(col("vec_id").cast("long"), col("embedding").cast(dtype))
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    return df.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )


def _encode_vectors(valid_vectors: DataFrame, rotation: Rotation) -> DataFrame:
    """Stage one row per id, with its ``code``, its ``log_length`` and a ``digest`` shared by identical vectors."""

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        # Adding zero normalizes -0.0 to 0.0.
        vectors = _to_matrix(batch["embedding"], len(rotation.axes)) + 0.0
        unit_vectors, log_norms = _normalize_vectors(vectors)
        codes = arrays.to_binary(
            rotation.codes(unit_vectors).ravel(), np.arange(len(batch) + 1) * CODE_BYTES
        )
        digests = pa.array([*map(xxhash.xxh3_128_digest, vectors)], pa.binary())
        names = [*batch.schema.names, "code", "log_length", "digest"]
        return pa.record_batch([*batch.columns, codes, log_norms, digests], names)

    deduplicated = valid_vectors.groupBy("vec_id").agg(
        F.max("embedding").alias("embedding")
    )
    schema = (
        f"{deduplicated.schema.toDDL()}, code binary, log_length double, digest binary"
    )
    return stage(
        map_partitions(deduplicated, partial(map, encode_batch), schema), "vector-codes"
    )


def _to_matrix(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    """Convert embeddings to a double-precision matrix, zero-padded or truncated to ``dimensions`` columns.

    Truncation is safe because the extra components would only be multiplied by zeros.
    """
    values, bounds = arrays.from_lists(embeddings)
    sizes = np.diff(bounds)
    matrix = np.zeros((len(embeddings), max(dimensions, sizes.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values.to_numpy()
    return matrix[:, :dimensions]


def _normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unit vectors and the base-2 logarithms of the original norms, avoiding overflow in both."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True).clip(np.finfo(float).tiny)
    scaled_norms = np.linalg.norm(vectors / max_abs, axis=1, keepdims=True).clip(
        np.finfo(float).tiny
    )
    return (
        vectors / max_abs / scaled_norms,
        (np.log2(max_abs) + np.log2(scaled_norms))[:, 0],
    )


def _rank_within_shards(
    meetings: CogroupedBatches, dimensions: int, count: int
) -> Batches:
    """Yield each request's top ``count`` candidates. A request that lists none is scored against the whole shard."""
    for _, shard, requests in meetings:
        shard = shard.sort_by("vec_id")
        ids = shard["vec_id"].to_numpy()
        vectors = _to_matrix(shard["embedding"], dimensions)
        for batch in requests:
            candidate_ids, bounds = arrays.from_lists(batch["vec_ids"])
            candidate_rows = np.split(np.searchsorted(ids, candidate_ids), bounds[1:-1])
            results = []
            for query_id, query, rows in zip(
                batch["query_id"].to_numpy(),
                _to_matrix(batch["query"], dimensions),
                candidate_rows,
            ):
                rows = rows if len(rows) else np.arange(len(ids))
                # Avoid matrix multiplication, which can round equal inner products differently and so break ties.
                scores = (vectors[rows] * query).sum(axis=1)
                top_indices = np.lexsort((rows, -scores))[:count]
                results.append(
                    (
                        np.full(len(top_indices), query_id),
                        ids[rows[top_indices]],
                        scores[top_indices],
                    )
                )
            yield pa.record_batch(
                [*map(np.concatenate, zip(*results))], ["query_id", "vec_id", "score"]
            )
