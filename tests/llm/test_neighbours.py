"""Tests for the Hamming index and vector search, using brute force as the reference."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from careledger.llm.hamming import Cell, Rotation, SubstringTables
from careledger.llm.neighbours import VectorIndex
from careledger.llm.resident import PartitionedStore
from tests.support import collect_sorted_tuples


def vectors(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).withColumns(
        dict.fromkeys(("shard", "score", "length", "rank"), lit("extra"))
    )


@pytest.mark.parametrize(("bits", "prefix_bits"), [(8, 0), (16, 3), (32, 2)])
def test_cell_probing_finds_each_code_within_radius_exactly_once(bits, prefix_bits):
    points = np.random.default_rng(bits).normal(size=(1500, 4))
    tables = SubstringTables(bits)
    codes = Rotation.learn(points, seed=0).codes(points)
    radii = np.array([*range(-1, 40), *range(40, 300, 13)])
    query_codes, actual = codes[: len(radii)], []
    probe_queries, probe_tables, probe_prefixes = tables.cells_to_probe(
        query_codes, radii, prefix_bits
    )
    for table, prefix in set(zip(probe_tables, probe_prefixes)):
        rows = np.argsort(tables.substrings(codes)[:, table])
        rows = rows[tables.prefixes(codes[rows], prefix_bits)[:, table] == prefix]
        query_ids = probe_queries[(probe_tables == table) & (probe_prefixes == prefix)]
        cell = Cell(tables, table, codes[rows])
        query_idx, code_idx, distance = cell.probe(
            query_codes[query_ids], radii[query_ids]
        )
        mask = cell.is_first(
            query_codes[query_ids[query_idx]], radii[query_ids[query_idx]], code_idx
        ) & (distance <= radii[query_ids[query_idx]])
        actual += zip(query_ids[query_idx[mask]], rows[code_idx[mask]])
    within_radius = (
        np.bitwise_count(query_codes[:, None] ^ codes).sum(axis=2) <= radii[:, None]
    )
    assert sorted(actual) == [*zip(*np.nonzero(within_radius))]


def test_clustered_search_scales_near_linearly_without_shuffling_index(
    spark, monkeypatch
):
    def measure_search(n_rows: int) -> tuple[int, int]:
        rng, request_bytes = np.random.default_rng(0), []
        centres = rng.normal(size=(n_rows // 50, 32))
        matrix = np.repeat(centres, 50, axis=0) + rng.normal(0, 0.05, (n_rows, 32))
        vectors_df = vectors(
            spark,
            [
                *enumerate(
                    (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).tolist()
                )
            ],
        )
        index = VectorIndex.build(vectors_df, rows_per_cell=256)

        def spy_visit(
            store: PartitionedStore, requests_df: DataFrame, *args: object
        ) -> DataFrame:
            size = (
                length("parcel")
                if "parcel" in requests_df.columns
                else 8 * F.size("vec_ids") + 4 * F.size("query")
            )
            request_bytes.append(requests_df.agg(F.sum(size)).first()[0])
            result_df = original_visit(store, requests_df, *args)
            plan = result_df._jdf.queryExecution().executedPlan().toString()
            assert "Exchange" not in plan.partition("Scan ExistingRDD")[0]
            return result_df

        monkeypatch.setattr(PartitionedStore, "visit", spy_visit)
        neighbours_df = index.search(vectors_df.filter("vec_id % 20 = 0"))
        assert neighbours_df.filter("query_id div 50 = vec_id div 50").count() == n_rows
        return (
            sum(request_bytes),
            index.codes.cells.rows.select("place").distinct().count(),
        )

    original_visit = PartitionedStore.visit
    (small_bytes, small_cells), (large_bytes, large_cells) = measure_search(
        8000
    ), measure_search(32_000)
    assert large_cells > 3.5 * small_cells
    assert large_bytes < 5.5 * small_bytes


def test_learned_rotation_is_orthogonal_and_quantises_better_than_random():
    points = np.random.default_rng(0).normal(size=(500, 8)) * np.arange(1, 9)
    random_axes, learned_axes = (
        Rotation.learn(points, seed=0, steps=steps).axes for steps in (0, 20)
    )
    assert learned_axes @ learned_axes.T == pytest.approx(np.eye(8), abs=1e-9)
    assert np.abs(points @ learned_axes).sum() > np.abs(points @ random_axes).sum()


def test_recall_with_varying_norms_and_dense_cluster(crowded_spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(6000, 48)) * rng.lognormal(0, 0.3, (6000, 1))
    matrix[::3] = matrix[0] + rng.normal(0, 0.1, (2000, 48))
    matrix = matrix.astype(np.float32).astype(float)
    vectors_df = vectors(crowded_spark, [*enumerate(matrix.tolist())])
    index = VectorIndex.build(vectors_df, sample_rows=1000, rows_per_cell=256)
    queries_df = vectors_df.filter("vec_id % 20 = 0")

    scores = matrix[::20] @ matrix.T
    scores[np.arange(300), np.arange(0, 6000, 20)] = -np.inf
    expected = {
        (20 * query, int(row))
        for query, top_ids in enumerate(np.argsort(-scores)[:, :20])
        for row in top_ids
    }
    actual = collect_sorted_tuples(
        index.search(queries_df), "query_id", "rank", "vec_id", "score"
    )
    assert [row[:2] for row in actual] == [
        (query, rank) for query in range(0, 6000, 20) for rank in range(1, 21)
    ]
    assert [score for *_, score in actual] == pytest.approx(
        [scores[query // 20, row] for query, _, row, _ in actual]
    )
    recall = len({(query, row) for query, _, row, _ in actual} & expected) / len(
        expected
    )
    assert recall >= 0.95
    assert index.recall(queries_df) == pytest.approx(recall)


def test_search_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (9, [1.0, 2.0]),
        (-4, [1.0, 2.0]),
        (5, [3.0]),
        (6, [-1.0, -2.0]),
    ]
    vectors_df = vectors(
        spark, [*valid_rows, *enumerate(invalid_vectors, 20), (None, [9.0, 9.0])]
    )
    result_df = VectorIndex.build(vectors_df).search(
        vectors_df.filter("vec_id % 20 = 0")
    )
    assert collect_sorted_tuples(result_df, *result_df.columns) == [
        (0, 1, -4, 5.0),
        (0, 2, 9, 5.0),
        (0, 3, 5, 3.0),
        (0, 4, 6, -5.0),
    ]


def test_index_deduplicates_vectors_and_returns_lowest_ids(spark):
    vectors_df = vectors(
        spark,
        [
            *((vec_id, [1.0, 1.0]) for vec_id in range(3000)),
            (5000, [3.0, 0.0]),
            (5001, [1.0, 0.0]),
        ],
    )
    index = VectorIndex.build(vectors_df)
    assert index.vectors.rows.count() == 3
    actual = collect_sorted_tuples(
        index.search(vectors_df.filter("vec_id in (1, 2999)"), k=3),
        "query_id",
        "rank",
        "vec_id",
    )
    assert actual == [
        (1, 1, 5000),
        (1, 2, 0),
        (1, 3, 2),
        (2999, 1, 5000),
        (2999, 2, 0),
        (2999, 3, 1),
    ]


def test_empty_index_returns_no_results(spark):
    assert (
        VectorIndex.build(vectors(spark, []))
        .search(vectors(spark, [(0, [1.0])]))
        .isEmpty()
    )
