"""Test the generic operators against brute-force references, with hot keys split into blocks."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    nullif,
    row_number,
    struct,
    when,
)

from careledger.identity.candidates import generate_block_pairs
from careledger.operators import similarity, skew
from careledger.operators.components import connected_components
from careledger.operators.grouping import top_per_key
from careledger.operators.intervals import count_spans, disjoint_spans
from careledger.operators.key_filter import KeyFilter
from careledger.operators.lookups import Lookup
from careledger.operators.range_join import join_innermost_span
from careledger.operators.sequences import Ordering
from careledger.operators.skew import find_hot_keys, lookup_join, null_safe_join
from careledger.session import settings_for_now
from tests.support import assert_same_rows, collect_sorted_tuples


def numbers(spark: SparkSession, column_names: str, rows: list[tuple]) -> DataFrame:
    columns = {
        name: pa.array([row[i] for row in rows], pa.int64())
        for i, name in enumerate(column_names.split())
    }
    return spark.createDataFrame(pa.table(columns))


@pytest.fixture(scope="module")
def skewed(crowded_spark) -> DataFrame:
    rng = random.Random(0)
    keys = [*[1] * 200, *[None] * 100, *(rng.randrange(2, 200) for _ in range(200))]
    times = [None, *range(5)]
    rows = [
        (key, rng.choice(times), index, rng.choice([None, index % 97]))
        for index, key in enumerate(keys)
    ]
    return numbers(crowded_spark, "key time id value", rows)


def test_hot_keys_include_null_and_match_across_types(skewed):
    hot_keys = find_hot_keys(skewed, ["key"])
    int_key_df = skewed.withColumn("key", col("key").cast("int"))
    assert collect_sorted_tuples(
        int_key_df.filter(hot_keys.matches()).select("key").distinct(), "key"
    ) == [(None,), (1,)]


def test_sampling_detects_hot_key_in_large_input(spark):
    df = spark.range(3_000_000).select(
        when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    )
    assert df.filter(find_hot_keys(df, ["key"]).matches()).count() == 1_000_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(crowded_spark, skewed, how):
    lookup_df = numbers(
        crowded_spark, "key found", [(key, 7) for key in (None, *range(1, 100))]
    )
    assert_same_rows(
        lookup_join(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )
    null_safe_df = lookup_join(skewed, lookup_df, ["key"], how, match_nulls=True)
    assert_same_rows(null_safe_df, null_safe_join(skewed, lookup_df, ["key"], how))


def test_hot_keys_beyond_list_limit_are_split(crowded_spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", 2)
    df = numbers(
        crowded_spark, "key", [(key,) for key in [*range(10)] * 20 + [*range(10, 200)]]
    )
    hot_keys = find_hot_keys(df, ["key"])
    assert len(hot_keys.hashes) == 2
    assert collect_sorted_tuples(df.filter(hot_keys.tasks() > 1).distinct(), "key") == [
        (key,) for key in range(10)
    ]
    assert_same_rows(lookup_join(df, df.distinct(), ["key"], "inner", hot=hot_keys), df)


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 200_000, 10).select(nullif("id", lit(0)).alias("key"))
    df = spark.range(200_000).select(nullif("id", lit(0)).cast("int").alias("key"))
    candidates_df, _ = KeyFilter.of(keys_df).split(df)
    is_absent = col("key") % 10 > 0
    n_true_positives, n_false_positives = candidates_df.agg(
        count("*") - count_if(is_absent), count_if(is_absent)
    ).first()
    assert n_true_positives == 20_000
    assert n_false_positives < 0.01 * 180_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_filtered_lookup_matches_plain_join(crowded_spark, skewed, how):
    lookup_df = numbers(
        crowded_spark, "key found", [(key, 7) for key in (None, *range(1, 100, 3))]
    )
    lookup = Lookup.stored(lookup_df, ["key"], match_nulls=True)
    assert not lookup.is_small
    assert_same_rows(
        lookup.join_to_few(skewed, how), null_safe_join(skewed, lookup_df, ["key"], how)
    )


def test_ordering_matches_builtin_window_functions(skewed):
    ordering = Ordering(["key"], ["time", "id"], find_hot_keys(skewed, ["key"]))
    window = Window.partitionBy("key").orderBy("time", "id")
    cases = (
        (
            ordering.with_previous(skewed, "result", "value"),
            lag(struct("value")).over(window),
        ),
        (
            ordering.with_next(skewed, "result", "value"),
            lead(struct("value")).over(window),
        ),
        (
            ordering.with_row_number(skewed, "result"),
            row_number().over(window).cast("long"),
        ),
    )
    for actual_df, expected_col in cases:
        assert collect_sorted_tuples(
            actual_df, "id", "result"
        ) == collect_sorted_tuples(
            skewed.withColumn("result", expected_col), "id", "result"
        )


def test_top_per_key_matches_window_ranking(skewed):
    ranked_df = skewed.withColumn(
        "rank", row_number().over(Window.partitionBy("key").orderBy("value", "id"))
    )
    assert_same_rows(
        top_per_key(skewed, ["key"], ["value", "id"], 3, "rank"),
        ranked_df.filter("rank <= 3"),
    )


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    spans=st.lists(
        st.tuples(st.integers(0, 4), st.integers(-5, 15), st.integers(-5, 15)),
        min_size=30,
    )
)
def test_spans_cover_each_position_once_per_key(spark, spans):
    covered = {
        (key, position) for key, start, stop in spans for position in range(start, stop)
    }
    counts_df = count_spans(
        disjoint_spans(numbers(spark, "key start stop", spans), ["key"]), []
    )
    assert dict(collect_sorted_tuples(counts_df, "position", "n_spans")) == Counter(
        position for _, position in covered
    )


@pytest.mark.parametrize("reach", [12, 2**50])
def test_innermost_span_join_matches_brute_force(crowded_spark, reach):
    rng = random.Random(reach)

    def make_point(row_id: int) -> tuple:
        return (
            rng.choice([0, 0, None, *range(1, 8), rng.randrange(100)]),
            row_id,
            rng.randrange(-reach, reach),
        )

    points = [make_point(row_id) for row_id in range(600)]
    spans = [
        (
            key,
            row_id,
            start,
            (
                None
                if row_id % 40 == 0
                else start + rng.randrange(-2, 2 + reach // (1 + row_id % 9))
            ),
        )
        for key, row_id, start in map(make_point, range(300))
    ]
    expected = dict.fromkeys(range(len(points)))
    for key, point_id, pos in points:
        key_spans = [span for span in spans if key is not None and span[0] == key]
        if covering := [
            (start, span_id)
            for _, span_id, start, end in key_spans
            if start <= pos and (end is None or pos <= end)
        ]:
            expected[point_id] = max(covering)[1]

    actual_df = join_innermost_span(
        numbers(crowded_spark, "key id at", points),
        numbers(crowded_spark, "key id start end", spans),
        ["key"],
    )
    assert collect_sorted_tuples(actual_df, "id", "span_id") == list(expected.items())


def test_components_of_long_chains_stars_and_cycles(crowded_spark):
    ids = random.Random(0).sample(range(-(10**12), 10**12), 700)
    chain = ids[:400]
    star = ids[400:690]
    cycle = ids[690:]
    sorted_chain = list(range(2**62, 2**62 + 300))
    edges = [
        *zip(chain, chain[1:]),
        *zip(sorted_chain, sorted_chain[1:]),
        *((max(star), node) for node in star),
        *zip(cycle * 2, (cycle * 3)[1:]),
    ]
    expected = {
        node: min(group)
        for group in (chain, sorted_chain, star, cycle)
        for node in group
        if node != min(group)
    }
    actual_df = connected_components(
        numbers(crowded_spark, "a b", edges), links_per_chunk=400
    )
    assert collect_sorted_tuples(actual_df, "node", "root") == sorted(expected.items())


def reference_connected_components(
    edges: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    parents = {}

    def find_root(node: int) -> int:
        while node in parents:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        if min_root != max_root:
            parents[max_root] = min_root
    return sorted((node, find_root(node)) for node in parents)


def test_components_converge_in_logarithmic_passes_with_one_edge_per_chunk(spark):
    chain = random.Random(0).sample(range(1000, 2000), 32)
    edges = [
        *((3 * group + 2, 3 * group + end) for end in (0, 1) for group in range(100)),
        *zip(chain, chain[1:]),
    ]
    small_batch_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings_for_now(spark, small_batch_conf):
        max_passes = len(chain).bit_length()
        actual_df = connected_components(
            numbers(spark, "a b", edges), links_per_chunk=1, max_passes=max_passes
        )
        assert collect_sorted_tuples(
            actual_df, "node", "root"
        ) == reference_connected_components(edges)
        with pytest.raises(RuntimeError, match="not settled"):
            connected_components(
                numbers(spark, "a b", edges), links_per_chunk=1, max_passes=1
            )


def test_self_loop_yields_no_components(spark):
    assert connected_components(numbers(spark, "a b", [(1, 1)])).isEmpty()


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        diagonal, costs[0] = costs[0], row
        for column, right_char in enumerate(right, 1):
            min_cost = min(
                costs[column] + 1,
                costs[column - 1] + 1,
                diagonal + (left_char != right_char),
            )
            diagonal, costs[column] = costs[column], min_cost
    return costs[-1]


@pytest.mark.parametrize(("max_edits", "sparse_block_words"), [(2, 20), (1, 0)])
def test_similar_pairs_match_brute_force(
    crowded_spark, monkeypatch, max_edits, sparse_block_words
):
    monkeypatch.setattr(similarity, "RECORDS_PER_SLICE", 3)
    rng = random.Random(max_edits)
    letters = "aabcdefgh"
    cutoff = similarity.LONG_WORD_LETTERS
    base_words = [
        "".join(rng.choices(letters, k=length))
        for length in (1, 4, 9, 14, cutoff - 2, cutoff, cutoff + 2, 2 * cutoff)
    ]

    def add_typos(word: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(word) + 1)
            word = (
                word[:pos]
                + rng.choice(["", rng.choice(letters)])
                + word[pos + rng.randrange(2) :]
            )
        return word

    records = [
        {
            "id": row_id,
            "block": rng.choice([*[0] * 15, 1]),
            "word": add_typos(rng.choice(base_words)),
        }
        for row_id in range(240)
    ]
    expected = [
        (left["id"], right["id"], distance)
        for left, right in combinations(records, 2)
        if left["block"] == right["block"]
        and abs(len(left["word"]) - len(right["word"])) <= max_edits
        if (distance := edit_distance(left["word"], right["word"])) <= max_edits
    ]
    words_df = crowded_spark.createDataFrame(pa.Table.from_pylist(records))
    actual_df = similarity.find_similar_pairs(words_df, max_edits, sparse_block_words)
    assert collect_sorted_tuples(actual_df, "id", "other_id", "distance") == expected


def test_block_pairs_are_generated_exactly_once_for_any_block_size(spark):
    blocks = [range(1, 2), range(2, 5), range(10, 40)]
    entries_df = numbers(
        spark,
        "id block",
        [(row_id, block.start) for block in blocks for row_id in block],
    )
    expected = [pair for block in blocks for pair in combinations(block, 2)]
    assert (
        collect_sorted_tuples(
            generate_block_pairs(entries_df, records_per_slice=7), "id", "other_id"
        )
        == expected
    )


def test_only_small_lookups_are_coalesced(crowded_spark):
    parallelism = crowded_spark.sparkContext.defaultParallelism
    small, large = (
        Lookup.of(crowded_spark.range(0, size, 1, 3 * parallelism), ["id"])
        for size in (2, 50)
    )
    assert (small.size, small.rows.rdd.getNumPartitions()) == (2, parallelism)
    assert (large.size, large.rows.rdd.getNumPartitions()) == (50, 3 * parallelism)
    assert sorted(
        row.id for row in small.join_to(crowded_spark.range(5), "left_anti").collect()
    ) == [2, 3, 4]
