"""Tests for source mixing against reference water-filling allocations."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from careledger.llm.mixing import Mixture, named_weights, cyclic_weights, water_fill
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    collect_row_counts,
    words_of,
)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    random_sizes = [rng.randint(1, 99) for _ in range(300)]
    sizes_by_source = {
        "B": [10] * 5,
        "a": [50] * 12,
        "b": random_sizes,
        "é": [5000, 20],
        None: [25] * 80,
    }
    texts = [
        (prose((source, index), size), source)
        for source, sizes in sizes_by_source.items()
        for index, size in enumerate(sizes)
    ]
    texts += [*((text, "b") for text in EDGE_CASE_TEXTS), (None, "\uffff"), ("", "😀")]
    doc_rows = [
        (doc_id, text, None, source) for doc_id, (text, source) in enumerate(texts)
    ]
    return [*doc_rows, doc_rows[20], (None, "no id", None, "b")]


def test_water_fill_matches_bisection_reference(spark):
    rng = random.Random(0)
    sources = [
        (str(name), int(10 ** rng.uniform(1, 5)), rng.uniform(0.1, 5))
        for name in range(40)
    ]
    budget = 2 * sum(size for _, size, _ in sources)
    low = 0.0
    high = 1e9
    for _ in range(100):
        level = (low + high) / 2
        targets = {
            name: min(weight * level, 3 * size) for name, size, weight in sources
        }
        low, high = (level, high) if sum(targets.values()) < budget else (low, level)
    targets_df = water_fill(
        spark.createDataFrame(
            sources, "source string, source_size long, weight double"
        ),
        2,
        3,
    )
    assert dict(targets_df.select("source", "target").collect()) == pytest.approx(
        targets
    )


def test_plan_meets_word_targets_and_apply_matches_plan(spark, crowded_spark, rows):
    mixture = Mixture(cyclic_weights([5, 2, 1]))
    plan = mixture.plan(documents(spark, rows)).collect()
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (row[0], len(words_of(row[1]))) for row in rows
    )

    # Three sources hit the three-epoch cap and two have no words. The other two split the remaining budget 1:5.
    remaining_budget = sum(row.size for row in plan) - 150 - 1800 - 6000
    expected = {
        "B": 150,
        "a": 1800,
        "b": remaining_budget / 6,
        "é": remaining_budget * 5 / 6,
        "\uffff": 0,
        "😀": 0,
        None: 6000,
    }
    assert {row.source: row.weight for row in plan} == dict(
        zip(expected, [5, 2, 1] * 3)
    )
    assert {row.source: row.target for row in plan} == pytest.approx(expected)
    for source, target in expected.items():
        source_rows = [row for row in plan if row.source == source]
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert max(row.copies for row in source_rows) <= min(
            3, min(row.copies for row in source_rows) + 1
        )

    reordered_df = documents(crowded_spark, rows[::-1])
    mixed_df = mixture.apply(reordered_df)
    assert mixed_df.columns == reordered_df.columns
    assert collect_row_counts(mixed_df, "doc_id", "draw") == Counter(
        (row.doc_id, "extra") for row in plan for _ in range(row.copies)
    )


def test_water_fill_redistributes_excess_within_source_caps(spark):
    sources_df = spark.sql(
        "VALUES (1, 10, 5D), (2, 100, 2D), (3, 890, 1D), (4, 0, 0D) AS t(source, source_size, weight)"
    )
    assert collect_row_counts(
        water_fill(sources_df, 1.0, 3), "source", "target"
    ) == Counter([(1, 30), (2, 300), (3, 670), (4, 0)])
    assert collect_row_counts(
        water_fill(sources_df, 9.0, 3), "source", "target"
    ) == Counter([(1, 30), (2, 300), (3, 2670), (4, 0)])


def test_named_weights_exclude_unlisted_sources_and_sample_depends_on_seed(spark, rows):
    def sample_documents(seed: int) -> Counter:
        mixture = Mixture(named_weights({"b": 1, None: 1}), budget_share=0.1, seed=seed)
        return collect_row_counts(
            mixture.apply(documents(spark, rows)), "source", "doc_id"
        )

    first_sample = sample_documents(1)
    second_sample = sample_documents(2)
    assert {source for source, _ in first_sample} == {"b", None}
    assert first_sample != second_sample


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert Mixture(cyclic_weights([1])).plan(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="not negative"):
        named_weights({"a": -1})
