"""Tests for near-duplicate grouping against a brute-force pairwise comparison of shingle sets."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from careledger.llm import set_similarity
from careledger.llm.minhash import (
    MINHASHES_PER_HALF,
    MinHasher,
    min_half_keys,
    miss_probability,
)
from careledger.llm.near_duplicates import NearDuplicateDetector
from careledger.operators.tiles import tiled_join
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    brute_force_similarity_components,
    prose,
    collect_row_counts,
    shingles_of,
)


def generate_near_duplicate_texts() -> dict[int, str | None]:
    rng = random.Random(0)
    chain_base, exact_duplicate, cluster_centre, omitted_base, shared_prefix = (
        prose(name, 200) for name in "chain exact central absent passage".split()
    )
    boundary_words = prose("boundary", 104).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            "ONE",
            "one two",
            "é",
            "É",
            prose("long", 50_000),
            replace_words(prose("long", 50_000), range(0, 50_000, 100)),
        ),
        # Sets of 100, 85 and 72 shingles: the first two just meet the similarity threshold; the last two just miss it.
        *(" ".join(boundary_words[:length]) for length in (104, 89, 76)),
        *(
            replace_words(chain_base, range(10, 10 + 20 * step, 10))
            for step in range(9)
        ),
        *[exact_duplicate, exact_duplicate.upper().replace(" ", "\n ")] * 40,
        cluster_centre,
        *(
            replace_words(
                cluster_centre, rng.sample(range(200), rng.randint(1, 5)), variant
            )
            for variant in range(60)
        ),
        # Variants of a base text that is not in the corpus. Most pairs fall just below the similarity threshold.
        *(
            replace_words(omitted_base, rng.sample(range(0, 200, 3), 2), variant)
            for variant in range(70)
        ),
        *(f"{shared_prefix} {prose(seed, rng.randint(10, 80))}" for seed in range(60)),
    ]
    return dict(zip(rng.sample(range(-(2**62), 2**62, 2**50), len(texts)), texts))


@pytest.mark.parametrize(
    ("session", "first_turn", "few"), [("spark", 2, 256), ("crowded_spark", 256, 0)]
)
def test_groups_match_brute_force_reference(
    request, monkeypatch, session, first_turn, few
):
    monkeypatch.setattr(set_similarity, "_FEW_MEETINGS", few)
    monkeypatch.setattr(set_similarity, "_FIRST_TURN", first_turn)
    texts = generate_near_duplicate_texts()
    groups_df = NearDuplicateDetector(0.85).groups(
        documents(request.getfixturevalue(session), [*texts.items()])
    )
    component_ids = brute_force_similarity_components(texts, "0.85")
    expected = Counter(
        (doc_id, len(shingles_of(texts[doc_id])), root, doc_id == root)
        for doc_id, root in component_ids.items()
    )
    assert (
        collect_row_counts(groups_df, "doc_id", "n_shingles", "component_id", "kept")
        == expected
    )


def test_template_variants_yield_few_candidate_pairs_without_missing_matches(
    spark, monkeypatch
):
    rng = random.Random(0)
    template = prose("template", 200)
    pair_counts = []
    texts = [
        replace_words(template, rng.sample(range(200), 5), variant)
        for variant in range(4000)
    ]
    # These variants differ from each other only at the same four word positions.
    texts += [replace_words(template, (20, 70, 120, 170), variant) for variant in "abc"]

    def tiled_join_spy(*args: object) -> DataFrame:
        pair_counts.append((pairs_df := tiled_join(*args)).count())
        return pairs_df

    monkeypatch.setattr(set_similarity, "tiled_join", tiled_join_spy)
    groups_df = NearDuplicateDetector(0.8).groups(
        documents(spark, [*enumerate(texts)], clashing=False)
    )
    assert sum(pair_counts) < 5 * len(texts)

    shingle_sets = [*map(shingles_of, texts)]
    template_shingles = sorted(shingles_of(template))
    incidence = np.array(
        [
            [shingle in doc_shingles for shingle in template_shingles]
            for doc_shingles in shingle_sets
        ],
        np.float32,
    )
    adjacency = 9 * (incidence @ incidence.T) >= 8 * len(template_shingles)
    component_ids = np.arange(len(texts))
    while (
        propagated_ids := np.where(
            adjacency, component_ids, component_ids[:, None]
        ).min(axis=1)
    ).sum() < component_ids.sum():
        component_ids = propagated_ids
    assert len(set(component_ids)) < len(texts) - 2
    assert collect_row_counts(groups_df, "doc_id", "component_id") == Counter(
        enumerate(component_ids)
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = prose("text", 100)
    other_text = prose("other", 100)
    rows = [
        (5, text),
        (5, text),
        (7, replace_words(text, [50])),
        (9, other_text),
        (9, other_text),
        (None, text),
        (1, None),
        (2, None),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = NearDuplicateDetector().apply(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(5, text), (9, other_text), (None, text), (1, None), (2, None)]
    assert collect_row_counts(deduplicated_df, "doc_id", "text", "root") == Counter(
        (*row, "extra") for row in expected
    )


def test_empty_input_returns_no_groups(spark):
    assert NearDuplicateDetector().groups(documents(spark, [])).isEmpty()


def test_half_key_collision_rate_is_consistent_with_jaccard_similarity():
    texts = [
        text for seed in range(400) for text in (prose(seed, 104), prose(seed, 89))
    ]
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": texts, "text_hash": range(len(texts))}
    )
    half_keys = np.array(
        MinHasher(5, 20, seed=0).signatures(batch)["halves"].to_pylist()
    )
    collision_counts = (half_keys[0::2] == half_keys[1::2]).sum(axis=1)
    collision_prob = 0.85**MINHASHES_PER_HALF
    assert collision_counts.mean() == pytest.approx(20 * collision_prob, rel=0.04)
    assert collision_counts.var() == pytest.approx(
        20 * collision_prob * (1 - collision_prob), rel=0.25
    )


def test_min_half_keys_returns_smallest_count_meeting_miss_rate():
    assert min_half_keys(0.85, 1e-5) == 20
    assert miss_probability(0.85, 20) <= 1e-5 < miss_probability(0.85, 19)
