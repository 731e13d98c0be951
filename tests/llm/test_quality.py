"""Tests for text statistics against a Python reference, and robust covariance against known distributions."""

from __future__ import annotations

import random
import re
import unicodedata
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from careledger.llm.quality import QualityRules, compute_text_statistics
from careledger.llm.robust_covariance import RobustCovariance, chi_squared_quantile
from careledger.llm.tables import select_id_and_text
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    prose,
    find_repeated_positions,
    collect_row_counts,
    words_of,
)


def reference_quality_statistics(text: str) -> tuple[int, ...]:
    words = words_of(text)
    lines = [line for line in text.split("\n") if words_of(line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(find_repeated_positions([text], 3)[0]),
        len(lines),
        sum(unicodedata.category(character) == "Lu" for character in text),
    )


def test_text_statistics_match_reference(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(
            rng.choices(["a ", "b ", "É#", "\n", "\t", "<😀>"], k=rng.randrange(60))
        )
        for _ in range(200)
    ]
    # With this many distinct n-grams, expect about ten collisions in a 32-bit hash.
    collision_text = prose("colliding", 300_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "a a a",
        "a a a a",
        f"{prose('long', 150_000)}\n" * 2,
        collision_text,
        *random_texts,
    ]
    stats_df = compute_text_statistics(
        select_id_and_text(documents(spark, [*enumerate(texts)]))
    )
    expected = Counter(
        (doc_id, *reference_quality_statistics(text or ""))
        for doc_id, text in enumerate(texts)
    )
    assert collect_row_counts(stats_df, *stats_df.columns) == expected


def test_robust_covariance_tolerates_20_percent_outliers_and_captures_correlation(
    crowded_spark,
):
    rng = np.random.default_rng(0)
    centre = np.array([1.0, -2.0, 0.0])
    covariance = np.array([[1.0, 0.9, 0.0], [0.9, 1.0, 0.0], [0.0, 0.0, 0.0]])
    inliers = rng.multivariate_normal(centre, covariance, 4000)
    # Multivariate outliers: each coordinate is plausible on its own, but the combination is not.
    outliers = rng.normal(centre + [2, -2, 0], [0.2, 0.2, 0], (1000, 3))
    points = np.vstack([inliers, inliers, outliers, inliers[:29]])
    table = pa.table(
        {"cohort": np.repeat([0, 1, 2], [4000, 5000, 29]), "point": points.tolist()}
    )

    points_df = crowded_spark.createDataFrame(table).withColumn(
        "noise", lit([1e-4] * 3)
    )
    estimates = dict(RobustCovariance(3).fit(points_df).collect())

    assert estimates.keys() == {0, 1}
    whitening_matrices = np.zeros((2, 3, 3))
    for cohort, estimate in estimates.items():
        whitening_matrices[cohort][np.tril_indices(3)] = estimate.whitening
        assert estimate.centre == pytest.approx(centre, abs=0.1)
    assert np.linalg.inv(
        whitening_matrices[0].T @ whitening_matrices[0]
    ) == pytest.approx(covariance, abs=0.2)
    squared_distances = (
        ((points[4000:9000] - estimates[1].centre) @ whitening_matrices[1].T) ** 2
    ).sum(axis=1)
    is_outlier = squared_distances > chi_squared_quantile(0.999, 3)
    assert is_outlier[4000:].all()
    assert is_outlier[:4000].mean() < 0.002


def test_small_cohort_centre_matches_minimum_determinant_subset(spark):
    rng = np.random.default_rng(0)
    inliers = rng.normal(size=(6, 12, 2)) @ [[1, 0.8], [0, 0.6]]
    outliers = rng.normal([5, -3], 1, (6, 4, 2))
    cohorts = np.concatenate([inliers, outliers], axis=1)
    table = pa.table(
        {"cohort": np.repeat(range(6), 16), "point": cohorts.reshape(-1, 2).tolist()}
    )
    points_df = spark.createDataFrame(table).withColumn("noise", lit([1e-6] * 2))
    estimates = dict(RobustCovariance(2, min_points=16).fit(points_df).collect())
    for cohort, points in enumerate(cohorts):
        best_subset = min(
            combinations(points, 12),
            key=lambda subset: np.linalg.det(np.cov(subset, rowvar=False)),
        )
        assert estimates[cohort].centre == pytest.approx(np.mean(best_subset, axis=0))


def test_rejects_multivariate_outlier_documents(spark):
    def make_text(seed: object, n_symbols: int, n_uppercase: int) -> str:
        words = replace_words(prose(seed, 300), range(n_symbols), "#").split()
        return " ".join([*map(str.upper, words[:n_uppercase]), *words[n_uppercase:]])

    typical_texts = [make_text(seed, 20 + seed, 20 + seed) for seed in range(120)]
    texts = [
        *typical_texts,
        make_text("more marks", 120, 40),
        make_text("more capitals", 40, 120),
    ]
    assessed_df = QualityRules().assess(documents(spark, [*enumerate(texts)]))
    assert collect_row_counts(
        assessed_df.filter("not kept"), "doc_id", "base_failed"
    ) == Counter([(120, False), (121, False)])


def test_assess_returns_no_rows_for_empty_input(spark):
    assert QualityRules().assess(documents(spark, [])).isEmpty()


def test_chi_squared_quantiles_match_known_values():
    assert chi_squared_quantile(0.95, 1) == pytest.approx(3.8415, abs=1e-4)
    assert chi_squared_quantile(0.999, 5) == pytest.approx(20.515, abs=1e-3)


def test_outliers_are_detected_per_source(spark):
    def make_code_text(seed: object) -> str:
        return replace_words(prose(seed, 100), range(0, 100, 2), "&&")

    valid = [
        *((prose(seed, 50 + 10 * seed), "en", "books") for seed in range(80)),
        *((make_code_text(seed), "en", None) for seed in range(40)),
        (prose("long", 100_000), "en", "books"),
        (prose("rare source", 80), "en", "letters"),
        (prose("rare language", 80), None, "books"),
    ]
    uppercase = prose("b", 80).upper()
    repetitive = f"{prose('d', 26)} " * 2 + prose("e", 51)
    outliers = [
        (make_code_text("a"), "en", "books"),
        (uppercase, "en", "books"),
        (uppercase, None, "en"),
    ]
    invalid = [
        (text, "en", "books")
        for text in (*EDGE_CASE_TEXTS, prose("short", 49), repetitive)
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate([*valid, *outliers, *invalid])]
    docs_df = documents(
        spark,
        [*rows, rows[0], (None, *valid[1]), (None, *invalid[0]), (1, *invalid[0])],
    )

    actual = (
        QualityRules()
        .assess(documents(spark, rows))
        .orderBy("doc_id")
        .select("base_failed", "kept")
        .collect()
    )
    assert actual == [(False, True)] * len(valid) + [(False, False)] * len(outliers) + [
        (True, False)
    ] * len(invalid)
    filtered_df = QualityRules().apply(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_row_counts(filtered_df, "doc_id", "kept") == Counter(
        (doc_id, "extra") for doc_id in [*range(len(valid)), 0, None]
    )


def test_small_cohort_uses_only_base_rules(spark):
    half_repeated = f"{prose('twice', 25)} " * 2 + prose("once", 50)
    assessed_df = QualityRules().assess(
        documents(spark, [(1, half_repeated), (2, "too short")])
    )
    assert collect_row_counts(assessed_df, "doc_id", "kept", "distance") == Counter(
        [(1, True, None), (2, False, None)]
    )
