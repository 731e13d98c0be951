"""Tests for language model features, training and predictions against plain Python reference implementations."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from careledger.llm.character_grams import Bags, CharacterBatch
from careledger.llm.language import LanguageModel, LanguageTrainingConfig
from tests.llm.corpora import documents

HASH_BITS = 18
TEXTS = [
    "The cat, the hat.",
    "der Hund 42 und die Maus",
    "a",
    "é ÉTÉ\nété",
    "кот и кит",
    "banana " * 500,
]


def count_ngram_buckets(text: str) -> Counter:
    """Count n-grams per hash bucket, matching each enumerated n-gram to its CharacterBatch hash by position."""
    words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    windows = (
        word[start : start + n]
        for n in (1, 2, 3)
        for word in words
        for start in range(len(word) - n + 1)
    )
    ngrams = [ngram for ngram in windows if ngram.strip()]
    buckets = np.concatenate(
        [
            hashes
            for hashes, _ in CharacterBatch.of(pa.array([text])).grams(
                range(1, 4), HASH_BITS
            )
        ]
    )
    bucket_by_ngram = dict(zip(ngrams, buckets.tolist(), strict=True))
    assert len(set(bucket_by_ngram.values())) == len(bucket_by_ngram)
    return Counter(bucket_by_ngram[ngram] for ngram in ngrams)


def reference_tf_idf(text: str, idf: np.ndarray) -> dict[int, float]:
    values = {
        bucket: (1 + math.log(count)) * float(idf[bucket])
        for bucket, count in count_ngram_buckets(text).items()
    }
    return {
        bucket: value / math.hypot(*values.values()) for bucket, value in values.items()
    }


def reference_softmax(logits: list[float]) -> list[float]:
    return [math.exp(logit) / sum(map(math.exp, logits)) for logit in logits]


@pytest.fixture(scope="module")
def rarity() -> np.ndarray:
    return np.random.default_rng(0).uniform(1, 5, 2**HASH_BITS).astype(np.float32)


def test_idf_uses_all_labelled_texts_regardless_of_sample_size(spark):
    rows = [
        (doc_id, text, "aa" if doc_id % 2 else "bb")
        for doc_id, text in enumerate(TEXTS * 2)
    ]
    model = LanguageTrainingConfig(sample_rows=2, updates=1).fit(
        documents(spark, [*rows, (0, "unlabelled", None)])
    )
    expected = np.full(2**HASH_BITS, math.log(1 + len(rows)) + 1)
    for bucket, doc_freq in Counter(
        bucket for _, text, _ in rows for bucket in count_ngram_buckets(text)
    ).items():
        expected[bucket] -= math.log(1 + doc_freq)
    np.testing.assert_allclose(model.rarity, expected, rtol=1e-6)


def test_score_is_temperature_scaled_softmax_of_normalised_tf_idf(rarity):
    buckets = np.unique(
        [bucket for text in TEXTS for bucket in count_ngram_buckets(text)]
    )[::2]
    weights = np.random.default_rng(1).normal(size=(len(buckets), 3)).astype(np.float32)
    model = LanguageModel(["aa", "bb", "cc"], rarity, buckets, weights, 0.5)
    weights_by_bucket = dict(zip(buckets, weights))
    for text, language, score in zip(
        TEXTS, *model.identify(pa.array(TEXTS)), strict=True
    ):
        logits = sum(
            value * weights_by_bucket.get(bucket, np.zeros(3))
            for bucket, value in reference_tf_idf(text, rarity).items()
        )
        assert language.as_py() == model.languages[logits.argmax()]
        assert score == pytest.approx(max(reference_softmax([*logits / 0.5])), rel=1e-5)


def test_ftrl_weights_minimise_regularised_cumulative_loss(rarity):
    texts = ["the", "then", "der", "den", "que", "quel"]
    classes = [0, 0, 1, 1, 2, 2]
    config = LanguageTrainingConfig(updates=30, learning_rate=0.7, l1=0.2, l2=0.3)
    history = defaultdict(list)

    def find_optimal_weight(index: tuple[int, int]) -> float:
        """Minimise the FTRL objective by grid search. Each update adds a proximal term centred on its weight."""
        gradients, weights = np.reshape(history[index], (-1, 2)).T
        proximal_coefs = (
            np.diff(np.sqrt(np.cumsum(gradients**2)), prepend=0) / config.learning_rate
        )
        ridge = config.l2 + 0.1 / config.learning_rate
        best = 0.0
        for step in (0.1, 1e-3, 1e-5):
            grid = best + step * np.arange(-100, 101)
            penalties = (
                config.l1 * abs(grid)
                + (ridge * grid**2 + (grid[:, None] - weights) ** 2 @ proximal_coefs)
                / 2
            )
            best = grid[np.argmin(gradients.sum() * grid + penalties)]
        return best

    order = np.resize(np.random.default_rng(0).permutation(len(texts)), config.updates)
    for row in order:
        features = reference_tf_idf(texts[row], rarity)
        current_weights = {
            (bucket, label): find_optimal_weight((bucket, label))
            for bucket in features
            for label in range(3)
        }
        probs = reference_softmax(
            [
                sum(
                    value * current_weights[bucket, label]
                    for bucket, value in features.items()
                )
                for label in range(3)
            ]
        )
        for (bucket, label), weight in current_weights.items():
            history[bucket, label].append(
                ((probs[label] - (label == classes[row])) * features[bucket], weight)
            )

    rows = [reference_tf_idf(text, rarity) for text in texts]
    bags = Bags.stack(
        [
            Bags(np.array([*row]), np.array([*row.values()]), np.array([0, len(row)]))
            for row in rows
        ]
    )
    fitted_weights = config._follow_the_leader(
        bags, np.array(classes), order, (2**HASH_BITS, 3)
    )
    assert [fitted_weights[index] for index in history] == pytest.approx(
        [*map(find_optimal_weight, history)], abs=1e-3
    )
    assert 0 < np.count_nonzero(fitted_weights) < len(history)


def test_language_ties_are_broken_alphabetically(spark):
    model = LanguageTrainingConfig(updates=10).fit(
        documents(spark, [(1, "zzz", "zz"), (2, "mmm", "mm"), (3, "bbb", "bb")])
    )
    languages, scores = model.identify(pa.array(["кот", "zz"]))
    assert languages.to_pylist() == ["bb", "zz"]
    assert scores[0] == pytest.approx(1 / 3)
