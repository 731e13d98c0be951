"""Tests for the line-level quality model on synthetic prose and corrupted versions of it."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from careledger.llm.line_features import FEATURE_BIN_EDGES, LineFeatures
from careledger.llm.line_quality import QualityModel, QualityTrainingConfig
from careledger.llm.sampling import LabelledSample
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, words_of

LINE_CORRUPTIONS = (
    lambda line: line.upper().replace(" ", "!! "),
    lambda line: line.replace(" ", "### "),
    lambda line: line.replace(" ", " | "),
    lambda line: f"{line.split()[0]} " * len(line.split()),
)


def good(seed: object, n_lines: int = 6) -> str:
    rng = random.Random(str(seed))
    return "\n".join(
        f"{prose((seed, line_index), rng.choice([1, 8, 20, 40, 70]))}."
        for line_index in range(n_lines)
    )


def junk(seed: int, n_lines: int = 6) -> str:
    return "\n".join(
        map(
            LINE_CORRUPTIONS[seed % len(LINE_CORRUPTIONS)],
            good(seed, n_lines).split("\n"),
        )
    )


@pytest.fixture(scope="module")
def model() -> QualityModel:
    texts = [*map(junk, range(200)), *map(good, range(200, 400))]
    sample = LabelledSample(
        pa.array(texts), np.repeat([0, 1], 200), [False, True], np.array([200, 200])
    )
    return QualityTrainingConfig().fit_sample(sample)


def measured_by_hand(text: str) -> list[list[int]]:
    lines = [line.strip(" \t") for line in text.split("\n") if words_of(line)]
    trigrams_by_line = [
        [*zip(words, words[1:], words[2:])] for words in map(words_of, lines)
    ]
    trigram_counts = Counter(
        trigram for trigrams in trigrams_by_line for trigram in trigrams
    )
    rows = []
    for line, trigrams in zip(lines, trigrams_by_line):
        words = words_of(line)
        chars = "".join(words)
        char_classes = {
            "capitals": "É",
            "digits": "7",
            "punctuation": ".",
            "symbols": "#😀",
        }
        features = {
            "words": len(words),
            "word_length": len(chars) / len(words),
            "short_words": sum(len(word.encode()) <= 3 for word in words) / len(words),
            "distinct_words": len(set(words)) / len(words),
            "repeated_windows": sum(trigram_counts[trigram] > 1 for trigram in trigrams)
            / max(len(trigrams), 1),
            "copies": lines.count(line),
            **{
                name: sum(map(chars.count, members)) / len(chars)
                for name, members in char_classes.items()
            },
            "starts_with_capital": line[0] == "É",
            "ends_sentence": line[-1] == ".",
        }
        rows.append(
            [
                sum(features[name] >= edge for edge in edges)
                for name, edges in FEATURE_BIN_EDGES.items()
            ]
        )
    return rows


def test_line_features_match_reference_implementation():
    rng, fragments = random.Random(0), [
        "a ",
        "a ",
        "bb ",
        "É",
        "7",
        ".",
        "#😀",
        "\n",
        "\t",
        "long",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(300)]
    features = LineFeatures.of(pa.array(texts))
    assert [
        doc_bins.tolist()
        for doc_bins in np.split(features.classes, features.bounds[1:-1])
    ] == [*map(measured_by_hand, texts)]


def test_classifies_held_out_documents(model):
    assert (
        model.assess(pa.array([*map(good, range(-100, 0))]))["score"].to_numpy().min()
        > 0.9
    )
    assert (
        model.assess(pa.array([*map(junk, range(-100, 0))]))["score"].to_numpy().max()
        < 0.1
    )


def test_document_score_is_length_weighted_mean_of_line_scores(model):
    clean_lines = [f"{prose(seed, 60)}." for seed in range(4)]
    lines = [
        *clean_lines[:2],
        LINE_CORRUPTIONS[1](prose("a", 20)),
        LINE_CORRUPTIONS[0](prose("b", 20)),
        *clean_lines[2:],
    ]
    (result,) = model.assess(pa.array(["\n".join(lines)])).to_pylist()
    assert np.round(result["line_scores"]).tolist() == [1, 1, 0, 0, 1, 1]
    lengths = [len(line.replace(" ", "")) for line in lines]
    assert result["score"] == pytest.approx(
        np.average(result["line_scores"], weights=lengths)
    )


def test_ambiguous_line_score_depends_on_adjacent_lines(model):
    context_lines = [f"{prose(seed, 40)}." for seed in range(2)]
    texts = [
        "\nRead.\n".join(lines)
        for lines in (context_lines, map(LINE_CORRUPTIONS[1], context_lines))
    ]
    prose_scores, junk_scores = model.assess(pa.array(texts))["line_scores"].to_pylist()
    assert prose_scores[1] > 0.9 and junk_scores[1] < 0.1


def test_fit_and_score_handle_edge_case_rows(spark):
    rows = [(seed, junk(seed), "0") for seed in range(40)] + [
        (seed, good(seed), "1") for seed in range(40, 80)
    ]
    rows += [rows[0], (90, None, "1"), (91, good(91), None), (None, good(92), "0")]
    labelled_df = documents(spark, rows).withColumnRenamed("lang", "quality")
    model = QualityTrainingConfig().fit(labelled_df, labelled_df)

    mostly_good = f"{junk(1)}\n{good('long', 5000)}"
    mostly_junk = f"{good(1)}\n{junk(2, 5000)}"
    texts = [*EDGE_CASE_TEXTS, mostly_good, mostly_junk, good("twin"), good("twin")]
    scores = dict(
        model.score(documents(spark, [*enumerate(texts), (None, "x")]))
        .select("doc_id", "score")
        .collect()
    )
    assert len(scores) == len(texts) + 1 and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert [scores[doc_id] for doc_id in range(3)] == [0, 0, 0]
    assert scores[6] > 0.9 > 0.1 > scores[7]
    assert scores[8] == scores[9]
    assert model.score(documents(spark, [])).isEmpty()


def test_scores_are_neutral_without_training_labels(spark):
    empty_df = documents(spark, []).withColumnRenamed("lang", "quality")
    assert QualityTrainingConfig().fit(empty_df, empty_df).assess(
        pa.array(["a\nb", ""])
    )["score"].to_pylist() == [0.5, 0]
