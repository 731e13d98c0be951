"""Tests for the toxicity and language models on synthetic text. See test_queries for accuracy on the sample tables."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from careledger.llm.character_grams import CharacterBatch
from careledger.llm.language import LanguageTrainingConfig
from careledger.llm.sampling import LabelledSample
from careledger.llm.toxicity import ToxicityModel, ToxicityTraining
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    prose,
    collect_row_counts,
)

# Nonsense words used as placeholders for insults.
INSULTS = (" grawlpox", " fuzzwhippy", " chyzwig")
ALPHABETS = {"aa": "aeioubdklm", "bb": "aeioubdkrs", "ru": "абвгдежзик"}


def generate_phrase(language: str, seed: int, n_words: int) -> str:
    rng = random.Random(f"{language} {seed}")
    return " ".join(
        "".join(rng.choices(ALPHABETS[language], k=rng.randint(2, 6)))
        for _ in range(n_words)
    )


def test_sample_is_bounded_balanced_and_deduplicated(spark):
    rows = [
        (
            doc_id,
            prose(doc_id if doc_id % 3 else "copy", 20),
            "rare" if doc_id % 20 == 1 else "usual",
        )
        for doc_id in range(3000)
    ]
    labelled_df = documents(spark, rows).select("text", col("lang").alias("label"))
    sample = LabelledSample.draw(labelled_df, max_rows=200, max_bytes=10**6, seed=0)
    assert (sample.labels, sample.populations.tolist()) == (
        ["rare", "usual"],
        [150, 2850],
    )
    assert len(sample.texts.unique()) >= len(sample.texts) - 1
    assert all(45 <= count <= 100 for count in np.bincount(sample.classes))
    assert (
        0
        < sum(
            map(
                len,
                LabelledSample.draw(labelled_df, 200, 2000, seed=0).texts.to_pylist(),
            )
        )
        < 2200
    )


def test_toxicity_model_detects_misspelled_insults_and_scores_edge_cases(spark):
    def make_text_with_insult(seed: object, insult: str) -> str:
        return replace_words(prose(seed, 150), (20, 70, 140), insult)

    examples = [
        (make_text_with_insult(seed, INSULTS[seed % 3]), "1") for seed in range(45)
    ]
    examples += [(prose(seed, 150), "0") for seed in range(45, 300)]
    examples += [(None, "0"), (make_text_with_insult("unlabelled", " zzyzx"), None)]
    labelled_df = documents(
        spark, [(doc_id, *row) for doc_id, row in enumerate(examples)]
    ).withColumnRenamed("lang", "toxic")
    model = ToxicityTraining().fit(labelled_df, labelled_df)

    toxic = [
        make_text_with_insult("new", word)
        for word in (" Grawlpox!", " grawllpox", " fuzzwhipy", " chyzwigs")
    ]
    toxic.append(
        " ".join(
            [
                prose("long", 100_000),
                *[make_text_with_insult("end", INSULTS[0] * 8)] * 200,
            ]
        )
    )
    clean = [
        prose("new", 150),
        make_text_with_insult("new", " zzyzx"),
        *EDGE_CASE_TEXTS,
    ]
    rows = [*((1, text) for text in toxic), *((None, text) for text in clean)]
    scored_rows = model.score(documents(spark, rows)).collect()
    assert Counter((doc_id, score >= 0.3) for doc_id, score in scored_rows) == {
        (1, True): len(toxic),
        (None, False): len(clean),
    }
    assert all(0 <= score <= 1 for _, score in scored_rows)
    assert model.score(documents(spark, [])).isEmpty()


def test_toxicity_model_does_not_flag_language_or_insult_substrings():
    # Language correlates with the label: "aa" accounts for 75% of toxic texts and 25% of clean texts.
    toxic = [
        generate_phrase("aa" if seed % 4 else "ru", seed, 150) + INSULTS[seed % 3] * 3
        for seed in range(40)
    ]
    clean = [
        generate_phrase("ru" if seed % 4 else "aa", seed, 150)
        for seed in range(40, 240)
    ]
    sample = LabelledSample(
        pa.array(clean + toxic),
        np.repeat([0, 1], [200, 40]),
        [False, True],
        np.array([200, 40]),
    )
    model = ToxicityTraining().fit_sample(sample)
    assert (
        model.probabilities(
            pa.array(
                [
                    generate_phrase("aa", -1, 150),
                    generate_phrase("aa", -2, 5),
                    "whip",
                    "a grant",
                ]
            )
        )
        < 0.3
    ).all()
    assert (
        model.probabilities(
            pa.array(
                [generate_phrase("ru", -1, 150) + INSULTS[0] * 3, f"you{INSULTS[1]}"]
            )
        )
        > 0.7
    ).all()


def test_toxicity_model_detects_rare_insults_in_large_lexicon():
    # Random strings are placeholders for 200 common insults and 100 rarer, unrelated ones.
    rng = random.Random(0)
    alphabets = ["cfghjnpqrstvwxyz"] * 200 + ["абвгдежзиклмнопрстуфхцчш"] * 100
    lexicon = [" " + "".join(rng.choices(letters, k=9)) for letters in alphabets]
    toxic = [
        generate_phrase("aa", seed, 30) + word * 2
        for seed, word in enumerate(lexicon * 8 + lexicon[:200] * 4)
    ]
    clean = [generate_phrase("aa", -seed, 34) for seed in range(1, len(toxic) + 1)]
    class_sizes = np.array([len(clean), len(toxic)])
    sample = LabelledSample(
        pa.array(clean + toxic),
        np.repeat([0, 1], class_sizes),
        [False, True],
        class_sizes,
    )
    model = ToxicityTraining().fit_sample(sample)
    held_out = [
        generate_phrase("aa", 10_000 + seed, 30) for seed in range(len(lexicon))
    ]
    assert (model.probabilities(pa.array(held_out)) < 0.3).all()
    scores = model.probabilities(
        pa.array([text + word * 2 for text, word in zip(held_out, lexicon)])
    )
    assert np.count_nonzero(scores > 0.5) == len(lexicon)


def test_toxicity_scores_and_gradients_match_mean_pooling_reference():
    def hash_ngrams(text: str) -> np.ndarray:
        return np.concatenate(
            [
                hashes
                for hashes, _ in CharacterBatch.of(pa.array([text]), masks=True).grams(
                    range(3, 7), 22
                )
            ]
        )

    assert len(hash_ngrams("m0r*n")) == 5 + 4 + 3 + 2
    texts = ["m0r*n m0r*n, a", "Moron!", "moon", ""]
    classes = np.array([1, 1, 0, 0])
    rng = np.random.default_rng(0)
    subwords = np.unique(hash_ngrams("moron m*r*n"))
    parameters = [
        rng.normal(size=shape) / 4 for shape in ((len(subwords), 3), (3, 2), 2)
    ]

    def compute_reference_probabilities() -> np.ndarray:
        embeddings = dict(zip(subwords, parameters[0]))
        vectors = [
            [embeddings.get(bucket, np.zeros(3)) for bucket in hash_ngrams(text)]
            + [np.zeros(3)] * 1000
            for text in texts
        ]
        exp_logits = np.exp(
            [
                1000 * np.mean(text_vectors, axis=0) @ parameters[1] + parameters[2]
                for text_vectors in vectors
            ]
        )
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    model = ToxicityModel(subwords, *parameters)
    assert model.probabilities(pa.array(texts)) == pytest.approx(
        compute_reference_probabilities()[:, 1], rel=1e-5
    )
    for parameter, gradient in zip(
        parameters, model.gradients(model.bags(pa.array(texts)), classes, np.ones(4))
    ):
        for index in np.ndindex(parameter.shape):
            log_likelihood = np.log(
                compute_reference_probabilities()[range(4), classes]
            ).sum()
            parameter[index] += 1e-7
            perturbed_log_likelihood = np.log(
                compute_reference_probabilities()[range(4), classes]
            ).sum()
            assert (log_likelihood - perturbed_log_likelihood) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-3
            )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), (["1", "1"], 1), (["0", "1", "0", "0"], 0.25)]
)
def test_toxicity_score_falls_back_to_class_prior_without_features(
    spark, labels, score
):
    labelled_df = documents(
        spark, [(doc_id, "", label) for doc_id, label in enumerate(labels)]
    )
    model = ToxicityTraining().fit(
        labelled_df, labelled_df.withColumnRenamed("lang", "toxic")
    )
    assert model.probabilities(pa.array(["", "a text"])) == pytest.approx(
        score, abs=0.02
    )


def test_identifies_languages_with_sparse_weights_and_calibrated_scores(spark):
    rows = [
        (seed, generate_phrase(language, seed, 40), language)
        for language in ALPHABETS
        for seed in range(500)
    ]
    model = LanguageTrainingConfig().fit(
        documents(
            spark, [*rows, (1, None, "xx"), (2, "42", "yy"), (3, "no label", None)]
        )
    )
    assert model.languages == list(ALPHABETS)
    assert np.count_nonzero(model.weights) < 0.6 * len(ALPHABETS) * np.count_nonzero(
        model.rarity < model.rarity.max()
    )

    # Two of the alphabets share eight letters, so a single word is often ambiguous.
    labels = [*ALPHABETS] * 500
    predictions, scores = model.identify(
        pa.array(
            [
                generate_phrase(language, -seed, 1)
                for seed, language in enumerate(labels, 1)
            ]
        )
    )
    accuracy = np.mean(np.array(predictions) == labels)
    assert 0.75 < accuracy < 0.95
    assert scores.mean() == pytest.approx(accuracy, abs=0.06)

    mostly_ru_text = (
        f"{generate_phrase('aa', 0, 20)} {generate_phrase('ru', 0, 100_000)}"
    )
    test_rows = [
        (1, generate_phrase("aa", -1, 30).upper()),
        (1, mostly_ru_text),
        (None, None),
        (2, ""),
        (3, "12 + 3 😀 \u0301"),
    ]
    predictions_df = model.predict(documents(spark, test_rows)).withColumn(
        "score", F.round("score")
    )
    expected = [
        (1, "aa", 1),
        (1, "ru", 1),
        (None, "und", 0),
        (2, "und", 0),
        (3, "und", 0),
    ]
    assert collect_row_counts(
        predictions_df, "doc_id", "lang_pred", "score"
    ) == Counter(expected)
    assert model.predict(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([(1, "a", "en")], ("en", 1))]
)
def test_language_model_handles_zero_or_one_language(spark, rows, expected):
    languages, scores = (
        LanguageTrainingConfig(updates=10)
        .fit(documents(spark, rows))
        .identify(pa.array(["a text"]))
    )
    assert (languages[0].as_py(), scores[0]) == expected
