"""Tests for the position index and spelling variant grouping, against all-pairs comparison of synthetic words."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

from careledger.llm.position_index import PositionIndex
from careledger.llm.spelling import SpellingVariants, extract_words
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, collect_row_counts

COLUMNS = ("word", "form", "root", "n", "n_near", "form_n")


def are_spelling_neighbours(left: str, right: str) -> bool:
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    return left != right and (
        left[1:] == right[1:] or left[1:] == right or left == right[1:]
    )


def reference_spelling_variants(counts: dict[str, int]) -> Counter:
    neighbours = {
        word: [other for other in counts if are_spelling_neighbours(word, other)]
        for word in counts
    }
    top_neighbour = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    forms = {
        word: form
        for word, form in top_neighbour.items()
        if counts[form] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return Counter(
        (
            word,
            forms.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(forms.get(word)),
        )
        for word, n in counts.items()
    )


def test_index_matches_brute_force_at_edit_distance_one():
    words = [
        "".join(letters)
        for length in range(1, 6)
        for letters in product("abé", repeat=length)
    ]
    random.Random(0).shuffle(words)
    rng = np.random.default_rng(0)
    starts = rng.integers(0, 130, len(words))
    stops = rng.integers(130, len(words) + 1, len(words))
    open_ended = rng.random(len(words)) < 0.5
    index = PositionIndex(np.array(words, "<U5").view("<u4").reshape(len(words), 5))
    for i, actual in enumerate(
        zip(*index.one_edit_away(starts, stops, open_ended, replace_up_to=4))
    ):
        word = words[i]
        neighbours = [
            j
            for j in range(starts[i], stops[i])
            if are_spelling_neighbours(word, words[j])
        ]
        neighbours = [j for j in neighbours if min(len(word), len(words[j])) <= 4]
        if not open_ended[i]:
            neighbours = [
                j
                for j in neighbours
                if not word.startswith(words[j]) and not words[j].startswith(word)
            ]
        assert actual == (len(neighbours), min(neighbours, default=-1))


def test_splits_oversized_blocks_without_dropping_or_duplicating_neighbours(
    crowded_spark,
):
    rng = random.Random(0)
    short_words = [
        "".join(letters)
        for length in range(1, 8)
        for letters in product("aÿ", repeat=length)
    ]
    # Introduce skew: over a third of the words have the same first half.
    prefixed_words = [
        "stemstem" + "".join(rng.choices("abc", k=rng.randint(3, 6)))
        for _ in range(400)
    ]
    counts = {
        word: rng.choice([1, 1, 2, 4, 9, 20]) for word in short_words + prefixed_words
    }
    occurrences_df = crowded_spark.createDataFrame(
        pa.table({"word": [*Counter(counts).elements(), None, ""]})
    )
    variants = SpellingVariants(min_length=1, min_count=1, block_words=12)
    assert collect_row_counts(
        variants.group(occurrences_df), *COLUMNS
    ) == reference_spelling_variants(counts)


def test_resolves_forms_ties_and_roots_in_edge_case_documents(spark):
    long_word = "ab" * 40_000
    counts = {
        "colour": 24,
        "color": 12,
        "colr": 99,
        "calor": 6,
        "valor": 3,
        "dolor": 7,
        "rarity": 2,
        "ÉÉtés": 3,
    }
    counts |= {
        "tiedb": 8,
        "tieda": 8,
        "tiedc": 4,
        long_word: 6,
        f"{long_word}a": 3,
        f"b{long_word}": 3,
    }
    texts = [
        f"{word.replace('c', 'C')},3" * n
        for word, n in counts.items()
        if word != "colour"
    ]
    docs_df = documents(
        spark, [*enumerate(texts + EDGE_CASE_TEXTS), *[(None, "COLOUR-colour")] * 12]
    )
    grouped_df = SpellingVariants().group_documents(
        docs_df.withColumns(dict.fromkeys(COLUMNS, lit("extra")))
    )

    actual = collect_row_counts(grouped_df, *COLUMNS)
    assert actual == reference_spelling_variants(
        {word: n for word, n in counts.items() if word not in ("colr", "rarity")}
    )
    assert {
        ("valor", "calor", "colour", 3, 1, 6),
        ("tiedc", "tieda", "tieda", 4, 2, 8),
    } < actual.keys()


def test_extract_words_lowercases_only_ascii(spark):
    words_df = extract_words(documents(spark, [(1, "ÉTÉ a×B_Īz"), (2, None)]))
    assert collect_row_counts(words_df, "doc_id", "word") == Counter(
        [(1, "ÉtÉ"), (1, "a×b"), (1, "z")]
    )


def test_empty_input_produces_no_variants(spark):
    assert SpellingVariants().group_documents(documents(spark, [])).isEmpty()
