"""Tests for repeated passage removal, against a Python reference that counts every sliding window."""

from __future__ import annotations

from collections import Counter

import pytest

from careledger.llm import substrings
from careledger.llm.substrings import remove_repeated_passages
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    find_repeated_positions,
    collect_row_counts,
    words_of,
)
from tests.support import count_shuffled_rows


def test_removes_only_words_in_repeated_windows(crowded_spark, monkeypatch):
    monkeypatch.setattr(substrings, "TEXT_BYTES_PER_BUCKET", 100_000)
    monkeypatch.setattr(substrings, "MAX_COUNTING_TASKS", 4)
    common_passage = prose("common", 60)
    short_passage = prose("short", 34)
    repeated_passage = prose("twice", 35)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{prose(seed, seed)} {common_passage}\n{prose(-seed, 40)}"
            for seed in range(1, 40)
        ),
        *(f"{prose((seed, 1), 5)} {short_passage}" for seed in range(2)),
        f"{repeated_passage} between {repeated_passage.replace(' ', chr(9))}",
        repeated_passage.lower(),
        "again " * 36,
        "once " * 35,
        f"{prose('long', 400_000)} {common_passage}",
    ]
    duplicate_row = (7000, prose("row", 40))
    edge_case_rows = [
        *[duplicate_row] * 30,
        (7000, prose("other", 40)),
        (None, common_passage),
        (None, "a"),
    ]
    rows = [*enumerate(texts, -3), *edge_case_rows]
    cleaned_df = remove_repeated_passages(documents(crowded_spark, rows))

    expected = Counter()
    for (doc_id, text), removed in zip(
        rows, find_repeated_positions([text for _, text in rows], 35)
    ):
        retained = [
            word
            for position, word in enumerate(words_of(text))
            if position not in removed
        ]
        expected[
            doc_id,
            len(retained) + len(removed),
            len(removed),
            " ".join(retained) if removed else text,
        ] += 1
    actual = cleaned_df.collect()
    normalised_texts = [
        " ".join(words_of(row.text)) if row.n_removed else row.text for row in actual
    ]
    assert (
        Counter(
            (row.doc_id, row.n_words, row.n_removed, text)
            for row, text in zip(actual, normalised_texts)
        )
        == expected
    )
    assert {
        row[name] for row in actual for name in CLASHING_COLUMNS if name != "n_words"
    } == {"extra"}


def test_merges_adjacent_windows_and_preserves_other_whitespace(spark):
    rows = [(1, " x\ta b c  d e f\ny\n\na b c\n"), (2, "d e f z")]
    cleaned_rows = (
        remove_repeated_passages(documents(spark, rows, clashing=False), window=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.text, [*map(tuple, row.removed_spans)]) for row in cleaned_rows] == [
        (" x\ty\n\n", [(1, 7), (8, 11)]),
        ("z", [(0, 3)]),
    ]


def test_unchanged_documents_are_not_shuffled(crowded_spark):
    rows = [(doc_id, prose(max(doc_id, 9), 40)) for doc_id in range(500)]
    cleaned_df = remove_repeated_passages(
        documents(crowded_spark, rows, clashing=False)
    )
    assert collect_row_counts(cleaned_df, "n_removed") == {(40,): 10, (0,): 490}
    assert 10 <= count_shuffled_rows(cleaned_df, "row:") <= 20


def test_handles_empty_input_and_rejects_zero_window(spark):
    assert not collect_row_counts(
        remove_repeated_passages(documents(spark, [])), "doc_id"
    )
    with pytest.raises(ValueError, match="at least one word"):
        remove_repeated_passages(documents(spark, []), window=0)
