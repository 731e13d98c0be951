"""Tests that compare the array and word helpers with plain Python equivalents."""

from __future__ import annotations

from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from careledger.llm import arrays
from careledger.llm.character_grams import CharacterBatch
from careledger.llm.tasks import slices
from careledger.llm.words import Words, window_hashes
from tests.llm.corpora import words_of

fast_settings = settings(
    max_examples=100, deadline=None, derandomize=True, database=None
)
texts = st.lists(
    st.none() | st.text("ab é\n\t\x0b\x1c\u00a0😀", max_size=30), min_size=1
)


@fast_settings
@given(sequences=st.lists(st.lists(st.integers(0, 2**35 - 1)).map(sorted)))
def test_pack_ascending_round_trips(sequences):
    values = np.array([*chain(*sequences)], np.int64)
    values, bounds = arrays.unpack_ascending(
        arrays.pack_ascending(values, arrays.lengths_to_bounds([*map(len, sequences)]))
    )
    assert [
        values[start:stop].tolist() for start, stop in pairwise(bounds)
    ] == sequences


@fast_settings
@given(texts=texts)
def test_words_split_on_ascii_whitespace_and_text_boundaries(texts):
    words = Words.of(pa.array(["sliced off", *texts], pa.string()).slice(1))
    decoded_words = [
        word.decode() for word in words.vocabulary.take(words.codes).to_pylist()
    ]
    assert [decoded_words[start:stop] for start, stop in pairwise(words.bounds)] == [
        *map(words_of, texts)
    ]


@fast_settings
@given(letters=st.lists(st.sampled_from("ab"), max_size=200), width=st.integers(1, 6))
def test_window_hashes_match_iff_words_match(letters, width):
    words = Words.of(pa.array([" ".join(letters)]))
    starts = words.window_starts(width)
    hashes = window_hashes(words.hashes()[0], starts, width)
    windows = [tuple(letters[start : start + width]) for start in starts]
    assert len(set(hashes)) == len(set(windows)) == len(set(zip(hashes, windows)))


def test_slices_limit_batch_size_without_splitting_rows():
    batch = pa.record_batch({"text": ["aaaa", None, "bb", "c" * 50, "", "dd"]})
    chunks = [chunk["text"].to_pylist() for chunk in slices([batch], max_bytes=6)]
    assert chunks == [["aaaa", None, "bb"], ["c" * 50], ["", "dd"]]


def test_character_ngrams_respect_word_boundaries_and_normalize_case_and_unicode():
    characters = CharacterBatch.of(
        pa.array(["Café, ok", "", "12 \u0301", "cafe\u0301 OK!"])
    )
    assert characters.has_letter.tolist() == [True, False, False, True]
    for (buckets, bounds), count in zip(
        characters.grams(range(1, 8), 22), (6, 8, 6, 4, 2, 1, 0), strict=True
    ):
        assert np.diff(bounds)[[0, 1, 3]].tolist() == [count, 0, count]
        assert buckets[: bounds[1]].tolist() == buckets[bounds[3] :].tolist()
