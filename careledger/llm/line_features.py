"""Line-level features for a batch of texts, computed from each line and its two neighbours.

The features describe structure rather than vocabulary, so they generalise across languages and topics.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from careledger.llm import arrays
from careledger.llm.chain_crf import ChainBatch
from careledger.llm.words import Words, window_hashes

# Bin edges used to discretise each line feature.
FEATURE_BIN_EDGES = {
    "words": (2, 4, 8, 16, 48, 160),
    "word_length": (2.5, 3.5, 5, 6.5, 8, 10, 16),
    "short_words": (0.02, 0.1, 0.2, 0.45, 0.7),
    "distinct_words": (0.1, 0.3, 0.5, 0.7, 0.95),
    "repeated_windows": (0.02, 0.15, 0.5, 0.9),
    "copies": (2, 3, 6),
    "capitals": (0.001, 0.06, 0.15, 0.3, 0.5),
    "digits": (0.001, 0.05, 0.2, 0.5),
    "punctuation": (0.001, 0.03, 0.07, 0.15, 0.3),
    "symbols": (0.001, 0.02, 0.06, 0.15, 0.3),
    "starts_with_capital": (1,),
    "ends_sentence": (1,),
}
# CRF edge kinds: consecutive lines are either adjacent or separated by blank lines.
N_EDGE_KINDS = 2

_BIN_OFFSETS = arrays.lengths_to_bounds(
    [len(edges) + 1 for edges in FEATURE_BIN_EDGES.values()]
)
# An extra bin represents a missing neighbour at the start or end of a text.
_MISSING_BIN = int(_BIN_OFFSETS[-1])
N_FEATURES = 3 * (_MISSING_BIN + 1)

_PLAIN, _CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL, _SPACE = range(6)
_SENTENCE_ENDS = '.!?…。！？।؟"”»'
_PROSE_PUNCTUATION = _SENTENCE_ENDS + ",;:'’‘“„«()-–—¿¡、，"


@dataclass(frozen=True)
class LineFeatures:
    """Features of the non-blank lines in a batch of texts. ``bounds`` holds each text's line offsets.

    For each line, ``classes`` holds one bin index per feature, ``lengths`` counts its non-whitespace code points, and
    ``after_blank`` indicates whether it follows a blank line.
    """

    classes: np.ndarray
    lengths: np.ndarray
    after_blank: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> LineFeatures:
        """Split non-null texts on line feeds and compute features for each non-blank line."""
        split_texts = [
            text.split(b"\n") for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        numbered_lines = [
            [(i, line) for i, line in enumerate(map(bytes.strip, doc)) if line]
            for doc in split_texts
        ]
        bounds = arrays.lengths_to_bounds([*map(len, numbered_lines)])
        lines = [line for doc in numbered_lines for _, line in doc]
        line_numbers = np.array([i for doc in numbered_lines for i, _ in doc], np.int64)
        features = _compute_character_features(lines) | _compute_word_features(
            pa.array(lines, pa.large_binary()), bounds
        )
        features["word_length"] = features["length"] / features["words"]
        bins = [
            np.digitize(features[name], edges).astype(np.int16)
            for name, edges in FEATURE_BIN_EDGES.items()
        ]
        return cls(
            np.column_stack(bins),
            features["length"],
            np.diff(line_numbers, prepend=0) > 1,
            bounds,
        )

    @classmethod
    def stack(cls, batches: list[LineFeatures]) -> LineFeatures:
        """Concatenate feature batches in order."""
        columns = zip(
            *(
                (batch.classes, batch.lengths, batch.after_blank, np.diff(batch.bounds))
                for batch in batches
            )
        )
        bins, lengths, after_blank, line_counts = map(np.concatenate, columns)
        return cls(bins, lengths, after_blank, arrays.lengths_to_bounds(line_counts))

    def rearranged(self, indices: np.ndarray, bounds: np.ndarray) -> LineFeatures:
        """Select lines by index and group them into new texts delimited by ``bounds``."""
        return LineFeatures(
            self.classes[indices],
            self.lengths[indices],
            self.after_blank[indices],
            bounds,
        )

    def chains(self) -> ChainBatch:
        """Build one CRF chain per text, using the bins of the current, previous and next lines as features."""
        current_bins = self.classes + _BIN_OFFSETS[:-1].astype(np.int16)
        text_ids = arrays.segment_ids(self.bounds)
        prev_bins = np.where(
            arrays.is_run_start(text_ids)[:, None],
            _MISSING_BIN,
            np.roll(current_bins, 1, axis=0),
        )
        next_bins = np.where(
            arrays.is_run_start(text_ids[::-1])[::-1, None],
            _MISSING_BIN,
            np.roll(current_bins, -1, axis=0),
        )
        features = np.hstack(
            [
                current_bins,
                prev_bins + (_MISSING_BIN + 1),
                next_bins + 2 * (_MISSING_BIN + 1),
            ]
        )
        feature_bounds = np.arange(len(features) + 1) * features.shape[1]
        return ChainBatch(
            features.ravel(),
            feature_bounds,
            self.after_blank.astype(np.int64),
            self.bounds,
        )


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if character in _PROSE_PUNCTUATION:
        return _PUNCTUATION
    if character in " \t\n\v\f\r":
        return _SPACE
    return (
        _CAPITAL
        if category == "Lu"
        else {"L": _PLAIN, "M": _PLAIN, "N": _DIGIT}.get(category[0], _SYMBOL)
    )


def _compute_character_features(lines: list[bytes]) -> dict[str, np.ndarray]:
    code_points = np.frombuffer(
        b"\n".join([*lines, b""]).decode(errors="replace").encode("utf-32-le"), "<u4"
    )
    bounds = np.append(0, np.flatnonzero(code_points == ord("\n")) + 1)
    category_lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    category_lookup[code_points] = True
    for code_point in np.flatnonzero(category_lookup):
        category_lookup[code_point] = _classify_character(chr(code_point))
    categories = category_lookup.take(code_points)

    def count_per_line(category: int) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(categories == category), bounds))

    lengths = np.diff(bounds) - count_per_line(_SPACE)
    ratio_categories = {
        "capitals": _CAPITAL,
        "digits": _DIGIT,
        "punctuation": _PUNCTUATION,
        "symbols": _SYMBOL,
    }
    return {
        "length": lengths,
        **{
            name: count_per_line(category) / lengths
            for name, category in ratio_categories.items()
        },
        "starts_with_capital": categories[bounds[:-1]] == _CAPITAL,
        "ends_sentence": np.isin(
            code_points[bounds[1:] - 2], [*map(ord, _SENTENCE_ENDS)]
        ),
    }


def _compute_word_features(
    lines: pa.Array, bounds: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute word-level features for each line. Duplicate lines and word trigrams are counted within each text."""
    words = Words.of(lines)
    text_ids = arrays.segment_ids(bounds)
    line_ids = arrays.segment_ids(words.bounds)
    starts = words.window_starts(3)
    is_short = np.diff(arrays.from_binary(words.vocabulary)[1]) <= 3
    line_word_keys = np.sort(line_ids << 32 | words.codes)
    trigrams = window_hashes(
        arrays.splitmix64(words.codes.astype(np.uint64) + np.uint64(1)), starts, 3
    )
    is_repeated = (
        _count_occurrences(
            arrays.splitmix64(trigrams) + text_ids[line_ids[starts]].astype(np.uint64)
        )
        > 1
    )
    return {
        "words": words.counts,
        "short_words": arrays.segment_sums(is_short[words.codes], words.bounds)
        / words.counts,
        "distinct_words": np.bincount(
            line_word_keys[arrays.is_run_start(line_word_keys)] >> 32
        )
        / words.counts,
        "repeated_windows": np.bincount(line_ids[starts], is_repeated, len(lines))
        / (words.counts - 2).clip(1),
        "copies": _count_occurrences(
            text_ids << 32 | lines.dictionary_encode().indices.to_numpy()
        ),
    }


def _count_occurrences(keys: np.ndarray) -> np.ndarray:
    """Return the occurrence count of each key, aligned with the input."""
    key_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
    return np.bincount(key_ids)[key_ids]
