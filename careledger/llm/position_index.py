"""A bit-sliced index that finds words at edit distance 1 from a query, 64 words at a time.

Each (position, letter) pair has a bitset of the words with that letter at that position. As a query is scanned left to
right, one recurrence tracks exact prefix matches. Three more track matches with one edit: a substitution, looked up at
the same position; an insertion, at the next position; and a deletion, at the previous position. This is the automaton
of Wu and Manber (1992), with one bit per word instead of one per position.
"""

from __future__ import annotations

import numpy as np

from careledger.llm import arrays

_ALL_BITS_MASK = np.uint64(2**64 - 1)
# Masks with the lowest n bits set, for n from 0 to 64.
_LOW_BIT_MASKS = np.array([2**n_bits - 1 for n_bits in range(65)], np.uint64)


class PositionIndex:
    """An index over words, given as zero-padded rows of code points."""

    def __init__(self, code_points: np.ndarray) -> None:
        alphabet, letters = np.unique(
            np.pad(code_points, ((0, 0), (0, 1))), return_inverse=True
        )
        self._letters = letters
        self._lengths = np.count_nonzero(code_points, axis=1)
        word_ids, (n_words, n_positions) = np.arange(len(code_points)), letters.shape
        bits = np.uint64(1) << (word_ids % 64).astype(np.uint64)
        self._having = np.zeros(
            (n_positions, len(alphabet), -(-n_words // 64)), np.uint64
        )
        np.add.at(
            self._having,
            (np.arange(n_positions), letters, word_ids[:, None] // 64),
            bits[:, None],
        )
        self._of_length = np.zeros((n_positions + 2, self._having.shape[2]), np.uint64)
        np.add.at(self._of_length, (self._lengths, word_ids // 64), bits)

    def one_edit_away(
        self,
        starts: np.ndarray,
        stops: np.ndarray,
        allow_end_indel: np.ndarray,
        replace_up_to: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's count of one-edit matches in ``[start, stop)`` and the first match's index (-1 if none).

        An insertion or deletion at the end of a word only matches where ``allow_end_indel`` is set. A substitution
        only matches for words of at most ``replace_up_to`` letters.
        """
        # A lane pairs a query with one 64-bit block of its search range. All lanes advance in lockstep.
        n_lanes = (stops - 1) // 64 - starts // 64 + 1
        lanes = arrays.concat_ranges(starts // 64, n_lanes)
        lane_bounds = arrays.lengths_to_bounds(n_lanes)
        queries = arrays.segment_ids(lane_bounds)
        below_start, below_stop = (
            _LOW_BIT_MASKS[(bounds[queries] - 64 * lanes).clip(0, 64)]
            for bounds in (starts, stops)
        )

        matches = np.zeros(len(lanes), np.uint64)
        for length in np.unique(self._lengths):
            idx = np.flatnonzero(self._lengths[queries] == length)
            substitutions, indels = self._scan(
                queries[idx], lanes[idx], length, allow_end_indel[queries[idx]]
            )
            matches[idx] = substitutions | indels if length <= replace_up_to else indels
        matches &= below_stop & ~below_start

        counts = np.add.reduceat(
            np.bitwise_count(matches), lane_bounds[:-1], dtype=np.int64
        )
        first_match = np.where(
            matches,
            64 * lanes + np.bitwise_count(~matches & matches - np.uint64(1)),
            len(starts),
        )
        return counts, np.where(
            counts, np.minimum.reduceat(first_match, lane_bounds[:-1]), -1
        )

    def _scan(
        self,
        queries: np.ndarray,
        lanes: np.ndarray,
        length: int,
        allow_end_indel: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-lane bitsets of substitution matches and insertion/deletion matches for queries of this length."""
        exact = np.full(len(lanes), _ALL_BITS_MASK)
        substituted = inserted = deleted = prev_exact = np.zeros(len(lanes), np.uint64)
        for position in range(length):
            flat_idx = self._letters[queries, position] * self._having.shape[2] + lanes
            prev_mask, curr_mask, next_mask = (
                self._having[position + shift].take(flat_idx) for shift in (-1, 0, 1)
            )
            substituted = substituted & curr_mask | exact
            inserted = (inserted | exact) & next_mask
            deleted = deleted & prev_mask | exact
            prev_exact, exact = exact, exact & curr_mask
        insertions = np.where(allow_end_indel, inserted | exact, inserted & ~exact)
        deletions = np.where(allow_end_indel, deleted, deleted & ~prev_exact)
        one_shorter, same_length, one_longer = (
            self._of_length[length + delta].take(lanes) for delta in (-1, 0, 1)
        )
        return (
            substituted & ~exact & same_length,
            deletions & one_shorter | insertions & one_longer,
        )
