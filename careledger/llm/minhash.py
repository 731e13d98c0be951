"""Shingle sets and their MinHash half keys, for tensored LSH banding.

Standard banding needs independent minhashes for every hash table. Here each document gets a small set of half keys,
and every pair of them forms a table key (Andoni and Indyk, 2006; Christiani, 2019). Twenty half keys of four minhashes
yield 190 tables of eight minhashes each, at the cost of 80 minhashes instead of 1,520.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from careledger.llm import arrays
from careledger.llm.set_similarity import PARITY_WORDS
from careledger.llm.words import Words, window_hashes

MINHASHES_PER_HALF = 4

SIGNATURES_SCHEMA = (
    "doc_id long, text_hash long, n_shingles long, set_hash binary, halves array<long>"
)
SHINGLE_SETS_SCHEMA = "doc_id long, size long, elements array<long>, parity array<long>"


def miss_probability(similarity: float, n_halves: int) -> float:
    """Return the false negative probability for two sets with the given Jaccard similarity.

    A pair is missed if fewer than two half keys match, because it then collides in no table.
    """
    p_match = similarity**MINHASHES_PER_HALF
    return (1 - p_match) ** n_halves + n_halves * p_match * (1 - p_match) ** (
        n_halves - 1
    )


def min_half_keys(similarity: float, max_miss: float) -> int:
    """Return the minimum number of half keys for a miss probability of at most ``max_miss`` at this similarity."""
    return next(
        n_halves
        for n_halves in count(2)
        if miss_probability(similarity, n_halves) <= max_miss
    )


@dataclass(frozen=True)
class MinHasher:
    """Converts batches of ``doc_id`` and ``text`` to signatures or full shingle sets. Shingles are 64-bit hashes."""

    shingle_words: int
    n_halves: int
    seed: int

    def signatures(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Compute MinHash signatures as rows of ``SIGNATURES_SCHEMA``.

        Identical sets have the same 128-bit ``set_hash``. An empty set has no half keys.
        """
        shingles, bounds = self._shingles(docs["text"])
        sizes = np.diff(bounds)
        half_keys = self._half_keys(shingles, bounds[:-1][sizes > 0])
        return pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "text_hash": docs["text_hash"],
                "n_shingles": sizes,
                "set_hash": [
                    xxhash.xxh3_128_digest(shingles[start:stop])
                    for start, stop in pairwise(bounds)
                ],
                "halves": arrays.to_lists(
                    half_keys.ravel().view(np.int64),
                    arrays.lengths_to_bounds((sizes > 0) * self.n_halves),
                ),
            }
        )

    def sets(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Compute rows of ``SHINGLE_SETS_SCHEMA`` for :class:`~careledger.llm.set_similarity.SetSimilarity`."""
        shingles, bounds = self._shingles(docs["text"])
        n_bits = 64 * PARITY_WORDS
        bit_indices = arrays.segment_ids(bounds) * n_bits + (shingles % n_bits).astype(
            np.int64
        )
        parity = np.packbits(
            np.bincount(bit_indices, minlength=len(docs) * n_bits) & 1
        ).view(np.int64)
        return pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "size": np.diff(bounds),
                "elements": arrays.to_lists(shingles.view(np.int64), bounds),
                "parity": arrays.to_lists(
                    parity, np.arange(len(docs) + 1) * PARITY_WORDS
                ),
            }
        )

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order, and the offsets that delimit the texts."""
        words = Words.of(pc.ascii_lower(texts))
        widths = np.minimum(words.counts, self.shingle_words)
        n_windows = np.where(widths > 0, words.counts - widths + 1, 0)
        starts = arrays.concat_ranges(words.bounds[:-1], n_windows)
        bounds = arrays.lengths_to_bounds(n_windows)
        shingles = arrays.splitmix64(
            window_hashes(words.hashes()[0], starts, np.repeat(widths, n_windows))
        )
        for start, stop in pairwise(bounds):
            shingles[start:stop].sort()
        is_first = arrays.is_run_start(shingles)
        is_first[bounds[:-1][n_windows > 0]] = True
        return shingles[is_first], arrays.lengths_to_bounds(is_first)[bounds]

    def _half_keys(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute one row of half keys per set, given the sets' start offsets. Each key is salted with its index."""
        shape = (self.n_halves, MINHASHES_PER_HALF, 2)
        permutations = (
            np.random.default_rng(self.seed).integers(0, 2**32, shape, dtype=np.uint32)
            | 1
        )
        values = shingles.astype(np.uint32)
        permuted = np.empty_like(values)
        keys = np.tile(
            arrays.splitmix64(np.arange(1, self.n_halves + 1, dtype=np.uint64)),
            (len(starts), 1),
        )
        for key_index, coefficients in enumerate(permutations):
            for multiplier, increment in coefficients:
                np.add(
                    np.multiply(values, multiplier, out=permuted),
                    increment,
                    out=permuted,
                )
                keys[:, key_index] = arrays.splitmix64(
                    keys[:, key_index] + np.minimum.reduceat(permuted, starts)
                )
        return keys
