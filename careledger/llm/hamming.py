"""Binary codes for vectors, and index components for Hamming radius search.

Codes are the sign bits of vectors after a rotation learned by iterative quantisation (Gong and Lazebnik, 2011). The
index uses multi-index hashing (Norouzi, Punjani and Fleet, 2012): a code is split into ``m`` substrings, each with its
own hash table. If two codes differ in at most ``m * s + a`` bits, then by the pigeonhole principle one of the first
``a + 1`` substrings differs in at most ``s``, or one of the others in fewer. Probing those buckets therefore produces
no false negatives.

Each table is partitioned into cells by the leading bits of its substring, and cells can be searched independently.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np

from careledger.llm import arrays

CODE_BITS = 256
CODE_BYTES = CODE_BITS // 8


@dataclass(frozen=True)
class Rotation:
    """A projection onto one axis per code bit. Preserves angles for inputs of at most ``CODE_BITS`` dimensions."""

    axes: np.ndarray

    @classmethod
    def learn(cls, sample: np.ndarray, seed: int, steps: int = 20) -> Rotation:
        """Fit by alternating between binarising the sample and finding the rotation with least quantisation error."""
        axes = _find_nearest_rotation(
            np.random.default_rng(seed).normal(size=(sample.shape[1], CODE_BITS))
        )
        for _ in range(steps):
            # Regularise towards the previous rotation to constrain directions that the sample does not span.
            axes = _find_nearest_rotation(
                sample.T @ np.sign(sample @ axes) + 1e-6 * axes
            )
        return cls(axes)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Encode vectors as packed binary codes, one row of bytes per vector."""
        return np.packbits(vectors @ self.axes > 0, axis=1)


def _find_nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt


def hamming_to_cosine(distances: np.ndarray) -> np.ndarray:
    """Estimate the cosine similarity of vectors from the Hamming distance between their codes."""
    return np.cos(np.linspace(0, np.pi, CODE_BITS + 1)).take(distances, mode="clip")


def cosine_to_radius(cosines: np.ndarray) -> np.ndarray:
    """Return radii covering all distances whose :func:`hamming_to_cosine` is at least each cosine, or -1 if none is."""
    radii = np.ceil(np.arccos(cosines.clip(-1, 1)) / np.pi * CODE_BITS).astype(np.int64)
    return np.where(cosines > 1, -1, radii)


@dataclass(frozen=True)
class SubstringTables:
    """A multi-index layout that splits codes into substrings of 8, 16 or 32 ``bits``, one per table."""

    bits: int

    def __post_init__(self) -> None:
        if self.bits not in (8, 16, 32):
            raise ValueError("a substring has 8, 16 or 32 bits")

    def __len__(self) -> int:
        return CODE_BITS // self.bits

    def substrings(self, codes: np.ndarray) -> np.ndarray:
        """Return each code's bucket key in every table."""
        return np.ascontiguousarray(codes).view(f"<u{self.bits // 8}")

    def prefixes(self, codes: np.ndarray, prefix_bits: np.ndarray | int) -> np.ndarray:
        """Return each code's cell prefix in every table."""
        return self.substrings(codes).astype(np.int64) >> self.bits - prefix_bits

    def flips(self, radii: np.ndarray) -> np.ndarray:
        """Return the maximum bit flips per table for each radius, or -1 where a table can be skipped."""
        return (radii[:, None] - np.arange(len(self))) // len(self)

    def cells_to_probe(
        self, codes: np.ndarray, radii: np.ndarray, prefix_bits: int
    ) -> tuple[np.ndarray, ...]:
        """Return the query index, table index and prefix of every cell that each query code must probe."""
        masks, n_masks = _masks_by_weight(prefix_bits)
        counts = n_masks[self.flips(radii).clip(-1, prefix_bits) + 1].ravel()
        query_idx, table_idx = np.divmod(
            arrays.segment_ids(arrays.lengths_to_bounds(counts)), len(self)
        )
        flip_masks = masks[arrays.concat_ranges(np.zeros_like(counts), counts)]
        return (
            query_idx,
            table_idx,
            self.prefixes(codes, prefix_bits)[query_idx, table_idx] ^ flip_masks,
        )


@cache
def _masks_by_weight(bits: int) -> tuple[np.ndarray, np.ndarray]:
    weights = np.bitwise_count(np.arange(2**bits))
    return np.argsort(weights, kind="stable"), arrays.lengths_to_bounds(
        np.bincount(weights)
    )


class Cell:
    """A partition of one table's buckets. The codes must be sorted by that table's substring."""

    def __init__(self, tables: SubstringTables, table: int, codes: np.ndarray) -> None:
        self._tables, self._table = tables, table
        self._substrings = tables.substrings(codes)
        self._words = np.ascontiguousarray(self._substrings.view(np.uint64).T)
        buckets = np.unique(
            self._substrings[:, table], return_index=True, return_counts=True
        )
        self._buckets, self._starts, self._sizes = buckets

    def probe(
        self, codes: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, candidate index and Hamming distance of every pair found in the probed buckets."""
        table = self._table
        queries = self._tables.substrings(codes)
        flips = self._tables.flips(radii).astype(np.int8)
        bit_diffs = np.bitwise_count(queries[:, table, None] ^ self._buckets).view(
            np.int8
        )
        query_idx, buckets = np.divmod(
            np.flatnonzero(bit_diffs <= flips[:, table, None]), len(self._buckets)
        )
        sizes = self._sizes.take(buckets)
        query_idx = np.repeat(query_idx, sizes)
        candidate_idx = arrays.concat_ranges(self._starts.take(buckets), sizes)
        distances = np.zeros(len(candidate_idx), np.int16)
        for query_words, stored_words in zip(queries.view(np.uint64).T, self._words):
            distances += np.bitwise_count(
                query_words.take(query_idx) ^ stored_words.take(candidate_idx)
            )
        return query_idx, candidate_idx, distances

    def is_first(
        self, codes: np.ndarray, radii: np.ndarray, candidate_idx: np.ndarray
    ) -> np.ndarray:
        """Return a deduplication mask selecting the pairs from :meth:`probe` that no earlier table finds."""
        earlier = slice(self._table)
        bit_diffs = np.bitwise_count(
            self._tables.substrings(codes)[:, earlier]
            ^ self._substrings[candidate_idx, earlier]
        )
        return (bit_diffs > self._tables.flips(radii)[:, earlier]).all(axis=1)
