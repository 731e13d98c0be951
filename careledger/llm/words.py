"""Whitespace tokenization of text batches, and Rabin-Karp rolling hashes over word windows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from careledger.llm.arrays import (
    lengths_to_bounds,
    from_binary,
    concat_ranges,
    to_binary,
)

# The base must be odd to be invertible modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


def locate_words(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a mask of word bytes and each word's start and stop offsets in concatenated UTF-8 texts."""
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, dtype=bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[bounds] = False
    return (
        in_word,
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words, so each distinct word is processed once per batch.

    The words of text ``i`` are ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace. Null text yields no words."""
        data, byte_bounds = from_binary(texts)
        in_word, starts, stops = locate_words(data, byte_bounds)
        encoded = to_binary(
            data[in_word], lengths_to_bounds(stops - starts)
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(starts, byte_bounds),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two independent 64-bit hashes for each word."""
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, self.vocabulary.to_pylist())), "<u8"
        )
        return digests[0::2][self.codes], digests[1::2][self.codes]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start position of every window of ``width`` words that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))


def window_hashes(
    values: np.ndarray, starts: np.ndarray, widths: int | np.ndarray
) -> np.ndarray:
    """Compute each window's polynomial hash modulo 2**64, in constant time per window regardless of width."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_BASE, len(values)), out=prefix_sums[1:])
    return (prefix_sums[starts + widths] - prefix_sums[starts]) * _powers(
        _INVERSE_BASE, len(values)
    )[starts]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))
