"""Hashed character n-gram features for a batch of texts.

Texts are NFC-normalised and lower-cased. Letters and combining marks form words, and every other character is a word
boundary. An n-gram never spans words, but may include the boundary at either end.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from careledger.llm import arrays

# Placeholder for any character used to obfuscate a letter.
WILDCARD = "*"
_MASK_CHARACTERS = "0123456789*@"

_BOUNDARY = ord(" ")
_CELLS_PER_STEP = 2**21
_MARK, _LETTER = 1, 2
# Odd hash multipliers that mix a code point across all 32 bits.
_ROLL = np.uint32(0x9E3779B1)
_FINISH = np.uint32(0x85EBCA6B)


@dataclass(frozen=True)
class Bags:
    """A CSR matrix with one row per text. Row ``i`` spans ``bounds[i]:bounds[i + 1]`` of ``columns`` and ``values``."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def count(
        cls, parts: Iterable[tuple[np.ndarray, np.ndarray]], n_texts: int, bits: int
    ) -> Bags:
        """Build a per-text count matrix from (column indices, offsets) pairs. Indices must be below ``2 ** bits``."""
        dtype = np.promote_types(np.min_scalar_type(n_texts << bits), np.uint32)
        keys = np.concatenate(
            [
                arrays.segment_ids(bounds, dtype) << bits | ids.astype(dtype)
                for ids, bounds in parts
            ]
        )
        keys.sort()
        starts = np.flatnonzero(arrays.is_run_start(keys))
        unique_keys = keys[starts]
        counts = np.diff(starts, append=len(keys)).astype(np.float32)
        bounds = np.searchsorted(
            unique_keys, np.arange(n_texts + 1, dtype=dtype) << bits
        )
        return cls((unique_keys & (2**bits - 1)).astype(np.int32), counts, bounds)

    @classmethod
    def stack(cls, parts: list[Bags]) -> Bags:
        """Stack matrices vertically."""
        lengths = np.concatenate([np.diff(part.bounds) for part in parts])
        columns = [part.columns for part in parts]
        values = [part.values for part in parts]
        return cls(
            np.concatenate(columns),
            np.concatenate(values),
            arrays.lengths_to_bounds(lengths),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def row(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the column indices and values of one row."""
        row_slice = slice(self.bounds[index], self.bounds[index + 1])
        return self.columns[row_slice], self.values[row_slice]

    def divided_by(self, divisors: np.ndarray) -> Bags:
        """Divide each row by the corresponding divisor."""
        entry_divisors = np.repeat(divisors.astype(np.float32), np.diff(self.bounds))
        return Bags(self.columns, self.values / entry_divisors, self.bounds)

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, one column at a time to limit memory use."""
        products = (column.take(self.columns) * self.values for column in matrix.T)
        return np.column_stack(
            [arrays.segment_sums(product, self.bounds) for product in products]
        )

    def summed(self, weights: np.ndarray, n_columns: int) -> np.ndarray:
        """Return the weighted sum of the rows."""
        total = np.zeros(n_columns)
        chunk_starts = np.searchsorted(
            self.bounds, np.arange(0, len(self.columns), _CELLS_PER_STEP)
        )
        for start, stop in pairwise([*chunk_starts, len(self)]):
            bounds = self.bounds[start : stop + 1]
            chunk = slice(bounds[0], bounds[-1])
            np.add.at(
                total,
                self.columns[chunk],
                np.repeat(weights[start:stop], np.diff(bounds)) * self.values[chunk],
            )
        return total

    def through(self, other: Bags) -> Bags:
        """Multiply by a matrix with few non-zero entries. Output rows may contain duplicate column indices."""
        lengths = np.diff(other.bounds)
        left_idx = np.flatnonzero((lengths > 0).take(self.columns))
        rows = self.columns[left_idx]
        right_idx = arrays.concat_ranges(other.bounds[rows], lengths[rows])
        values = (
            np.repeat(self.values[left_idx], lengths[rows]) * other.values[right_idx]
        )
        bounds = arrays.lengths_to_bounds(lengths[rows])[
            np.searchsorted(left_idx, self.bounds)
        ]
        return Bags(other.columns[right_idx], values, bounds)


@dataclass(frozen=True)
class CharacterBatch:
    """Concatenated code points of texts padded with word boundaries, plus a mask of the texts that contain a letter."""

    points: np.ndarray
    bounds: np.ndarray
    has_letter: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, masks: bool = False) -> CharacterBatch:
        """Normalise non-null texts. With ``masks``, digits, ``*`` and ``@`` become ``WILDCARD``, a word character."""
        decoded = (
            text.decode(errors="replace")
            for text in texts.cast(pa.large_binary()).to_pylist()
        )
        padded = [f" {unicodedata.normalize('NFC', text).lower()} " for text in decoded]
        points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        bounds = arrays.lengths_to_bounds([*map(len, padded)])
        categories = np.zeros(points.max(initial=0) + 1, np.uint8)
        categories[points] = True
        for point in np.flatnonzero(categories):
            categories[point] = {"L": _LETTER, "M": _MARK}.get(
                unicodedata.category(chr(point))[0], 0
            )
        char_map = np.where(
            categories, np.arange(len(categories), dtype=np.uint32), _BOUNDARY
        )
        char_map[
            [
                ord(char)
                for char in _MASK_CHARACTERS
                if masks and ord(char) < len(char_map)
            ]
        ] = ord(WILDCARD)
        return cls(
            char_map.take(points),
            bounds,
            np.maximum.reduceat(categories.take(points), bounds[:-1]) == _LETTER,
        )

    def texts(self) -> pa.Array:
        """Return the normalised texts."""
        decoded = self.points.tobytes().decode("utf-32-le")
        return pa.array(
            [decoded[start:stop] for start, stop in pairwise(self.bounds)], pa.string()
        )

    def grams(
        self, orders: range, bits: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each order, yield the hash bucket (below ``2 ** bits``) of every n-gram and the per-text offsets."""
        in_word = self.points != _BOUNDARY
        rolling_hash = self.points * _ROLL
        is_valid = in_word
        for order in range(1, orders.stop):
            if order > 1:
                rolling_hash = (rolling_hash[:-1] + self.points[order - 1 :]) * _ROLL
                is_valid = (
                    in_word[:-1] | in_word[1:]
                    if order == 2
                    else is_valid[:-1] & in_word[order - 2 : -1]
                )
            if order in orders:
                starts = np.flatnonzero(is_valid)
                hashes = rolling_hash.take(starts)
                yield (hashes ^ hashes >> 15) * _FINISH >> 32 - bits, np.searchsorted(
                    starts, self.bounds
                )
