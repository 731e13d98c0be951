"""A file format for token ids that supports random access without decoding neighbouring tokens.

It uses directly addressable codes (Brisaboa, Ladra and Navarro, 2013). Ids are replaced by their frequency rank within
the file, and ranks are split into bytes. Level 0 stores every token's lowest byte, level 1 the next byte of the tokens
that need one, and so on. A continuation bitmap marks the tokens that extend into the next level, and a rank directory
stores its cumulative popcounts, which give a token's offset in that level.

All numbers are little-endian. File layout, in order:

    magic               8 bytes
    counts              uint64: documents, distinct ids, and the tokens in each of 4 levels
    doc_id              int64 per document
    doc_id null mask    uint8 per document
    document offsets    int64 per document, plus the end offset
    ids by frequency    uint32 each
    per level in use:
        chunks          uint8 per token
        bitmap          one bit per token, LSB first; omitted in the last level
        rank directory  uint64 per 512 tokens, the count of preceding set bits; omitted in the last level
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from careledger.llm.arrays import lengths_to_bounds

MAGIC = b"TOKDAC01"
MAX_LEVELS = 4
RANK_STEP = 512


def encode_file(doc_ids: pa.Array, token_ids: np.ndarray, bounds: np.ndarray) -> bytes:
    """Encode documents as a token file. Document ``i`` consists of ``token_ids[bounds[i]:bounds[i + 1]]``."""
    frequency = np.zeros(int(token_ids.max(initial=0)) + 1, np.int64)
    np.add.at(frequency, token_ids, 1)
    symbols = np.argsort(-frequency, kind="stable")[: np.count_nonzero(frequency)]
    rank_by_id = np.zeros(len(frequency), token_ids.dtype)
    rank_by_id[symbols] = np.arange(len(symbols))

    sizes, levels, remaining = [], [], rank_by_id[token_ids]
    for _ in range(MAX_LEVELS):
        sizes.append(len(remaining))
        levels.append(remaining.astype(np.uint8))
        has_next_byte = remaining > 0xFF
        remaining = remaining.compress(has_next_byte) >> 8
        if len(remaining):
            bitmap = np.packbits(has_next_byte, bitorder="little")
            levels += [
                bitmap,
                lengths_to_bounds(np.bitwise_count(bitmap))[
                    : -1 : RANK_STEP // 8
                ].astype("<u8"),
            ]

    header = [
        np.array([len(doc_ids), len(symbols), *sizes], "<u8"),
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        doc_ids.is_null().to_numpy(zero_copy_only=False),
        bounds.astype("<i8"),
        symbols.astype("<u4"),
    ]
    return b"".join([MAGIC, *(section.tobytes() for section in header + levels)])


@dataclass(frozen=True)
class _LazyFileArray:
    """A file-backed array that reads only the requested slice."""

    file: pa.NativeFile
    offset: int
    dtype: np.dtype
    length: int

    def read(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        count = (self.length if stop is None else stop) - start
        itemsize = self.dtype.itemsize
        return np.frombuffer(
            self.file.read_at(count * itemsize, self.offset + start * itemsize),
            self.dtype,
        )


class TokenFile:
    """Random-access token file reader. A read fetches the requested tokens plus at most 72 extra bytes per level."""

    def __init__(self, file: pa.NativeFile) -> None:
        if file.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError("this is not a token file")
        self._file, self._end = file, len(MAGIC)
        n_docs, n_symbols, *sizes = self._next("<u8", 2 + MAX_LEVELS).read().tolist()
        self.n_tokens = sizes[0]
        self._doc_ids, self._unnamed = self._next("<i8", n_docs), self._next(
            "?", n_docs
        )
        self._bounds, self._symbols = self._next("<i8", n_docs + 1), self._next(
            "<u4", n_symbols
        )
        self._levels = []
        for size, next_size in pairwise([*sizes, 0]):
            n_bits = size if next_size else 0
            chunks = self._next("u1", size)
            bitmap = self._next("u1", -(-n_bits // 8))
            self._levels.append(
                (chunks, bitmap, self._next("<u8", -(-n_bits // RANK_STEP)))
            )
        if self._end != file.size():
            raise ValueError(
                f"the token file has {file.size()} bytes instead of {self._end}"
            )

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return each document's ``doc_id`` and the token offsets that delimit the documents."""
        return (
            pa.array(self._doc_ids.read(), mask=self._unnamed.read()),
            self._bounds.read(),
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``."""
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(f"tokens {start} to {stop} of {self.n_tokens}")
        return self._ids_by_rank.take(self._ranks(0, int(start), int(stop)))

    @cached_property
    def _ids_by_rank(self) -> np.ndarray:
        return self._symbols.read()

    def _ranks(self, level: int, start: int, stop: int) -> np.ndarray:
        chunks, bitmap, directory = self._levels[level]
        ranks = chunks.read(start, stop).astype(np.uint32)
        if bitmap.length and start < stop:
            block, bit_offset = divmod(start, RANK_STEP)
            bits = np.unpackbits(
                bitmap.read(block * RANK_STEP // 8, -(-stop // 8)), bitorder="little"
            ).view(bool)
            next_start = int(directory.read(block, block + 1)[0]) + int(
                np.count_nonzero(bits[:bit_offset])
            )
            continued_idx = np.flatnonzero(bits[bit_offset : bit_offset + len(ranks)])
            ranks[continued_idx] |= (
                self._ranks(level + 1, next_start, next_start + len(continued_idx)) << 8
            )
        return ranks

    def _next(self, dtype: str, length: int) -> _LazyFileArray:
        section = _LazyFileArray(self._file, self._end, np.dtype(dtype), length)
        self._end += length * section.dtype.itemsize
        return section
