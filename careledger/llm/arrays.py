"""NumPy helpers for ragged arrays: many short sequences stored as flat values plus offsets (``bounds``).

Sequence ``i`` is ``values[bounds[i]:bounds[i + 1]]``, as in an Arrow list or binary column.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike, DTypeLike


def lengths_to_bounds(lengths: ArrayLike) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(bounds: np.ndarray, dtype: DTypeLike = np.int64) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(bounds) - 1, dtype=dtype), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each sequence along the first axis in double precision. Empty sequences sum to 0."""
    non_empty = np.diff(bounds) > 0
    totals = np.zeros((len(non_empty), *values.shape[1:]))
    totals[non_empty] = np.add.reduceat(
        values, bounds[:-1][non_empty], dtype=np.float64
    )
    return totals


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def run_starts(column: pa.Array) -> np.ndarray:
    """Return the start index of each run of equal values. The column must be non-empty and have no nulls."""
    return np.append(
        0,
        pc.indices_nonzero(pc.not_equal(column[1:], column[:-1]))
        .to_numpy()
        .astype(np.int64)
        + 1,
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary column holding the bytes of one sequence per row."""
    offsets = pa.array(np.asarray(bounds) * values.itemsize).cast(pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def from_binary(
    column: pa.Array, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary or string column. Null rows are treated as empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def to_lists(values: np.ndarray | pa.Array, bounds: ArrayLike) -> pa.Array:
    """Build a list column with one sequence per row."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_lists(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the values and offsets of a list column. Null rows are treated as empty."""
    return column.flatten(), lengths_to_bounds(
        column.value_lengths().fill_null(0).to_numpy()
    )


def pack_ascending(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Delta-encode ascending sequences of integers below 2**35 into a binary column of varints (7 bits per byte)."""
    deltas = np.diff(values, prepend=0)
    starts = bounds[:-1][np.diff(bounds) > 0]
    deltas[starts] = values[starts]
    byte_offsets = lengths_to_bounds(
        1 + sum((deltas >= 1 << bits).view(np.uint8) for bits in (7, 14, 21, 28))
    )
    packed = np.empty(byte_offsets[-1], np.uint8)
    write_pos = byte_offsets[:-1]
    while len(write_pos):
        has_next_byte = deltas > 127
        packed[write_pos] = (
            deltas.astype(np.uint8) & 127 | has_next_byte.view(np.uint8) << 7
        )
        write_pos, deltas = write_pos[has_next_byte] + 1, deltas[has_next_byte] >> 7
    return to_binary(packed, byte_offsets[bounds])


def unpack_ascending(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`pack_ascending` back into values and offsets."""
    packed, byte_bounds = from_binary(column)
    byte_offsets = np.concatenate([[0], np.flatnonzero(packed < 128) + 1])
    deltas = (packed[byte_offsets[:-1]] & 127).astype(np.int64)
    pending_idx = np.flatnonzero(np.diff(byte_offsets) > 1)
    bytes_read = 1
    while len(pending_idx):
        next_bytes = packed[byte_offsets[pending_idx] + bytes_read]
        deltas[pending_idx] |= (next_bytes & 127).astype(np.int64) << 7 * bytes_read
        pending_idx = pending_idx[next_bytes > 127]
        bytes_read = bytes_read + 1
    bounds = np.searchsorted(byte_offsets, byte_bounds)
    prefix_sums = lengths_to_bounds(deltas)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], np.diff(bounds)),
        bounds,
    )
