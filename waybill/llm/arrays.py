"""Ragged NumPy arrays and helpers for vectorized processing of variable-length rows."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows stored contiguously: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, strings: pa.Array, dtype: type = np.uint8) -> "Ragged":
        """Build from an Arrow string or binary array, viewing its bytes as ``dtype``. Nulls become empty rows."""
        strings = pc.fill_null(strings.cast(pa.large_binary()), b"")
        _, byte_offsets, data = strings.buffers()
        byte_offsets = np.frombuffer(byte_offsets, np.int64)[
            strings.offset : strings.offset + len(strings) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[
            byte_offsets[0] : byte_offsets[-1]
        ].view(dtype)
        return cls(values, (byte_offsets - byte_offsets[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build from a numeric Arrow list column. Nulls become empty rows."""
        lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
        return cls(pc.list_flatten(lists).to_numpy(), lengths_to_offsets(lengths))

    @classmethod
    def of_spans(
        cls, values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> "Ragged":
        """Copy each span of ``values`` into its own row. Spans may overlap."""
        return cls(values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end]
            for start, end in zip(self.offsets[:-1], self.offsets[1:])
        )

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_numbers(self, dtype: type = np.int64) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self), dtype=dtype), self.lengths)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def take(self, row_indices: np.ndarray) -> "Ragged":
        return Ragged.of_spans(
            self.values, self.starts[row_indices], self.lengths[row_indices]
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find maximal runs of true ``mask`` values within rows; return their starts, lengths and row offsets."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[:-1] & mask[1:]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return starts, ends - starts, np.searchsorted(starts, self.offsets)

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.BinaryArray:
        byte_offsets = pa.array(
            self.offsets * self.values.itemsize, pa.int32()
        ).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, byte_offsets, pa.py_buffer(self.values)]
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and each value that differs from the previous one."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def find_segments(is_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the segments that begin where ``is_start`` is true."""
    starts = is_start.nonzero()[0]
    return starts, np.concatenate([starts[1:], [len(is_start)]]) - starts


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64(values: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset of ``values``, zero-padding past the end."""
    padded = np.concatenate([values.view(np.uint8), np.zeros(8, np.uint8)])
    return np.ndarray(values.nbytes, "<u8", padded, strides=(1,))


def hash_spans(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each span of ``values`` from its contents only. Spans must be non-empty."""
    byte_lengths = lengths * values.itemsize
    block_counts = (byte_lengths + 7) >> 3
    block_offsets = lengths_to_offsets(block_counts)
    block_indices = concat_ranges(0, block_counts)
    blocks = sliding_uint64(values)[
        np.repeat(starts * values.itemsize, block_counts) + 8 * block_indices
    ]
    blocks[block_offsets[1:] - 1] <<= (8 * (-byte_lengths & 7)).astype(np.uint64)
    blocks += block_indices.view(np.uint64) * GOLDEN_GAMMA
    return mix64(
        np.add.reduceat(mix64(blocks), block_offsets[:-1])
        + byte_lengths.astype(np.uint64)
    )
