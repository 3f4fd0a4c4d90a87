"""Vectorized NumPy helpers for processing batches of texts within a task."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values, using the SplitMix64 constants."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    return mixed


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    return mix64(first) + second


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding at the end."""
    padded = np.append(data, np.zeros(8, np.uint8))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_runs(start_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the runs that begin where ``start_mask`` is true."""
    starts = np.flatnonzero(start_mask)
    return starts, np.diff(starts, append=len(start_mask))


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    starts, counts = find_runs(change_mask(sorted_values))
    return sorted_values[starts], counts


def merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping spans per group. The result is sorted by group and start."""
    base = group_ids.astype(np.int64) << 32
    starts = np.sort(base + starts)
    ends = np.sort(base + ends)
    first, lengths = find_runs(starts > np.append(-1, ends)[:-1])
    return (
        starts[first] >> 32,
        starts[first] & 0xFFFFFFFF,
        ends[first + lengths - 1] & 0xFFFFFFFF,
    )


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``. A larger item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


class Ragged(NamedTuple):
    """A ragged array of variable-length rows, such as the bytes or word hashes of several texts."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_rows(
        cls, values: np.ndarray, row_indices: np.ndarray, n_rows: int
    ) -> "Ragged":
        """Group values by ``row_indices``, which must be in ascending order."""
        return cls(values, np.searchsorted(row_indices, np.arange(n_rows + 1)))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def rows(self) -> np.ndarray:
        """Return the row index of every value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def locate(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert flat value indices to row indices and offsets within those rows."""
        row_indices = np.searchsorted(self.offsets, indices, "right") - 1
        return row_indices, indices - self.offsets[row_indices]

    def sums(self, weights: np.ndarray, dtype: type = np.int64) -> np.ndarray:
        """Return the per-row sums of ``weights``, which has one entry per value."""
        totals = np.zeros(len(self.offsets) - 1, dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            weights, self.offsets[:-1][non_empty], dtype=dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> "Ragged":
        return Ragged(self.values[mask], lengths_to_offsets(self.sums(mask)))

    def window_starts(self, width: int) -> "Ragged":
        """Keep the values that start a full window of ``width`` within their row."""
        counts = np.maximum(self.lengths - width + 1, 0)
        run_lengths = np.column_stack((counts, self.lengths - counts)).ravel()
        mask = np.repeat(np.tile([True, False], len(counts)), run_lengths)
        return Ragged(self.values[mask[: len(self.values)]], lengths_to_offsets(counts))

    def slide(
        self, width: int, combine: Callable[..., np.ndarray], current_width: int = 1
    ) -> "Ragged":
        """Reduce each row's sliding windows of ``width`` values by repeated doubling.

        The two halves passed to ``combine`` may overlap. Each input value may already aggregate
        the ``current_width`` values starting at its position.
        """
        reduced = self.values
        while current_width < width:
            step = min(current_width, width - current_width)
            reduced = combine(reduced[:-step], reduced[step:])
            current_width = current_width + step
        return Ragged(reduced, self.offsets).window_starts(width)

    def window_hashes(self, width: int) -> "Ragged":
        """Compute a 64-bit hash of every sliding window of ``width`` values."""
        pack_bytes = self.values.dtype == np.uint8 and width >= 8
        values_u64 = (
            sliding_uint64(self.values).copy()
            if pack_bytes
            else self.values.astype(np.uint64, copy=False)
        )
        hashes, offsets = Ragged(values_u64, self.offsets).slide(
            width, chain, 8 if pack_bytes else 1
        )
        return Ragged(mix64(hashes), offsets)

    def sort_rows(self) -> None:
        for start, end in pairwise(self.offsets.tolist()):
            self.values[start:end].sort()

    def row_changes(self) -> np.ndarray:
        """Return a mask marking values that start a row or differ from the previous value."""
        changed = change_mask(self.values)
        changed[self.offsets[:-1][self.lengths > 0]] = True
        return changed

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array of each row's raw bytes."""
        offsets = pa.array(self.offsets * self.values.itemsize).cast(pa.int32())
        buffers = [
            None,
            offsets.buffers()[1],
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets).cast(pa.int32()), self.values
        )
