"""Vectorized byte access and word tokenization for text columns."""

from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rateatlas.llm.arrays import (
    Ragged,
    bounded_slices,
    chain,
    mix64,
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
)

# Process this many bytes of text at a time, so that intermediate arrays stay in the CPU cache.
SLICE_BYTES = 2**17

# Word delimiters: the space and the control characters from tab to carriage return.
WHITESPACE = b" \t\n\x0b\x0c\r"
WHITESPACE_CLASS = r"\x20\x09-\x0D"
# A rough estimate, for sizing partitions.
BYTES_PER_WORD = 6


def byte_set(members: Iterable[int]) -> bytes:
    """Build a byte membership lookup table for ``is_in``."""
    members = set(members)
    return bytes(value in members for value in range(256))


NON_WHITESPACE = byte_set(set(range(256)) - set(WHITESPACE))


def is_in(data: np.ndarray, lookup_table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def to_ragged_bytes(texts: pa.Array) -> Ragged:
    """Convert string or binary values to a ragged byte array. Nulls become empty rows."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return Ragged(values, offsets - offsets[0])


def lower_ascii(texts: Ragged) -> Ragged:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    return Ragged(
        np.frombuffer(texts.values.tobytes().lower(), np.uint8), texts.offsets
    )


def _sizes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy() + 1


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices that each hold at most ``limit`` bytes, or a single oversized text."""
    return bounded_slices(_sizes(texts), limit)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying ``text_slices`` to ``column``."""
    return (
        batch[rows] for batch in batches for rows in text_slices(batch[column], limit)
    )


def group_batches_by_size(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Yield ``slice_batches`` output in groups of at most ``limit`` bytes, or one oversized text.

    A group can span batches and is read lazily, so its text is never all in memory at once.
    """
    group_id = group_size = 0

    def assign_group(batch: pa.RecordBatch) -> int:
        nonlocal group_id, group_size
        size = int(_sizes(batch["text"]).sum())
        group_id, group_size = (
            (group_id, group_size + size)
            if group_size + size <= limit
            else (group_id + 1, size)
        )
        return group_id

    slices = slice_batches(batches, limit=min(limit, SLICE_BYTES))
    return (group for _, group in groupby(slices, assign_group))


class Words(NamedTuple):
    """Words as byte ranges of ``data``. Text ``i`` has the words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Ragged, word_bytes: bytes = NON_WHITESPACE) -> "Words":
        """Tokenize each text into maximal runs of ``word_bytes``."""
        in_word = is_in(texts.values, word_bytes)
        is_continuation = np.zeros(len(in_word) + 1, bool)
        np.logical_and(in_word[1:], in_word[:-1], out=is_continuation[1:-1])
        is_continuation[texts.offsets] = False
        starts = np.flatnonzero(in_word > is_continuation[:-1])
        sizes = np.flatnonzero(in_word > is_continuation[1:]) + 1 - starts
        return cls(texts.values, starts, sizes, np.searchsorted(starts, texts.offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> Ragged:
        """Return a 64-bit hash of each word, computed over all its bytes in 8-byte chunks."""
        chunks = sliding_uint64(self.data)

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            excess_bits = (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
            return mix64(
                chain(chunks[starts] << excess_bits, remaining.view(np.uint64))
            )

        hashes = hash_chunks(self.starts, self.sizes)
        long_words = np.flatnonzero(self.sizes > 8)
        n_tail_chunks = (self.sizes[long_words] - 1) // 8
        indices = np.repeat(long_words, n_tail_chunks)
        offsets = 8 * concat_ranges(np.ones_like(n_tail_chunks), n_tail_chunks)
        tail_hashes = hash_chunks(
            self.starts[indices] + offsets, self.sizes[indices] - offsets
        )
        np.add.at(hashes, indices, tail_hashes)
        return Ragged(hashes, self.offsets)

    def spelled(self) -> pa.Array:
        """Return the bytes of each word as a binary array."""
        values = self.data[concat_ranges(self.starts, self.sizes)]
        return Ragged(values, lengths_to_offsets(self.sizes)).to_binary()

    def joined(self, indices: Ragged) -> pa.Array:
        """Join the words selected by each row of ``indices`` with single spaces, as bytes."""
        sizes = self.sizes[indices.values]
        needs_space = np.ones(len(sizes), bool)
        needs_space[indices.offsets[1:][indices.lengths > 0] - 1] = False
        byte_offsets = lengths_to_offsets(sizes + needs_space)
        values = self.data.take(
            concat_ranges(self.starts[indices.values], sizes + needs_space), mode="clip"
        )
        values[byte_offsets[1:][needs_space] - 1] = ord(" ")
        return Ragged(values, byte_offsets[indices.offsets]).to_binary()
