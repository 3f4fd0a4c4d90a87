"""Deduplicate long byte strings with a blockwise suffix array, keeping the first occurrence.

Only suffixes that can share a long prefix need to be sorted relative to each other. They are keyed
by the anchor of that prefix, and consecutive suffixes with the same anchor are shuffled as one text
segment. Spark range-partitions and sorts the segments, which splits even the most frequent anchor
evenly, and a suffix array is built for each sorted block. Suffixes with equal prefixes are then
adjacent unless their anchor crosses a block boundary; one more shuffle compares the few per-block
first occurrences of those anchors.

Two kinds of suffix need no sorting: those whose anchor occurs once, and those of an exact
duplicate of an earlier document.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rateatlas.llm.arrays import (
    Ragged,
    change_mask,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from rateatlas.llm.frames import (
    DOC_FIELD,
    find_exact_duplicates,
    keyed,
    map_columns,
    rank_documents,
    materialize,
    stored_for_now,
)
from rateatlas.llm.repeats import (
    Anchors,
    remove_spans,
    find_shared_keys,
    full_text_spans,
    with_spans,
)
from rateatlas.llm.suffix_array import suffix_array
from rateatlas.llm.texts import to_ragged_bytes, slice_batches

MIN_BYTES = 100
BLOCK_BYTES = 2**20


def _extract_candidate_segments(
    texts: DataFrame, duplicates: DataFrame, width: int
) -> DataFrame:
    """Return the text segment (``piece``) for each run of prefixes with a repeated ``anchor``."""
    seed_length = max(1, min(32, width // 3))

    def compute_anchor_keys(data: Ragged) -> Ragged:
        return Anchors.of(data, width, seed_length).keys()

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches(batches):
            data = to_ragged_bytes(batch["text"])
            anchors = Anchors.of(data, width, seed_length)
            run_starts, run_lengths = anchors.runs_of(batch["keys"])
            # Periodic text produces one unbounded run, so split runs to keep segments short.
            n_segments = -(-run_lengths // width)
            starts = np.repeat(run_starts, n_segments) + width * concat_ranges(
                np.zeros_like(n_segments), n_segments
            )
            sizes = (
                np.minimum(
                    np.repeat(run_starts + run_lengths, n_segments) - starts, width
                )
                + width
                - 1
            )
            rows, positions = anchors.of_windows.locate(starts)
            segment_bytes = data.values[
                concat_ranges(data.offsets[rows] + positions, sizes)
            ]
            segments = Ragged(segment_bytes, lengths_to_offsets(sizes)).to_binary()
            anchor = anchors.of_windows.values[starts].view(np.int64)
            yield anchor, segments, batch["doc"].take(rows), positions

    shared_keys = find_shared_keys(
        texts,
        duplicates,
        compute_anchor_keys,
        bytes_per_key=(width - seed_length + 2) / 2,
    )
    candidates = texts.join(shared_keys, "doc").select("doc", "text", "keys")
    return map_columns(
        candidates,
        extract_segments,
        f"anchor long, piece binary, {DOC_FIELD}, start int",
    )


def _compare_block(block: pa.RecordBatch, width: int) -> Iterator[tuple]:
    """Yield a block's repeated spans, then the first occurrences that need a cross-block check."""
    ranks, docs = rank_documents(block["doc"])
    positions = ranks << 32 | block["start"].to_numpy()
    segments = block["piece"]
    anchors = block["anchor"].to_numpy()

    # Equal segments are adjacent with the earliest first, and only its suffixes are sorted.
    is_new = np.append(
        True, pc.not_equal(segments[1:], segments[:-1]).to_numpy(zero_copy_only=False)
    )
    distinct, counts = find_runs(is_new)
    is_duplicate = positions > np.repeat(positions[distinct], counts)
    text = to_ragged_bytes(segments.take(distinct))

    suffixes = suffix_array(text.values.astype(np.int64) + 1)
    segment_ids = text.rows()[suffixes]
    has_full_window = suffixes + width <= text.offsets[segment_ids + 1]
    suffixes = suffixes[has_full_window]
    segment_ids = segment_ids[has_full_window]
    windows = np.ndarray(
        len(text.values) - width + 1, f"S{width}", text.values, strides=(1,)
    )
    prefixes = windows[suffixes]
    groups, sizes = find_runs(change_mask(prefixes))
    suffix_positions = (
        positions[distinct][segment_ids] + suffixes - text.offsets[segment_ids]
    )
    is_repeat = suffix_positions > np.repeat(
        np.minimum.reduceat(suffix_positions, groups), sizes
    )

    doc_indices, starts = np.divmod(
        np.append(suffix_positions[is_repeat], positions[is_duplicate]), 2**32
    )
    segment_sizes = pc.binary_length(segments).to_numpy()
    lengths = np.append(np.full(is_repeat.sum(), width), segment_sizes[is_duplicate])
    doc_indices, starts, ends = merge_spans(doc_indices, starts, starts + lengths)
    yield docs.take(doc_indices), starts, ends, pa.nulls(len(doc_indices))

    is_unresolved = (
        np.isin(anchors[distinct], anchors[[0, -1]])[segment_ids] > is_repeat
    )
    doc_indices, starts = np.divmod(suffix_positions[is_unresolved], 2**32)
    prefix_bytes = Ragged(
        prefixes[is_unresolved], np.arange(len(doc_indices) + 1)
    ).to_binary()
    yield docs.take(doc_indices), starts, starts + width, prefix_bytes


def _find_repeated_spans(
    segments: DataFrame, width: int, block_bytes: int
) -> DataFrame:
    def compare_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for block in slice_batches(batches, "piece", block_bytes):
            yield from _compare_block(block, width)

    ordered = segments.repartitionByRange(*segments.columns).sortWithinPartitions(
        *segments.columns
    )
    schema = f"{DOC_FIELD}, start int, end int, prefix binary"
    with stored_for_now(map_columns(ordered, compare_suffixes, schema)) as block_spans:
        # A prefix has at most one row from each block.
        rank = F.rank().over(Window.partitionBy("prefix").orderBy("doc", "start"))
        cross_block_repeats = (
            block_spans.where("prefix is not null")
            .withColumn("turn", rank)
            .where("turn > 1")
        )
        spans = block_spans.where("prefix is null").union(
            cross_block_repeats.drop("turn")
        )
        return materialize(spans.drop("prefix"))


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = MIN_BYTES, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs earlier.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document.
    Substrings are matched on the original input, may overlap, and never cross documents.

    Returns one row per row of ``docs``: ``doc_id``, ``n_bytes``, the maximal removed ``spans``
    with ``start`` and exclusive ``end``, and the ``kept`` bytes. These are binary, since a span
    may begin or end inside a UTF-8 character.

    Null text is treated as empty, and null ids sort last. Different texts with the same id are
    ordered by hash. Rows with the same id and text count as one document and get the same result.
    """
    texts = keyed(docs)
    duplicates = find_exact_duplicates(texts)
    with stored_for_now(
        _extract_candidate_segments(texts, duplicates, min_bytes)
    ) as segments:
        spans = _find_repeated_spans(segments, min_bytes, block_bytes)

    def remove_byte_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches(batches, limit=BLOCK_BYTES):
            data = to_ragged_bytes(batch["text"])
            removed_spans, retained_bytes = remove_spans(
                data, batch["spans"], min_bytes
            )
            yield batch[
                "doc_id"
            ], data.lengths, removed_spans, retained_bytes.to_binary()

    annotated = with_spans(
        texts, spans.union(full_text_spans(duplicates.where("doc != first")))
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return map_columns(annotated, remove_byte_spans, schema)
