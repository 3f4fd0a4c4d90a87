"""A positional inverted index over a corpus, with phrase and proximity search.

The index is partitioned by document into segments of bounded size. Each segment has one row per
term with its posting list, and one row per document with its position range. This bounds the
posting list size even for the most frequent term, and building the index requires no shuffle.

Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
"""

from collections.abc import Iterator
from math import ceil
from string import ascii_lowercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    explode,
    lit,
    pmod,
    size,
    xxhash64,
)

from rateatlas.llm.arrays import (
    Ragged,
    bounded_slices,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
)
from rateatlas.llm.frames import (
    DOC_FIELD,
    arrow_schema,
    keyed,
    map_columns,
    materialize,
    to_batch,
)
from rateatlas.llm.texts import (
    Words,
    byte_set,
    to_ragged_bytes,
    group_batches_by_size,
    lower_ascii,
    text_slices,
)
from rateatlas.operators.skew import union_all

TERM_BYTES = byte_set([*(digits + ascii_lowercase).encode(), *range(0x80, 0x100)])
SEGMENT_BYTES = 2**24
# Approximate number of phrases per broadcast block.
PHRASES_PER_BLOCK = 200_000
# Approximate number of candidates (occurrences of rare terms) that a task verifies at a time.
CANDIDATE_BATCH_SIZE = 2**19

INDEX_SCHEMA = f"""segment long, term binary, gaps binary,
    doc_id long, {DOC_FIELD}, first_position long, n_words long"""
MATCHES_SCHEMA = "segment long, first_position long, label string, start long, end long, exact boolean"


def _tokenize(texts: pa.Array) -> pa.ListArray:
    lowercased = (
        lower_ascii(to_ragged_bytes(texts[part])) for part in text_slices(texts)
    )
    words = [Words.of(part, TERM_BYTES) for part in lowercased]
    offsets = lengths_to_offsets(np.concatenate([part.counts for part in words]))
    return pa.ListArray.from_arrays(
        offsets, pa.concat_arrays([part.spelled() for part in words])
    )


def extract_terms(text: Column | str) -> Column:
    """Split text into terms with the index's tokenizer. Null text yields no terms."""

    @arrow_udf("array<binary>")
    def split_terms(texts: pa.Array) -> pa.Array:
        return _tokenize(texts)

    return split_terms(text)


def _read_segment(
    batches: Iterator[pa.RecordBatch],
) -> tuple[pa.Table, pa.ChunkedArray]:
    """Return a segment's documents with ``n_words``, and their dictionary-encoded terms."""
    docs, term_chunks = [], []
    for batch in batches:
        terms = _tokenize(batch["text"])
        # Copy the ids, since a view would keep the batch's texts in memory.
        ids = batch.select(["doc_id", "doc"]).take(np.arange(len(batch)))
        docs.append(pa.table(ids).append_column("n_words", terms.value_lengths()))
        term_chunks.append(terms.values)
    return pa.concat_tables(docs), pa.chunked_array(term_chunks).dictionary_encode()


def _delta_encode_positions(terms: pa.ChunkedArray, offsets: np.ndarray) -> Ragged:
    """Encode each term's posting list as its first position followed by the gaps."""
    postings = np.empty(len(terms), np.int64)
    start = 0
    for chunk in terms.chunks:
        word_indices = np.arange(start, start + len(chunk))
        first, end = offsets.searchsorted([start, start + len(chunk)], "right")
        positions = (
            word_indices
            + (first - 1)
            + offsets[first:end].searchsorted(word_indices, "right")
        )
        postings[word_indices] = (
            chunk.indices.to_numpy().astype(np.int64) << 32 | positions
        )
        start += len(chunk)
    postings.sort()
    term_offsets = postings.searchsorted(np.arange((postings[-1] >> 32) + 2) << 32)
    gaps = np.empty(len(postings), np.uint32)
    np.subtract(postings[1:], postings[:-1], out=gaps[1:], casting="unsafe")
    gaps[term_offsets[:-1]] = postings[term_offsets[:-1]].astype(np.uint32)
    return Ragged(gaps, term_offsets)


def _invert_segment(
    segment_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Yield the index rows of one segment: term rows first, then document rows."""
    docs, terms = _read_segment(batches)
    # Arrow's pool would otherwise retain the memory of the raw terms, which NumPy cannot reuse.
    pa.default_memory_pool().release_unused()
    *ids, n_words = (column.combine_chunks() for column in docs.columns)
    offsets = lengths_to_offsets(n_words.to_numpy())
    if len(terms):
        vocabulary = terms.chunks[-1].dictionary
        gaps = _delta_encode_positions(terms, offsets).to_binary()
        nulls = pa.nulls(len(vocabulary))
        yield [np.full(len(nulls), segment_id), vocabulary, gaps, *[nulls] * 4]
    # Skip one position after each document so matches in different documents are never adjacent.
    nulls = pa.nulls(len(docs))
    first_positions = offsets[:-1] + np.arange(len(docs))
    yield [
        np.full(len(nulls), segment_id),
        nulls,
        nulls,
        *ids,
        first_positions,
        n_words,
    ]


def index_rows(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Build the inverted index of ``docs``. Write it once and search the stored copy.

    Each row of ``docs`` is indexed as a separate document. Null text has no terms.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        first_segment_id = TaskContext.get().partitionId() << 32
        for segment_id, slices in enumerate(
            group_batches_by_size(batches, segment_bytes), first_segment_id
        ):
            yield from _invert_segment(segment_id, slices)

    return map_columns(keyed(docs), index_partition, INDEX_SCHEMA)


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``doc`` and ``n_words``, keyed by ``segment`` and ``first_position``."""
    return index.where(col("n_words").isNotNull()).drop("term", "gaps")


class _Postings(NamedTuple):
    """Posting lists as sorted, packed (term id, position) keys with a sentinel at each end."""

    keys: np.ndarray
    lists: np.ndarray

    @classmethod
    def decode(cls, rows: pa.Table, vocabulary: pa.Array) -> "_Postings":
        row_indices = pc.index_in(vocabulary, rows["term"].combine_chunks())
        packed = to_ragged_bytes(rows["gaps"].combine_chunks().take(row_indices))
        gaps = Ragged(packed.values.view(np.uint32), packed.offsets // 4)
        prefix_sums = lengths_to_offsets(gaps.values)
        bases = (np.arange(len(vocabulary)) << 32) - prefix_sums[gaps.offsets[:-1]]
        keys = prefix_sums[1:] + np.repeat(bases, gaps.lengths)
        return cls(np.concatenate(([-(2**62)], keys, [2**62])), gaps.offsets + 1)

    def nearest(
        self, term_ids: np.ndarray, positions: np.ndarray, step: int
    ) -> np.ndarray:
        """Return each term's next (1) or previous (-1) position, or an out-of-range sentinel."""
        bases = term_ids.astype(np.int64) << 32
        indices = np.searchsorted(self.keys, bases + positions + (step > 0)) - (
            step < 0
        )
        return np.clip(self.keys[indices] - bases, -(2**31), 2**31)


def _find_phrase_matches(
    postings: _Postings, phrases: np.ndarray, slop: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the phrase index, first and last position of matches. Phrases are rows of term ids."""
    frequencies = np.diff(postings.lists)[phrases]
    eligible = np.flatnonzero(frequencies.all(axis=1))
    by_frequency = np.argsort(frequencies[eligible], axis=1, kind="stable")
    width = phrases.shape[1]
    rarest = phrases[eligible, by_frequency[:, 0]]
    occurrences = np.diff(postings.lists)[rarest]

    for part in bounded_slices(occurrences, CANDIDATE_BATCH_SIZE):
        candidates = np.repeat(np.arange(part.start, part.stop), occurrences[part])
        anchors = (
            postings.keys[
                concat_ranges(postings.lists[rarest[part]], occurrences[part])
            ]
            % 2**32
        )
        for rank in range(1, width):
            term_index = by_frequency[candidates, rank]
            expected = anchors + term_index - by_frequency[candidates, 0]
            actual = postings.nearest(
                phrases[eligible[candidates], term_index], expected - slop - 1, 1
            )
            candidates = candidates[actual <= expected + slop]
            anchors = anchors[actual <= expected + slop]

        # Every term is within slop of its expected position. Scan outwards to check term order.
        bounds = {-1: anchors.copy(), 1: anchors.copy()}
        for step, positions in bounds.items():
            for term_index in range(width)[::step]:
                past_anchor = (term_index - by_frequency[candidates, 0]) * step > 0
                term_ids = phrases[eligible[candidates[past_anchor]], term_index]
                positions[past_anchor] = postings.nearest(
                    term_ids, positions[past_anchor], step
                )
        within_slop = bounds[1] - bounds[-1] < width + slop
        yield eligible[candidates[within_slop]], bounds[-1][within_slop], bounds[1][
            within_slop
        ]


def _encode_phrases(
    block: pa.Table,
) -> tuple[pa.Array, pa.Array, list[tuple[np.ndarray, np.ndarray]]]:
    """Return a block's term and label dictionaries, and their ids grouped by phrase length."""
    term_lists = block["terms"].combine_chunks()
    terms = term_lists.flatten().dictionary_encode()
    labels = block["label"].combine_chunks().dictionary_encode("encode")
    phrases = Ragged(
        terms.indices.to_numpy(),
        lengths_to_offsets(term_lists.value_lengths().to_numpy()),
    )
    by_length = []
    for length in np.unique(phrases.lengths):
        rows = np.flatnonzero(phrases.lengths == length)
        term_ids = phrases.values[phrases.offsets[rows, None] + np.arange(length)]
        by_length.append((term_ids, labels.indices.to_numpy()[rows]))
    return terms.dictionary, labels.dictionary, by_length


def _search_block(index: DataFrame, block: DataFrame, slop: int) -> DataFrame:
    broadcast_phrases = index.sparkSession.sparkContext.broadcast(
        _encode_phrases(block.toArrow())
    )
    schema = arrow_schema(MATCHES_SCHEMA)

    def search_segment(rows: pa.Table) -> pa.Table:
        vocabulary, labels, by_length = broadcast_phrases.value
        postings = _Postings.decode(rows, vocabulary)
        doc_starts = np.sort(rows["first_position"].drop_null().to_numpy())
        spans = (np.empty(0, np.int64),) * 3
        for phrases, label_ids in by_length:
            for phrase_indices, first, last in _find_phrase_matches(
                postings, phrases, slop
            ):
                same_doc = doc_starts.searchsorted(
                    first, "right"
                ) == doc_starts.searchsorted(last, "right")
                group_keys = 2 * label_ids[phrase_indices] + (
                    last - first < phrases.shape[1]
                )
                new_spans = group_keys[same_doc], first[same_doc], last[same_doc] + 1
                spans = merge_spans(*map(np.append, spans, new_spans))
        group_keys, first, end = spans
        doc_offset = doc_starts[doc_starts.searchsorted(first, "right") - 1]
        segment = pa.repeat(rows["segment"][0], len(group_keys))
        label = labels.take(group_keys // 2)
        columns = (
            segment,
            doc_offset,
            label,
            first - doc_offset,
            end - doc_offset,
            group_keys % 2 == 1,
        )
        return pa.Table.from_batches([to_batch(columns, schema)])

    query_terms = block.select(explode("terms").alias("term")).distinct()
    posting_lists = index.select("segment", "term", "gaps").join(
        broadcast(query_terms), "term", "left_semi"
    )
    rows = union_all(
        [posting_lists, indexed_documents(index).select("segment", "first_position")]
    )
    matches = materialize(
        rows.groupBy("segment").applyInArrow(search_segment, MATCHES_SCHEMA)
    )
    broadcast_phrases.unpersist()
    return matches


def search_phrases(
    index: DataFrame,
    phrases: DataFrame,
    slop: int = 0,
    phrases_per_block: int = PHRASES_PER_BLOCK,
) -> DataFrame:
    """Search a stored index for ``phrases``, given as rows of a string ``label`` and ``terms``.

    An ``exact`` match has consecutive terms. A proximity match has the terms in order with up to
    ``slop`` intervening words in total; it is the shortest such span around an occurrence of the
    phrase's rarest term. Overlapping or adjacent matches with the same label and match type are
    merged within a block of phrases. Each match has the ``indexed_documents`` key, its ``label``,
    and ``start`` and exclusive ``end`` word offsets in the document. Empty phrases match nothing.
    """
    unique_phrases = materialize(
        phrases.select("label", "terms").where(size("terms") > 0).distinct()
    )
    n_blocks = max(1, ceil(unique_phrases.count() / phrases_per_block))
    block_id = pmod(xxhash64("label", "terms"), lit(n_blocks))
    return union_all(
        [
            _search_block(index, unique_phrases.where(block_id == i), slop)
            for i in range(n_blocks)
        ]
    )
