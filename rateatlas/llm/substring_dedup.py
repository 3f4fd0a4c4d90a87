"""Remove all occurrences of long repeated word sequences using a compacted de Bruijn graph.

Every window of k words is an edge from its first k - 1 words to its last k - 1, identified by a
hash. Repeated edges form a path as long as no text enters or leaves between them, and a self-join
of the edges reduces each path to its two endpoints. A text that contains one edge of a path
contains the whole path, so the endpoints locate it in every source text. The words at those
positions are then compared to rule out edge hash collisions, once per path occurrence instead of
once per window.

Edges whose anchor occurs once cannot be repeated and are excluded from the graph. Among exact
duplicate texts, only the first is included.
"""

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    get,
    isnull,
    posexplode,
    sort_array,
    when,
)

from rateatlas.llm.arrays import Ragged, merge_spans, lengths_to_offsets, concat_ranges
from rateatlas.llm.frames import (
    DOC_FIELD,
    find_exact_duplicates,
    keyed,
    map_columns,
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
from rateatlas.llm.texts import BYTES_PER_WORD, Words, to_ragged_bytes, slice_batches
from rateatlas.operators.skew import join_skewed

MIN_WORDS = 35


def _build_candidate_walks(
    texts: DataFrame, duplicates: DataFrame, k: int
) -> DataFrame:
    """Return the ``start`` and ``edges`` of each span of a ``doc`` that may contain repeats."""
    seed_length = max(1, k // 4)

    def compute_anchor_keys(data: Ragged) -> Ragged:
        return Anchors.of(Words.of(data).hashes(), k, seed_length).keys()

    def extract_walks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches(batches):
            words = Words.of(to_ragged_bytes(batch["text"])).hashes()
            edges = words.window_hashes(k)
            run_starts, lengths = Anchors.of(words, k, seed_length).runs_of(
                batch["keys"]
            )
            rows, starts = edges.locate(run_starts)
            rows, starts, ends = merge_spans(rows, starts, starts + lengths)
            walk_edges = edges.values[
                concat_ranges(edges.offsets[rows] + starts, ends - starts)
            ]
            edge_lists = Ragged(
                walk_edges.view(np.int64), lengths_to_offsets(ends - starts)
            ).to_lists()
            yield batch["doc"].take(rows), starts, edge_lists

    shared_keys = find_shared_keys(
        texts,
        duplicates,
        compute_anchor_keys,
        BYTES_PER_WORD * (k - seed_length + 2) / 2,
    )
    candidates = texts.join(shared_keys, "doc").select("doc", "text", "keys")
    return map_columns(
        candidates, extract_walks, f"{DOC_FIELD}, start int, edges array<long>"
    )


def _explode_edges(walks: DataFrame) -> DataFrame:
    """Return each ``edge`` occurrence with its ``doc``, word offset ``at`` and ``next`` edge."""
    next_edge = get("edges", col("step") + 1).alias("next")
    return walks.select("*", posexplode("edges").alias("step", "edge")).select(
        "doc", (col("start") + col("step")).alias("at"), "edge", next_edge
    )


def _find_repeated_edges(occurrences: DataFrame) -> DataFrame:
    """Return each ``edge`` that occurs ``n`` > 1 times, with its ``next`` edge if constant."""
    has_fixed_successor = (F.count("next") == F.count("*")) & (
        F.min("next") == F.max("next")
    )
    return (
        occurrences.groupBy("edge")
        .agg(
            F.count("*").alias("n"),
            when(has_fixed_successor, F.min("next")).alias("next"),
        )
        .where("n > 1")
    )


def _find_path_endpoints(edges: DataFrame) -> DataFrame:
    """Compact the graph to the first and last ``edge`` of each path; ``opens`` marks the first.

    An edge is merged with a successor that always follows it and has the same count, because then
    no text branches, joins, starts or ends at the node between them.
    """
    # An edge without a fixed successor is its own join key, since null keys would skew one task.
    next_edge = coalesce("next", "edge").alias("edge")
    count = when(col("next").isNotNull(), col("n")).otherwise(0).alias("n")
    predecessors = edges.select(col("edge").alias("before"), next_edge, count)
    successors = edges.select(col("edge").alias("after"), "edge", "n")
    return (
        predecessors.join(successors, ["edge", "n"], "full")
        .where("before is null or after is null")
        .select(
            coalesce("before", "after").alias("edge"), isnull("before").alias("opens")
        )
    )


def _path_coordinates(occurrences: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Return path endpoint offsets per ``doc``, as the parallel arrays ``firsts`` and ``lasts``."""
    firsts, lasts = (
        sort_array(collect_set(when(col("opens") == is_start, col("at"))))
        for is_start in (True, False)
    )
    return (
        occurrences.join(endpoints, "edge")
        .groupBy("doc")
        .agg(firsts.alias("firsts"), lasts.alias("lasts"))
    )


def _verify_spans(texts: DataFrame, paths: DataFrame, k: int) -> DataFrame:
    """Keep the path occurrences whose words appear at least twice, compared by SHA-256 digest."""

    def hash_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches(batches):
            words = Words.of(to_ragged_bytes(batch["text"]))
            indices = np.arange(len(words.sizes))
            joined = to_ragged_bytes(
                words.joined(Ragged(indices, np.array([0, len(indices)])))
            ).values
            rows = np.repeat(
                np.arange(len(batch)), batch["firsts"].value_lengths().to_numpy()
            )
            starts = batch["firsts"].flatten().to_numpy()
            ends = batch["lasts"].flatten().to_numpy() + k
            byte_offsets = lengths_to_offsets(words.sizes + 1)
            row_offsets = words.offsets[rows]
            ranges = zip(
                byte_offsets[row_offsets + starts], byte_offsets[row_offsets + ends] - 1
            )
            digests = [sha256(joined[start:end]).digest() for start, end in ranges]
            yield batch["doc"].take(rows), starts, ends, digests

    sources = texts.join(paths, "doc").drop("doc_id")
    spans = materialize(
        map_columns(
            sources, hash_paths, f"{DOC_FIELD}, start int, end int, digest binary"
        )
    )
    repeated = spans.groupBy("digest").count().where("count > 1").drop("count")
    return join_skewed(spans, repeated, ["digest"], "left_semi").drop("digest")


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove every word covered by a sequence of ``min_words`` words that occurs more than once.

    Repeats within a document count, and all occurrences are removed. Words are split on ASCII
    whitespace and compared without normalization. Repeats are detected on the original input.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, the maximal removed ``spans`` with
    ``start`` and exclusive ``end`` in words, and the ``kept`` words joined by single spaces.

    Null text has no words. Ids do not affect matching, so they may be null or non-unique, and a
    duplicate row counts as another occurrence of all its words.
    """
    texts = keyed(docs)
    duplicates = find_exact_duplicates(texts)
    with stored_for_now(_build_candidate_walks(texts, duplicates, min_words)) as walks:
        with stored_for_now(_find_repeated_edges(_explode_edges(walks))) as edges:
            endpoints = materialize(_find_path_endpoints(edges))
        paths = materialize(_path_coordinates(_explode_edges(walks), endpoints))
    spans = _verify_spans(texts, paths, min_words)

    def remove_word_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches(batches):
            words = Words.of(to_ragged_bytes(batch["text"]))
            indices = Ragged(np.arange(len(words.sizes)), words.offsets)
            removed_spans, retained_indices = remove_spans(
                indices, batch["spans"], min_words
            )
            yield batch["doc_id"], words.counts, removed_spans, words.joined(
                retained_indices
            )

    annotated = with_spans(
        texts, spans.union(full_text_spans(duplicates.where("copies > 1")))
    )
    schema = "doc_id long, n_words long, spans array<struct<start: long, end: long>>, kept binary"
    return map_columns(annotated, remove_word_spans, schema).withColumn(
        "kept", col("kept").cast("string")
    )
