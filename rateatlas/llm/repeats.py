"""Prefilter a corpus to candidate duplicate spans, with no false negatives.

Most text occurs only once. Shuffling a 16-byte key for every few dozen bytes identifies that text,
so the expensive stages of the deduplication operators run only on the small remainder.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit, struct

from rateatlas.llm.arrays import Ragged, change_mask, merge_spans, mix64, find_runs
from rateatlas.llm.frames import map_columns, total
from rateatlas.llm.texts import to_ragged_bytes, group_batches_by_size
from rateatlas.runtime import shuffle_partitions

# Bytes of text whose keys are compared map-side before the shuffle.
SHUFFLE_BATCH_BYTES = 2**24
KEYS_PER_BUCKET = 2**19
# Sentinel end offset for a span that extends to the end of its text.
MAX_SPAN_END = 2**31 - 1


def _keys_with_text_hashes(
    batches: Iterator[pa.RecordBatch], extract_keys: Callable[[Ragged], Ragged]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the keys of the distinct texts in ``batches``, each paired with its text's hash."""
    seen = set()
    for batch in batches:
        hashes, first_indices = np.unique(
            batch["hash"].to_numpy().view(np.uint64), return_index=True
        )
        is_new = np.array([value not in seen for value in hashes.tolist()])
        seen.update(hashes.tolist())
        if is_new.any():
            keys = extract_keys(
                to_ragged_bytes(batch["text"].take(first_indices[is_new]))
            )
            yield keys.values, np.repeat(hashes[is_new], keys.lengths)


def _partition_keys(keys: np.ndarray, text_hashes: np.ndarray, n_buckets: int) -> list:
    """Bucket packed (key, text hash) pairs as candidate (``unsure``) or known (``sure``) duplicates.

    Each key is sent to its own bucket at most once, so hot keys do not cause skew.
    """
    order = np.argsort(keys)
    pairs = np.column_stack((keys[order], text_hashes[order]))
    is_run_start = change_mask(pairs[:, 0])
    is_duplicate = ~(is_run_start & np.append(is_run_start[1:], True))
    candidates = pairs[is_run_start]
    confirmed = pairs[is_duplicate]

    def pack_by_bucket(key_pairs: np.ndarray, partition_keys: np.ndarray) -> Ragged:
        sort_keys = np.sort(
            partition_keys % n_buckets << 32
            | np.arange(len(partition_keys), dtype=np.uint64)
        )
        buckets, order = np.divmod(sort_keys.view(np.int64), 2**32)
        return Ragged.from_rows(
            key_pairs[order].ravel(), np.repeat(buckets, 2), n_buckets
        )

    blobs = pack_by_bucket(candidates, candidates[:, 0]), pack_by_bucket(
        confirmed, mix64(confirmed[:, 0] ^ confirmed[:, 1])
    )
    nonempty_buckets = np.flatnonzero(blobs[0].lengths + blobs[1].lengths)
    return [
        nonempty_buckets,
        *(blob.to_binary().take(nonempty_buckets) for blob in blobs),
    ]


def _find_shared_in_bucket(blobs: pa.Table) -> pa.Table:
    candidates, confirmed = (
        to_ragged_bytes(blobs[name].combine_chunks())
        .values.view(np.int64)
        .reshape(-1, 2)
        for name in ("unsure", "sure")
    )
    candidates = candidates[np.argsort(candidates[:, 0])]
    starts, counts = find_runs(change_mask(candidates[:, 0]))
    is_shared = np.minimum.reduceat(candidates[:, 1], starts) < np.maximum.reduceat(
        candidates[:, 1], starts
    )
    shared_pairs = np.concatenate((candidates[np.repeat(is_shared, counts)], confirmed))
    return pa.table({"key": shared_pairs[:, 0], "hash": shared_pairs[:, 1]})


def find_shared_keys(
    texts: DataFrame,
    copies: DataFrame,
    extract_keys: Callable[[Ragged], Ragged],
    bytes_per_key: float,
) -> DataFrame:
    """Return ``doc``, ``n_bytes`` and shared ``keys`` for the first document in each ``copies`` group.

    A key is shared if it repeats within a text or also occurs in a different text. Texts with no
    shared keys are omitted. ``bytes_per_key`` is an estimate used to choose the number of buckets.
    """
    n_keys = total(copies, "n_bytes") / bytes_per_key
    n_buckets = max(
        2 * shuffle_partitions(texts.sparkSession), round(n_keys / KEYS_PER_BUCKET)
    )

    def bucket_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch_group in group_batches_by_size(batches, SHUFFLE_BATCH_BYTES):
            keys, text_hashes = map(
                np.concatenate, zip(*_keys_with_text_hashes(batch_group, extract_keys))
            )
            yield _partition_keys(keys, text_hashes, n_buckets)

    schema = "bucket long, unsure binary, sure binary"
    shared_keys = (
        map_columns(texts.select("doc.hash", "text"), bucket_keys, schema)
        .groupBy("bucket")
        .applyInArrow(_find_shared_in_bucket, "key long, hash long")
        .groupBy("hash")
        .agg(collect_set("key").alias("keys"))
    )
    canonical_docs = copies.where("doc = first").select("doc", "n_bytes").distinct()
    return canonical_docs.join(shared_keys, col("doc.hash") == col("hash")).drop("hash")


class Anchors(NamedTuple):
    """The minimizer (anchor) of each sliding window: the smallest hash of its shorter seeds.

    Identical windows have the same anchor, as do most consecutive windows. A window can
    therefore be a duplicate only if its anchor occurs more than once (Roberts et al., 2004).
    """

    of_windows: Ragged
    opens_run: np.ndarray
    is_last_seed: np.ndarray

    @classmethod
    def of(cls, rows: Ragged, width: int, seed_width: int) -> "Anchors":
        seeds = rows.window_hashes(seed_width)
        n_seeds = width - seed_width + 1
        anchors = seeds.slide(n_seeds, np.minimum)
        last_seeds = Ragged(seeds.values[n_seeds - 1 :], seeds.offsets).window_starts(
            n_seeds
        )
        return cls(anchors, anchors.row_changes(), last_seeds.values == anchors.values)

    def keys(self) -> Ragged:
        """Return the anchor of each run of windows, twice if that seed recurs within the run."""
        starts = np.flatnonzero(self.opens_run)
        has_repeat = np.logical_or.reduceat(self.is_last_seed > self.opens_run, starts)
        indices = np.repeat(starts, 1 + has_repeat)
        return Ragged(
            self.of_windows.values[indices],
            np.searchsorted(indices, self.of_windows.offsets),
        )

    def runs_of(self, keys: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first window index and window count of each run whose anchor is in ``keys``."""
        starts, lengths = find_runs(self.opens_run)
        is_match = np.isin(
            self.of_windows.values[starts].view(np.int64), keys.flatten().to_numpy()
        )
        return starts[is_match], lengths[is_match]


def full_text_spans(docs: DataFrame) -> DataFrame:
    """Return one span per ``doc`` that covers its entire text."""
    return docs.select(
        "doc", lit(0).alias("start"), lit(MAX_SPAN_END).alias("end")
    ).distinct()


def with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and each text's ``spans``, which is null if it has none."""
    spans_by_doc = spans.groupBy("doc").agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    return texts.join(spans_by_doc, "doc", "left").drop("doc")


def remove_spans(
    rows: Ragged, spans: pa.ListArray, min_length: int
) -> tuple[pa.ListArray, Ragged]:
    """Remove spans from rows of at least ``min_length``. Return the merged spans and the remainder."""
    row_ids = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    ends = np.minimum(ends, rows.lengths[row_ids])
    is_eligible = rows.lengths[row_ids] >= min_length
    row_ids, starts, ends = merge_spans(
        row_ids[is_eligible], starts[is_eligible], ends[is_eligible]
    )

    boundaries = (np.column_stack((starts, ends)) + rows.offsets[row_ids, None]).ravel()
    run_lengths = np.diff(boundaries, prepend=0, append=len(rows.values))
    remaining = rows.where(np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths))
    merged = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return Ragged.from_rows(merged, row_ids, len(spans)).to_lists(), remaining
