"""Word shingling and candidate blocking for near-duplicate detection.

Each shingle set is hash-partitioned. Similar sets differ in so few shingles that several of their
partitions must be identical, whereas sets that only share some phrases rarely have an identical
partition. The partition digests serve as blocking keys, so no similar pair is missed.
"""

from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    floor,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
)

from rateatlas.llm.arrays import Ragged, mix64, lengths_to_offsets, concat_ranges
from rateatlas.llm.frames import materialize, stored_for_now
from rateatlas.llm.repeats import find_shared_keys
from rateatlas.llm.texts import BYTES_PER_WORD, Words, lower_ascii
from rateatlas.operators.skew import join_skewed

# The low bits of a key hold its digest, and the remaining high bits hold its scale.
DIGEST_BITS = 58


def shingle_sets(texts: Ragged, width: int) -> Ragged:
    """Return each text's distinct 64-bit shingle hashes. Short texts are padded to one shingle."""
    words = Words.of(lower_ascii(texts)).hashes()
    padding = np.where(words.lengths > 0, np.maximum(width - words.lengths, 0), 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], padding), 0)
    shingles = Ragged(
        padded, words.offsets + lengths_to_offsets(padding)
    ).window_hashes(width)
    shingles.sort_rows()
    return shingles.where(shingles.row_changes())


def _keys_at_scale(sets: Ragged, scales: np.ndarray, max_diffs: np.ndarray) -> Ragged:
    """Return each set's signature keys at the given scale.

    Sets at one scale that differ by at most ``max_diffs`` share ``2**scale // 4 + 1`` keys or more.
    """
    n_parts = 2**scales + 2**scales // 2
    parts = Ragged(
        concat_ranges(np.zeros_like(scales), n_parts).view(np.uint64),
        lengths_to_offsets(n_parts),
    )
    rows = sets.rows()
    part_ids = parts.offsets[rows] + (
        (sets.values >> 32).view(np.int64) * n_parts[rows] >> 32
    )
    np.add.at(parts.values, part_ids, sets.values)

    # Prefix filtering works with any global order. Larger partitions are the most selective.
    size_ranks = 31 - np.minimum(np.bincount(part_ids, minlength=len(parts.values)), 31)
    digests = (mix64(parts.values) >> 64 - DIGEST_BITS).view(np.int64)
    ordered = Ragged(size_ranks << DIGEST_BITS | digests, parts.offsets)
    ordered.sort_rows()
    counts = np.minimum(max_diffs, 2**scales - 1) + 2**scales // 4 + 1
    counts[sets.lengths == 0] = 0
    prefix_digests = (
        ordered.values[concat_ranges(parts.offsets[:-1], counts)] % 2**DIGEST_BITS
    )
    keys = np.repeat(scales, counts) << DIGEST_BITS | prefix_digests
    return Ragged(keys.view(np.uint64), lengths_to_offsets(counts))


def partition_signatures(sets: Ragged, threshold: Fraction) -> Ragged:
    """Return each set's keys at its own scale and at those of smaller sets that could be similar.

    A set's scale is the bit length of the maximum number of shingles a similar set can differ by.
    """
    p, q = threshold.numerator, threshold.denominator
    max_diffs, smallest_set_diffs = (
        n * (q - p) // p for n in (sets.lengths, -(-sets.lengths * p // q))
    )
    max_scales, min_scales = (
        np.frexp(diffs)[1].astype(np.int64) for diffs in (max_diffs, smallest_set_diffs)
    )
    keys_by_scale = []
    for scale_offset in range((max_scales - min_scales).max() + 1):
        in_range = max_scales - scale_offset >= min_scales
        scales = np.where(in_range, max_scales - scale_offset, 0)
        eligible_sets = sets.where(np.repeat(in_range, sets.lengths))
        keys_by_scale.append(_keys_at_scale(eligible_sets, scales, max_diffs))
    rows = np.concatenate([keys.rows() for keys in keys_by_scale])
    order = np.argsort(rows, kind="stable")
    values = np.concatenate([keys.values for keys in keys_by_scale])
    return Ragged.from_rows(values[order], rows[order], len(sets.lengths))


def build_candidate_blocks(
    texts: DataFrame, duplicates: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return materialized ``block``, ``doc`` and ``n_bytes`` rows for each text's first occurrence.

    Any two of these documents that are similar share a block. A document is blocked only on its
    rarest shared keys, so a common passage does not group documents. Keys with the same minimum
    document hash form one block, so a cluster of near-duplicates produces only a few blocks.
    """

    def compute_signatures(data: Ragged) -> Ragged:
        return partition_signatures(shingle_sets(data, width), threshold)

    scales = array_distinct(transform("keys", lambda key: shiftright(key, DIGEST_BITS)))
    scale_keys = F.filter(
        "keys", lambda key: shiftright(key, DIGEST_BITS) == col("scale")
    )
    min_overlap = floor(F.pow(2, "scale") / 4) + 1
    candidates = (
        find_shared_keys(
            texts,
            duplicates,
            compute_signatures,
            BYTES_PER_WORD / max(2 * (1 - threshold), 0.01),
        )
        .withColumn("scale", explode(scales))
        .withColumn("keys", scale_keys)
        .where(size("keys") >= min_overlap)
    )
    with stored_for_now(candidates) as stored_candidates:
        doc_keys = stored_candidates.withColumn("key", explode("keys")).drop("keys")
        key_stats = doc_keys.groupBy("key").agg(
            count("*").alias("n"), F.min("doc.hash").alias("block")
        )
        rarest = F.slice("keys", 1, (size("keys") - min_overlap + 1).cast("int"))
        return materialize(
            join_skewed(doc_keys, key_stats.where("n > 1"), ["key"])
            .groupBy("doc", "n_bytes", "scale")
            .agg(sort_array(collect_list(struct("n", "key", "block"))).alias("keys"))
            .where(size("keys") >= min_overlap)
            .select(
                explode(array_distinct(rarest["block"])).alias("block"),
                "doc",
                "n_bytes",
            )
            .distinct()
        )
