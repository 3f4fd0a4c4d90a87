"""Prediction by partial matching (Cleary and Witten, 1984), pretrained on a corpus.

Each byte is coded in the longest context that it followed in training. Every longer context seen
in training costs an escape, estimated by method C (Moffat, 1990), and excludes the bytes it would
have predicted.

Contexts form a trie, most recent byte first. Below the second level, the trie splits into 65,536
independent branches, which Spark distributes across tasks. A branch holds at most
``256 ** (order - 1)`` counts regardless of corpus size.

An n-gram is a context plus the following byte, packed into a little-endian integer. Dropping its
lowest byte therefore shortens the context by one.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftright

from rateatlas.llm.arrays import Ragged, sliding_uint64
from rateatlas.llm.scoring import CountModel, count_events

ORDERS = range(2, 5)
ALPHABET_SIZE = 256
# This byte never occurs in UTF-8. It pads the initial context and marks the end of a text.
BOUNDARY_SYMBOL = 0xFF


def _extract_ngrams(order: int, texts: Ragged) -> Ragged:
    pad_indices = np.concatenate(
        (np.repeat(texts.offsets[:-1], order), texts.offsets[1:])
    )
    padded = np.insert(
        np.minimum(texts.values, BOUNDARY_SYMBOL - 1), pad_indices, BOUNDARY_SYMBOL
    )
    ngrams = (
        sliding_uint64(padded) & np.uint64(ALPHABET_SIZE ** (order + 1) - 1)
    ).view(np.int64)
    offsets = texts.offsets + (order + 1) * np.arange(len(texts.offsets))
    return Ragged(ngrams, offsets).window_starts(order + 1)


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Look up ``values`` along their last axis by sorted ``keys``. Missing keys return zero."""
    indices = np.searchsorted(keys, query_keys)
    indices[np.append(keys, -1)[indices] != query_keys] = len(keys)
    return np.insert(values, len(keys), 0, axis=-1)[..., indices]


class _TrieLevel(NamedTuple):
    """The contexts of one length and their observed n-grams.

    ``summary`` holds three statistics per context: the total n-gram count, the number of distinct
    n-grams, and the total count of their bytes in the parent context, where an escape excludes them.
    """

    order: int
    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    summary: np.ndarray


def _extend_trie(
    trie: list[_TrieLevel], ngrams: np.ndarray, counts: np.ndarray, order: int
) -> list[_TrieLevel]:
    """Return a copy of the trie extended up to ``order``, using n-grams of that order."""
    trie = list(trie)
    for level in range(len(trie), order + 1):
        level_ngrams, ngram_indices = np.unique(
            ngrams >> 8 * (order - level), return_inverse=True
        )
        level_counts = np.bincount(ngram_indices, counts)
        parent_counts = (
            _lookup_sorted(trie[-1].grams, trie[-1].counts, level_ngrams >> 8)
            if trie
            else level_counts
        )
        contexts, context_indices = np.unique(
            level_ngrams % ALPHABET_SIZE**level, return_inverse=True
        )
        summary = np.array(
            [
                np.bincount(context_indices, weights)
                for weights in (level_counts, None, parent_counts)
            ]
        )
        trie.append(_TrieLevel(level, level_ngrams, level_counts, contexts, summary))
    return trie


def _log_probs(trie: list[_TrieLevel], ngrams: np.ndarray) -> np.ndarray:
    probability = np.ones(len(ngrams))
    uncoded = np.ones(len(ngrams), bool)
    excluded_count = excluded_symbols = np.zeros(len(ngrams))
    for level in reversed(trie):
        count = _lookup_sorted(level.grams, level.counts, ngrams)
        contexts = ngrams % ALPHABET_SIZE**level.order
        total, n_symbols, parent_counts = _lookup_sorted(
            level.contexts, level.summary, contexts
        )
        escapes = np.where(n_symbols < ALPHABET_SIZE, n_symbols - excluded_symbols, 0)
        # Contexts that are unseen or predict only excluded bytes are skipped with no escape cost.
        is_active = uncoded & (n_symbols > excluded_symbols)
        numerator = np.where(count > 0, count, escapes)
        denominator = total - excluded_count + escapes
        probability[is_active] *= numerator[is_active] / denominator[is_active]
        uncoded &= count == 0
        excluded_count = parent_counts
        excluded_symbols = n_symbols
        ngrams = ngrams >> 8
    probability[uncoded] /= ALPHABET_SIZE - excluded_symbols[uncoded]
    return np.log10(probability)


def fit_ppm(docs: DataFrame, order: int = 4) -> CountModel:
    """Fit a PPM model for ``score_documents`` that uses up to ``order`` bytes of context.

    A text's events are its UTF-8 bytes plus an end marker; null or empty text has only the marker.
    Its code length in bits is ``-log_prob / log10(2)``. Duplicate rows are each counted. With no
    training text, all bytes are equally likely.
    """
    if order not in ORDERS:
        raise ValueError(f"order must be from {ORDERS[0]} to {ORDERS[-1]}.")
    extract_events = partial(_extract_ngrams, order)
    counts = count_events(docs, extract_events)
    bigram_counts = (
        counts.groupBy(shiftright("key", 8 * (order - 1))).agg(F.sum("n")).toArrow()
    )
    base_trie = _extend_trie(
        [], *(column.to_numpy() for column in bigram_counts.columns), order=1
    )

    def group_by_branch(df: DataFrame) -> GroupedData:
        branch = shiftright("gram", 8 * (order - 2)) % ALPHABET_SIZE**2
        return (
            df.withColumnRenamed("key", "gram")
            .withColumn("branch", branch)
            .groupBy("branch")
        )

    def estimate_branch(queries: pa.Table, train_counts: pa.Table) -> pa.Table:
        ngrams = queries["gram"].to_numpy()
        train_ngrams = train_counts["gram"].to_numpy()
        log_probs = _log_probs(
            _extend_trie(base_trie, train_ngrams, train_counts["n"].to_numpy(), order),
            ngrams,
        )
        return pa.table(
            {
                "key": ngrams,
                "log_prob": log_probs,
                "known": np.isin(ngrams, train_ngrams),
            }
        )

    def estimate(keys: DataFrame) -> DataFrame:
        branches = group_by_branch(keys).cogroup(group_by_branch(counts))
        return branches.applyInArrow(
            estimate_branch, "key long, log_prob double, known boolean"
        )

    return CountModel(extract_events, counts, estimate)
