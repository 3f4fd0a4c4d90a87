"""Train and apply count-based language models of arbitrary size.

A model represents a text as a sequence of events, each a 64-bit key, and scores it by summing their
log probabilities. The most frequent events are broadcast and summed map-side. Only the remaining
rare events are joined with the model, so neither texts nor hot keys are shuffled.
"""

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    log10,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from rateatlas.llm.arrays import Ragged
from rateatlas.llm.frames import map_columns, materialize
from rateatlas.llm.texts import (
    Words,
    to_ragged_bytes,
    slice_batches,
    lower_ascii,
    text_slices,
)

# Maximum number of events broadcast per model, at 16 bytes each.
MAX_FREQUENT_EVENTS = 2**19
# Bytes of text whose event counts are pre-aggregated before being passed to Spark.
COUNT_BATCH_BYTES = 2**22
END_OF_TEXT = 0

EventExtractor = Callable[[Ragged], Ragged]


class CountModel(NamedTuple):
    """An event extractor, the training count ``n`` of each ``key``, and an estimator that maps
    distinct keys to their base-10 ``log_prob`` and a ``known`` flag."""

    events_of: EventExtractor
    counts: DataFrame
    estimate: Callable[[DataFrame], DataFrame]


def _to_lowercase_bytes(texts: pa.Array) -> Ragged:
    return lower_ascii(to_ragged_bytes(texts))


def count_events(docs: DataFrame, extract_events: EventExtractor) -> DataFrame:
    """Return the occurrence count ``n`` of each event ``key`` across all texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in slice_batches(batches, limit=COUNT_BATCH_BYTES):
            texts = batch["text"]
            keys = [
                extract_events(_to_lowercase_bytes(texts[part])).values
                for part in text_slices(texts)
            ]
            yield pc.value_counts(pa.chunked_array(keys)).flatten()

    partial_counts = map_columns(
        docs.select("text"), count_partition, "key long, n long"
    )
    return materialize(partial_counts.groupBy("key").agg(F.sum("n").alias("n")))


def _tokenize(texts: Ragged) -> Ragged:
    hashes, offsets = Words.of(texts).hashes()
    tokens = np.insert(hashes.view(np.int64), offsets[1:], END_OF_TEXT)
    return Ragged(tokens, offsets + np.arange(len(offsets)))


def fit_unigram(docs: DataFrame) -> CountModel:
    """Fit a baseline unigram model with add-one smoothing.

    A text's tokens are its words plus an end marker; null or empty text has only the marker.
    Words are identified by a 64-bit hash, and duplicate rows are each counted.
    """
    counts = count_events(docs, _tokenize)
    n_tokens, vocab_size = counts.agg(zeroifnull(F.sum("n")), count("*")).first()

    def estimate(keys: DataFrame) -> DataFrame:
        log_prob = log10((zeroifnull("n") + 1) / (n_tokens + vocab_size + 1))
        is_known = col("n").isNotNull().alias("known")
        return keys.join(counts, "key", "left").select(
            "key", log_prob.alias("log_prob"), is_known
        )

    return CountModel(_tokenize, counts, estimate)


def _collect_frequent_events(
    model: CountModel, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the keys and log probabilities of up to ``limit`` of the most frequent events."""
    # The number of distinct counts is only about the square root of their total.
    min_count, cumulative_events = None, 0
    for n, n_events in model.counts.groupBy("n").count().orderBy(desc("n")).head(limit):
        cumulative_events += n_events
        if cumulative_events <= limit:
            min_count = n
    estimates = model.estimate(model.counts.where(col("n") >= min_count).select("key"))
    table = estimates.select("key", "log_prob").toArrow()
    return table["key"].to_numpy(), table["log_prob"].to_numpy()


def _sum_frequent(
    docs: DataFrame, models: Mapping[str, CountModel], limit: int
) -> DataFrame:
    extractors = [model.events_of for model in models.values()]
    broadcast_events = docs.sparkSession.sparkContext.broadcast(
        [_collect_frequent_events(model, limit) for model in models.values()]
    )

    def score_events(events: Ragged, keys: pd.Index, log_probs: np.ndarray) -> pa.Array:
        indices = keys.get_indexer(events.values)
        rare_events = events.where(indices < 0).to_lists()
        fields = events.lengths, events.sums(log_probs[indices], float), rare_events
        return pa.StructArray.from_arrays(fields, ["n_events", "log_prob", "rare"])

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        tables = [
            (pd.Index(keys), np.append(log_probs, 0.0))
            for keys, log_probs in broadcast_events.value
        ]
        for batch in slice_batches(batches):
            texts = _to_lowercase_bytes(batch["text"])
            scores = (
                score_events(extract_events(texts), *table)
                for extract_events, table in zip(extractors, tables)
            )
            yield [batch["doc_id"], *scores]

    score_type = "struct<n_events: long, log_prob: double, rare: array<long>>"
    schema = ", ".join(["doc_id long", *(f"{name} {score_type}" for name in models)])
    return map_columns(docs.select("doc_id", "text"), score_partition, schema)


def score_documents(
    docs: DataFrame,
    models: Mapping[str, CountModel],
    max_frequent_events: int = MAX_FREQUENT_EVENTS,
) -> DataFrame:
    """Return ``doc_id`` and a score struct per model for each row of ``docs``, including duplicates.

    Each struct holds the text's ``n_events``, the number seen in training (``n_known``), and its
    base-10 ``log_prob``. A to Z are lowercased, and null text is treated as empty.
    ``max_frequent_events`` only limits how many events are broadcast and never affects the result.
    """
    partial_scores = _sum_frequent(docs, models, max_frequent_events)
    scores = partial_scores = materialize(
        partial_scores.withColumn("row", monotonically_increasing_id())
    )
    for name, model in models.items():
        model_col = col(name)
        rare_events = partial_scores.select(
            "row", explode(model_col["rare"]).alias("key")
        )
        rare_scores = (
            rare_events.join(
                materialize(model.estimate(rare_events.select("key").distinct())), "key"
            )
            .groupBy("row")
            .agg(
                F.sum("log_prob").alias("rest"),
                count_if(~col("known")).alias("unknown"),
            )
        )
        total_score = struct(
            model_col["n_events"].alias("n_events"),
            (model_col["n_events"] - zeroifnull("unknown")).alias("n_known"),
            (model_col["log_prob"] + zeroifnull("rest")).alias("log_prob"),
        )
        scores = (
            scores.join(rare_scores, "row", "left")
            .withColumn(name, total_score)
            .drop("rest", "unknown")
        )
    return scores.drop("row")
