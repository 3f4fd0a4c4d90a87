"""Language identification using TF-IDF weighted character n-grams.

Document frequencies are computed over all labelled texts. The classifier is trained on a sample
of bounded size and has a fixed number of weights per language, so it can be broadcast.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, element_at, lit, pmod, xxhash64

from rateatlas.llm.arrays import count_values
from rateatlas.llm.frames import map_columns, materialize
from rateatlas.llm.logistic import Example, Ftrl, fit_temperature, log_softmax
from rateatlas.llm.texts import slice_batches

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18
N_FEATURES = 2**FEATURE_BITS
# Each language adds a megabyte to the model.
MAX_LANGUAGES = 256
# Every Nth sampled text is held out from training and used to calibrate the scores.
CALIBRATION_STRIDE = 5
# An odd multiplier near 2**32 divided by the golden ratio, for multiplicative hashing.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class LanguageModel(NamedTuple):
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str) -> tuple[str, float]:
        """Return the most likely language and its calibrated probability."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        features, counts = ngram_counts(text)
        logits = tf_idf(features, counts, self.idf) @ self.weights.take(features, 0)
        scores = np.exp(log_softmax(logits.astype(float) / self.temperature))
        return self.languages[scores.argmax()], float(scores.max())


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed n-grams of the lowercased, space-padded text and their counts."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    hashes = [code_points * HASH_MULTIPLIER]
    for offset in range(1, MAX_NGRAM_LENGTH):
        prefixes = hashes[-1][:-1]
        hashes.append(
            ((prefixes ^ prefixes >> 15) + code_points[offset:]) * HASH_MULTIPLIER
        )
    return count_values(np.concatenate(hashes) >> (32 - FEATURE_BITS))


def tf_idf(features: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute L2-normalised TF-IDF weights with log-scaled term frequency."""
    values = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return values / np.sqrt(values @ values)


def _decode_texts(texts: pa.Array) -> Iterator[str]:
    return (
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.binary()).to_pylist()
    )


def _compute_idf(labelled: DataFrame, n_texts: int) -> np.ndarray:
    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        frequencies = np.zeros(N_FEATURES, np.int64)
        for batch in slice_batches(batches):
            for text in _decode_texts(batch["text"]):
                frequencies[ngram_counts(text)[0]] += 1
        yield np.flatnonzero(frequencies), frequencies[frequencies > 0]

    partial_counts = map_columns(
        labelled.select("text"), count_documents, "feature int, texts long"
    )
    doc_counts = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    frequencies = np.zeros(N_FEATURES)
    frequencies[doc_counts["feature"].to_numpy()] = doc_counts["texts"].to_numpy()
    return (1 + np.log((1 + n_texts) / (1 + frequencies))).astype(np.float32)


def _sample_training_data(
    labelled: DataFrame, lang_counts: dict[str, int], max_rows: int
) -> pa.Table:
    """Return n-gram counts for up to ``max_rows`` distinct texts, sampled evenly by language."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches(batches):
            features, counts = zip(*map(ngram_counts, _decode_texts(batch["text"])))
            yield batch["lang"], batch["lot"], list(features), list(counts)

    quota = max_rows / len(lang_counts)
    fractions = create_map(
        *(lit(x) for lang, n in lang_counts.items() for x in (lang, quota / n))
    )
    sampled = (
        labelled.withColumn("lot", xxhash64("text", "lang"))
        .where(pmod("lot", lit(2**40)) / 2**40 < element_at(fractions, col("lang")))
        .dropDuplicates(["lot"])
    )
    schema = "lang string, lot long, features array<int>, counts array<int>"
    ngrams = materialize(map_columns(sampled, count_ngrams, schema))
    max_hash = (
        ngrams.select("lot").orderBy("lot").limit(max_rows).agg(F.max("lot")).first()[0]
    )
    return ngrams.where(col("lot") <= max_hash).toArrow().sort_by("lot")


def fit_language_model(
    docs: DataFrame, max_training_rows: int = 4_000, trainer: Ftrl = Ftrl()
) -> LanguageModel:
    """Train a language classifier on the rows with non-null ``text`` and ``lang``.

    Training uses at most ``max_training_rows`` texts, without truncation. Sampling is hash-based,
    so it is deterministic and duplicate rows are sampled only once. If there is no labelled text,
    the model has no languages.
    """
    labelled = docs.select("text", "lang").dropna()
    lang_counts = dict(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values.")
    if not lang_counts:
        return LanguageModel([], np.empty(0), np.empty((0, 0)), 1.0)

    languages = sorted(lang_counts)
    idf = _compute_idf(labelled, sum(lang_counts.values()))
    sample = _sample_training_data(labelled, lang_counts, max_training_rows)
    examples = []
    for lang, ngrams, counts in zip(
        sample["lang"], sample["features"], sample["counts"]
    ):
        features = ngrams.values.to_numpy()
        values = tf_idf(features, counts.values.to_numpy(), idf)
        examples.append(Example(features, values, languages.index(lang.as_py())))

    holdout_slice = slice(CALIBRATION_STRIDE - 1, None, CALIBRATION_STRIDE)
    holdout = examples[holdout_slice]
    del examples[holdout_slice]
    weights = trainer.fit(examples, N_FEATURES, len(languages))
    return LanguageModel(languages, idf, weights, fit_temperature(weights, holdout))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each input row, including duplicates.

    Predictions use the full text and no other column. The score is the predicted language's
    probability, and ties are broken by language name. Null texts and texts without letters get
    ``und`` with score 0, as does every text if the model has no languages.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        local_model = LanguageModel(*broadcast_model.value)
        for batch in slice_batches(batches):
            yield batch["doc_id"], *zip(
                *map(local_model.predict, _decode_texts(batch["text"]))
            )

    texts = docs.select("doc_id", "text")
    return map_columns(texts, predict, "doc_id long, lang_pred string, score double")
