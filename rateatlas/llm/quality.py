"""Filter out texts whose compression ratio is outside the range expected of prose.

With zstandard, repetitive text compresses to almost nothing, while encoded or random text barely
compresses. The ratio of prose depends on its length, so each length range has its own band.
Fixed-size chunks are checked too, since repetitive and random sections can cancel out in the
overall ratio. Texts are evaluated within their partition, so no shuffle is needed.
"""

from bisect import bisect_right
from dataclasses import dataclass
from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from rateatlas.llm.arrays import Ragged, count_values, mix64
from rateatlas.llm.frames import arrow_schema, to_batch
from rateatlas.llm.texts import (
    WHITESPACE,
    Words,
    byte_set,
    to_ragged_bytes,
    is_in,
    text_slices,
)


class CompressionBand(NamedTuple):
    """Allowed range of compressed-to-original size ratios for texts of at least ``from_bytes``."""

    from_bytes: int
    lowest: float
    highest: float


# Prose compresses to about 0.55 at 1 KB and 0.4 at 100 KB; random base64 never falls below 0.75.
PROSE_BANDS = (
    CompressionBand(0, 0.0, inf),
    CompressionBand(128, 0.35, inf),
    CompressionBand(256, 0.33, 0.98),
    CompressionBand(512, 0.30, 0.88),
    CompressionBand(1_024, 0.27, 0.77),
    CompressionBand(4_096, 0.22, 0.70),
    CompressionBand(16_384, 0.18, 0.66),
    CompressionBand(65_536, 0.14, 0.62),
)

SYMBOLS = byte_set(b"#*$%&|<>")
# Bytes that start a code point in a word: all except whitespace and UTF-8 continuation bytes.
WORD_CHAR_START_BYTES = byte_set(
    set(range(256)) - set(WHITESPACE) - set(range(0x80, 0xC0))
)

METRICS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long,
    n_repeat_words long, base_failed boolean, kept boolean, reason string, ratio double,
    n_chunks long, n_repetitive_chunks long, n_incompressible_chunks long"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the word-level base rules, and compression bands sorted by ascending length."""

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    bands: tuple[CompressionBand, ...] = PROSE_BANDS
    chunk_bytes: int = 1_024
    max_bad_chunk_share: float = 0.3
    level: int = 3

    def band(self, n_bytes: int) -> CompressionBand:
        return self.bands[
            bisect_right(self.bands, n_bytes, key=lambda band: band.from_bytes) - 1
        ]


class _CompressionStats(NamedTuple):
    fault: str | None
    ratio: float | None
    n_chunks: int
    n_repetitive_chunks: int
    n_incompressible_chunks: int


def _measure_compression(
    text: bytes, zstd: zstandard.ZstdCompressor, rules: QualityRules
) -> _CompressionStats:
    if not text:
        return _CompressionStats(None, None, 0, 0, 0)
    size = rules.chunk_bytes
    # Align the last chunk with the end of the text so all chunks have the same length and band.
    starts = (
        [*range(0, len(text) - size, size), len(text) - size]
        if len(text) >= size
        else []
    )
    chunk_ratios = [
        len(zstd.compress(text[start : start + size])) / size for start in starts
    ]
    band = rules.band(len(text))
    chunk_band = rules.band(size)
    n_repetitive = sum(ratio < chunk_band.lowest for ratio in chunk_ratios)
    n_incompressible = sum(ratio > chunk_band.highest for ratio in chunk_ratios)

    ratio = len(zstd.compress(text)) / len(text)
    reason = None
    if ratio < band.lowest:
        reason = "repetitive"
    elif ratio > band.highest:
        reason = "incompressible"
    elif n_repetitive + n_incompressible > rules.max_bad_chunk_share * len(
        chunk_ratios
    ):
        reason = (
            "repetitive_chunks"
            if n_repetitive >= n_incompressible
            else "incompressible_chunks"
        )
    return _CompressionStats(
        reason, ratio, len(chunk_ratios), n_repetitive, n_incompressible
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(WHITESPACE)]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words, width: int) -> np.ndarray:
    """Count the words in each text covered by a window that occurs more than once in that text."""
    windows = words.hashes().window_hashes(width)
    salted_hashes = windows.values + mix64(windows.rows().view(np.uint64))
    unique_hashes, counts = count_values(salted_hashes)
    rows, starts = windows.locate(
        np.flatnonzero(np.isin(salted_hashes, unique_hashes[counts > 1]))
    )
    newly_covered = np.minimum(
        np.diff(words.offsets[rows] + starts, prepend=-width), width
    )
    return Ragged.from_rows(starts, rows, len(words.counts)).sums(newly_covered)


def _compute_metrics(
    texts: Ragged, zstd: zstandard.ZstdCompressor, rules: QualityRules
) -> list:
    words = Words.of(texts)
    n_repeated = _count_repeated_words(words, rules.repeat_window)
    too_short = words.counts < rules.min_words
    too_repetitive = 100 * n_repeated > rules.max_repeat_percent * words.counts
    raw_texts = [texts.row(row).tobytes() for row in range(len(words.counts))]
    failures, *compression_stats = zip(
        *(_measure_compression(text, zstd, rules) for text in raw_texts)
    )
    reasons = np.select(
        [too_short, too_repetitive],
        ["too_few_words", "repeated_words"],
        np.array(failures),
    )
    return [
        words.counts,
        texts.sums(is_in(texts.values, WORD_CHAR_START_BYTES)),
        texts.sums(is_in(texts.values, SYMBOLS)),
        [_count_duplicate_lines(text) for text in raw_texts],
        n_repeated,
        too_short | too_repetitive,
        [reason is None for reason in reasons],
        reasons,
        *compression_stats,
    ]


def quality_metrics(text: Column | str, rules: QualityRules = QualityRules()) -> Column:
    """Return a struct of the text's metrics and filter result. See ``evaluate_quality``."""
    schema = arrow_schema(METRICS_SCHEMA)

    @arrow_udf(METRICS_SCHEMA)
    def measure(texts: pa.Array) -> pa.Array:
        zstd = zstandard.ZstdCompressor(level=rules.level, write_content_size=False)
        metrics = (
            _compute_metrics(to_ragged_bytes(texts[part]), zstd, rules)
            for part in text_slices(texts)
        )
        return pa.concat_arrays(
            [to_batch(part, schema).to_struct_array() for part in metrics]
        )

    return measure(text)


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, quality metrics and the filter result for each row, including duplicates.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points,
    ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` the words in windows that repeat within the text.
    ``base_failed`` flags too few words or too many repeated words. A text is ``kept`` if it passes
    those rules and the compression checks; otherwise ``reason`` names the first failed rule.

    Null or empty text has no words and a null ``ratio``, and fails the base rules.
    """
    return docs.select(
        "doc_id", quality_metrics("text", rules).alias("quality")
    ).select("doc_id", "quality.*")


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Filter ``docs`` to the rows that pass ``evaluate_quality``, preserving all columns."""
    return docs.where(quality_metrics("text", rules)["kept"])
