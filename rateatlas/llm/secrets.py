"""Detect credentials using known patterns and Shannon entropy.

Detection is a single expression of built-in functions, so it needs no Python UDF or shuffle.
"""

import re
from collections.abc import Callable, Sequence
from math import log2
from string import ascii_letters, digits, hexdigits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_repeat,
    coalesce,
    col,
    concat,
    flatten,
    get,
    isnotnull,
    length,
    lit,
    position,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from rateatlas.llm.frames import let

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_VALUE_LENGTH = 6
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
HEX_KEY_PATTERN = "[0-9a-f]{24,}"
MIN_KEY_LENGTH = 20
PATTERN_KINDS = ("assign", "access", "hex")

SPANS_TYPE = "array<struct<start: int, rank: int, end: int, kind: string>>"


class CharacterClass(NamedTuple):
    """Entropy rule: flag a run of ``alphabet`` if any ``window`` has ``min_bits`` per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


# Twenty random characters have about 3.4 bits of entropy each in hex, and 4.0 in base64.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", hexdigits, 20, 3.0),
    CharacterClass("entropy_token", ascii_letters + digits + "+/_-", 20, 3.7),
)

# Known false positives of the entropy check.
ALLOW_LIST = (
    # Words, names and paths: letters and short numbers between separators.
    r"^(?:(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]{1,4}+)?+(?:[+/_-]++|$))++$",
    # Identifiers in camel case.
    r"^[a-z]*+(?:[A-Z][a-z]{2,}+)++$",
    # Numbers and UUIDs.
    r"^[0-9]+$",
    r"(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    # Placeholders from documentation.
    r"(?i)example|placeholder|changeme|abcdefgh|01234567",
)


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums by doubling, since appending once per value would take quadratic time."""

    def add_shifted(sums: Column, step: Column) -> Column:
        distance = F.pow(2, step).cast("int")
        return transform(sums, lambda x, i: x + zeroifnull(get(sums, i - distance)))

    return let(
        values,
        lambda items: aggregate(
            sequence(lit(0), F.log2(size(items)).cast("int")), items, add_shifted
        ),
    )


def _find_match_spans(
    text: Column,
    kind: str,
    rank: int,
    pattern: str,
    predicate: Callable[[Column], Column],
) -> Column:
    """Return the spans of the leftmost non-overlapping matches that satisfy ``predicate``."""

    def to_span(match: Column, end: Column) -> Column:
        span = struct(end - length(match), lit(rank), end, lit(kind))
        return when(predicate(match), span)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = array_compact(zip_with(matches, _prefix_sums(lengths), to_span))
        return when(size(matches) > 0, spans.cast(SPANS_TYPE))

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def has_high_entropy_window(candidate: Column, char_class: CharacterClass) -> Column:
    """Check whether any window of ``candidate`` reaches the class's Shannon entropy threshold.

    A window's entropy is ``log2(width) - weight / width``, where the weight is the sum of
    ``c * log2(c)`` over its character counts. Sliding the window updates two of those counts.
    """
    _, alphabet, width, min_bits = char_class
    weights = [0.0] + [count * log2(count) for count in range(1, width + 1)]
    weight_deltas = lit([curr - prev for prev, curr in zip(weights, weights[1:])])
    max_weight = width * (log2(width) - min_bits) + 1e-9

    def make_state(counts: Column, weight: Column, is_random: Column) -> Column:
        return struct(
            counts.alias("counts"), weight.alias("weight"), is_random.alias("random")
        )

    def scan_windows(symbols: Column) -> Column:
        def slide_window(state: Column, i: Column) -> Column:
            added = get(symbols, i)
            removed = coalesce(get(symbols, i - width), lit(-1))
            increase = get(weight_deltas, get(state["counts"], added))
            decrease = zeroifnull(get(weight_deltas, get(state["counts"], removed) - 1))
            weight = state["weight"] + increase - decrease
            counts = transform(
                state["counts"],
                lambda count, j: count
                + (j == added).cast("int")
                - (j == removed).cast("int"),
            )
            next_state = make_state(
                counts, weight, (i >= width - 1) & (weight <= max_weight)
            )
            return when(state["random"] | (added == removed), state).otherwise(
                next_state
            )

        initial = make_state(array_repeat(lit(0), len(alphabet)), lit(0.0), lit(False))
        return aggregate(sequence(lit(0), size(symbols) - 1), initial, slide_window)[
            "random"
        ]

    chars = split(candidate, "")
    return let(
        transform(chars, lambda char: position(char, lit(alphabet)) - 1), scan_windows
    )


def secret_spans(
    text: Column,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return an array of ``kind``, ``start`` and ``end`` structs. See ``find_secrets``."""
    allow_regex = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"

    def has_long_value(match: Column) -> Column:
        return (
            length(regexp_extract(match, ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_VALUE_LENGTH
        )

    def find_entropy_spans(rank: int, char_class: CharacterClass) -> Column:
        def is_secret(candidate: Column) -> Column:
            return ~candidate.rlike(allow_regex) & has_high_entropy_window(
                candidate, char_class
            )

        run_pattern = f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}"
        return _find_match_spans(text, char_class.kind, rank, run_pattern, is_secret)

    assignments = array(
        _find_match_spans(text, "assign", 0, ASSIGNMENT_PATTERN, has_long_value)
    )
    keys = array(
        _find_match_spans(text, "access", 1, ACCESS_KEY_PATTERN, isnotnull),
        _find_match_spans(text, "hex", 2, HEX_KEY_PATTERN, isnotnull),
        *(
            find_entropy_spans(*ranked)
            for ranked in enumerate(classes, len(PATTERN_KINDS))
        ),
    )
    # Most texts have no word as long as a key, so one regex prefilter rules out every key kind.
    min_length = min([MIN_KEY_LENGTH, *(char_class.window for char_class in classes)])
    has_long_word = text.rlike(rf"\S{{{min_length}}}")
    by_kind = when(has_long_word, concat(assignments, keys)).otherwise(assignments)
    return transform(
        sort_array(flatten(array_compact(by_kind))),
        lambda span: struct(
            *(span[field].alias(field) for field in ("kind", "start", "end"))
        ),
    )


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return ``doc_id`` and the detected ``secrets`` for each input row, including duplicates.

    Each secret has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Secrets are
    ordered by start and then by kind as listed here, and those of different kinds may overlap.

    * ``assign``: a keyword such as ``password``, together with the value assigned to it.
    * ``access``: a cloud access key id. ``hex``: a long run of lower-case hex digits.
    * The kind of each of the ``classes``: a maximal run of its alphabet with a high-entropy window,
      unless it contains a match for ``allow_list``. The list never suppresses the kinds above.

    Null or empty text yields an empty array.
    """
    return docs.select(
        "doc_id", secret_spans(col("text"), classes, allow_list).alias("secrets")
    )
