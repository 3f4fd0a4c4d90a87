"""String column expressions. Case conversions affect ASCII letters only."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    map_from_arrays,
    regexp_extract_all,
    rlike,
    translate,
    trim,
    try_element_at,
)


def ascii_lower(text: Column | str) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def ascii_upper(text: Column | str) -> Column:
    return translate(text, ascii_lowercase, ascii_uppercase)


def is_not_blank(text: Column | str) -> Column:
    """Return false for null, empty or space-only strings. The result is never null."""
    return coalesce(trim(text) != "", lit(False))


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Check whether ``pattern`` matches all of ``text``, even a trailing newline (unlike ``$``)."""
    return rlike(text, lit(rf"\A(?:{pattern})\z"))


def words(text: Column | str) -> Column:
    """Split ``text`` into lowercase alphanumeric tokens, ignoring dots (``P.P.O.`` is ``ppo``)."""
    normalized = translate(text, ascii_uppercase + ".", ascii_lowercase)
    return regexp_extract_all(normalized, lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def has_phrase(text: Column | str, phrase: str) -> Column:
    """Check whether the tokens of ``phrase`` appear consecutively in ``text`` (see ``words``)."""
    norm_text, norm_phrase = (
        array_join(words(col), " ") for col in (text, lit(phrase))
    )
    space = lit(" ")
    return concat(space, norm_text, space).contains(concat(space, norm_phrase, space))


def lookup_value(mapping: dict[str, str], key: Column | str) -> Column:
    """Look up ``key`` in a small static mapping, returning null if it is missing."""
    return try_element_at(
        map_from_arrays(lit(list(mapping)), lit(list(mapping.values()))), key
    )
