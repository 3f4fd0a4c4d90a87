"""Column expressions for parsing document and rate file URLs. All of them propagate nulls."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    endswith,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substr,
    substring_index,
    timestamp_seconds,
    trim,
    unix_seconds,
    url_decode,
    when,
)

from rateatlas.functions.text import ascii_lower, ascii_upper


def file_name(url: Column | str) -> Column:
    """Return the text after the last ``/`` (the whole URL if none), keeping any query string."""
    return substring_index(url, "/", -1)


def document_name(url: Column | str) -> Column:
    """Return the file name up to its first dot."""
    return substring_index(file_name(url), ".", 1)


def is_gzip(url: Column | str) -> Column:
    """Check whether the URL ends with ``.gz``."""
    return endswith(url, lit(".gz"))


def address(url: Column | str) -> Column:
    """Strip the query string and fragment, which hold the signature of a signed URL."""
    return substring_index(substring_index(url, "?", 1), "#", 1)


def bare_file_name(url: Column | str) -> Column:
    """Return the file name without the query string or fragment."""
    return file_name(address(url))


def file_stem(url: Column | str) -> Column:
    """Strip dates from the bare file name so that it is stable across months."""
    return regexp_replace(bare_file_name(url), r"\d{4}-\d{2}(?:-\d{2})?", "")


def canonical_url(url: Column | str) -> Column:
    """Trim the URL, strip its query string and fragment, and lowercase its scheme and host."""
    base_url = address(trim(url))
    origin = regexp_extract(base_url, r"(?s)\A.*?://[^/]*", 0)
    return concat(ascii_lower(origin), substr(base_url, length(origin) + 1))


def _extract_query_param(url: Column | str, name: str, value_pattern: str) -> Column:
    """Extract a query parameter's value using name and value regexes; empty if no match."""
    return regexp_extract(url, rf"[?&]{name}=({value_pattern})(?:[&# ]|\z)", 1)


def expires_at(url: Column | str) -> Column:
    """Return the expiry timestamp of a signed URL, or null if it specifies none.

    Object stores encode expiry in one of three ways: as epoch seconds in ``Expires``, as a signing
    time plus a TTL (``X-Amz-`` and ``X-Goog-``), or as a UTC timestamp in ``se``.
    """
    epoch_seconds = _extract_query_param(url, "Expires", r"\d{1,11}").try_cast("bigint")
    signed_at = _extract_query_param(url, "X-(?:Amz|Goog)-Date", r"2\d{7}T\d{6}Z")
    ttl_seconds = _extract_query_param(
        url, "X-(?:Amz|Goog)-Expires", r"\d{1,9}"
    ).try_cast("bigint")
    encoded_expiry = _extract_query_param(
        url, "se", r"2\d{3}-\d\d-\d\dT\d\d(?:(?::|%3[Aa])\d\d){2}Z"
    )
    signed_at_iso = regexp_replace(
        signed_at, r"(\d\d)(\d\d)T(\d\d)(\d\d)", "-$1-$2T$3:$4:"
    )
    return coalesce(
        timestamp_seconds(epoch_seconds),
        timestamp_seconds(
            unix_seconds(signed_at_iso.try_cast("timestamp")) + ttl_seconds
        ),
        url_decode(encoded_expiry).try_cast("timestamp"),
    )


def name_tokens(url: Column | str) -> Column:
    """Split the bare file name into uppercase ASCII alphanumeric tokens."""
    return regexp_extract_all(ascii_upper(bare_file_name(url)), lit("[A-Z0-9]+"), 0)


def first_piece(name: Column | str) -> Column:
    """Return the first ``_``-delimited segment of a file name, which may be a state code."""
    return substring_index(name, "_", 1)


def third_piece(name: Column | str) -> Column:
    """Return the third segment, which may also be a state code, or null if there is none."""
    prefix = substring_index(name, "_", 3)
    return when(
        prefix != substring_index(name, "_", 2), substring_index(prefix, "_", -1)
    )


def state_candidates(name: Column | str) -> Column:
    """Return the first and third segments as an array. The third is null if they are equal."""
    return array(first_piece(name), nullif(third_piece(name), first_piece(name)))


def matches_state(name: Column | str, state: str) -> Column:
    """Check whether the first or third segment of the file name equals ``state``."""
    return (first_piece(name) == state) | (third_piece(name) == state)
