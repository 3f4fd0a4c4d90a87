"""Split documents into parts of a few megabytes that Spark can parse in parallel.

Gzip is not splittable, so each document must be decompressed by a single task. That task does no
JSON parsing and holds one part in memory at a time. Each part is a standalone JSON document.
Together the parts contain the document's objects in order, and they are all valid if and only if
the document is. Most documents fit in a single part and pass through unchanged.

If ``STRUCTURE_KEY`` is duplicated at the top level, only the first array value is used.
"""

import gzip
import re
import zlib
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import ior
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from rateatlas.functions.urls import is_gzip
from rateatlas.schemas import STRUCTURE_KEY
from rateatlas.sources.files import open_file
from rateatlas.sources.json_text import any_spelling
from rateatlas.tasks import batch_by_size, map_batches

EMPTY = "empty"
WRONG_COMPRESSION = "wrong_compression"
BROKEN = "broken"
UNREACHABLE = "unreachable"
GZIP_MAGIC = b"\x1f\x8b"
PART_BYTES = 4 * 2**20
READ_BYTES = 64 * 2**10
# Maximum size in bytes of a single value in a Spark row.
LONGEST_VALUE = 2**31 - 2**10
PART_COLUMNS = "part_no bigint, is_only_part boolean, fault string, content binary"

ESCAPE_PATTERN = re.compile(rb"\\.")
STRUCTURE_PATTERN = re.compile(
    rb'[{,]\s*+("%s")\s*+:\s*+(\[?)' % any_spelling(STRUCTURE_KEY).encode()
)
STRUCTURAL_CHARS = b'"[]{},'
# Delimiter count of the empty array that may start a part. A split must come after these tokens.
LOOKBEHIND_TOKENS = 3
DEPTH_DELTAS = np.array(
    [(byte in b"[{") - (byte in b"]}") for byte in range(256)], np.int8
)


def _scan_delimiters(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and nesting depth deltas of brackets and commas outside strings."""
    unescaped = np.frombuffer(ESCAPE_PATTERN.sub(b"__", text), np.uint8)
    offsets = np.flatnonzero(
        reduce(ior, (unescaped == char for char in STRUCTURAL_CHARS))
    )
    tokens = unescaped[offsets]
    is_quote = tokens == ord('"')
    unquoted = np.flatnonzero(~(is_quote | np.logical_xor.accumulate(is_quote)))
    return offsets[unquoted], DEPTH_DELTAS[tokens[unquoted]]


def _unclosed_value_prefixes(
    text: bytes, offsets: np.ndarray, deltas: np.ndarray
) -> list[bytes]:
    """Return the prefixes, such as ``"key": [``, of values still open after all ``deltas``."""
    depths = deltas.cumsum()
    is_unclosed = (deltas > 0) & (depths == np.minimum.accumulate(depths[::-1])[::-1])
    return [
        text[offsets[i - 1] + 1 if i else 0 : offsets[i] + 1]
        for i in is_unclosed.nonzero()[0]
    ]


def _find_structure_keys(
    text: bytes, top_level: np.ndarray
) -> tuple[list[re.Match], re.Match | None]:
    """Return all top-level ``STRUCTURE_KEY`` matches and the first one with an array value."""
    members = list(
        filter(None, (STRUCTURE_PATTERN.match(text, offset) for offset in top_level))
    )
    return members, next((member for member in members if member[2]), None)


def _mask_duplicate_structure_keys(part: bytes) -> bytes:
    """Replace duplicate top-level occurrences of ``STRUCTURE_KEY`` with an empty key."""
    if part.count(STRUCTURE_KEY.encode()) < 2 and b"\\u00" not in part:
        return part
    offsets, deltas = _scan_delimiters(part)
    members, first_array = _find_structure_keys(part, offsets[deltas.cumsum() == 1])
    for member in reversed(members):
        if member is not first_array:
            part = part[: member.start(1)] + b'""' + part[member.end(1) :]
    return part


def _split_part(text: bytes) -> tuple[bytes | None, bytes]:
    """Split at the last comma outside any TOC object; return a complete part and the remainder.

    Both sides keep the comma next to a placeholder, so an extra comma still invalidates one side.
    """
    offsets, deltas = _scan_delimiters(text)
    depths = deltas.cumsum()
    commas = np.flatnonzero((deltas == 0) & (depths > 0))
    # TOC objects start at depth 3. A comma that deep is a valid split only under a different key.
    for split_idx in [*commas[depths[commas] <= 2][-1:], *commas[-1:]]:
        prefixes = _unclosed_value_prefixes(text, offsets, deltas[:split_idx])
        key = b"".join(prefixes[1:2])
        within_object = len(prefixes) > 2 and (
            STRUCTURE_KEY.encode() in key or b"\\" in key
        )
        if split_idx > len(prefixes) + LOOKBEHIND_TOKENS and not within_object:
            suffix = b"".join(
                b"]" if prefix.endswith(b"[") else b"}" for prefix in reversed(prefixes)
            )
            placeholder = b"null" if suffix.startswith(b"]") else b'"":null'
            offset = offsets[split_idx]
            top_level = offsets[: split_idx + 1][depths[: split_idx + 1] == 1]
            if (
                first_array := _find_structure_keys(text, top_level[:-1])[1]
            ) and first_array.end() <= top_level[-1]:
                # The structure array has ended. An empty one makes the next part ignore duplicates.
                prefixes.insert(1, b'"%s":[],' % STRUCTURE_KEY.encode())
            return text[: offset + 1] + placeholder + suffix, b"".join(
                [*prefixes, placeholder, text[offset:]]
            )
    return None, text


def _read_prefix(stream: BinaryIO, size: int) -> bytes:
    if not stream.seekable():
        return stream.peek(size)[:size]
    prefix = stream.read(size)
    stream.seek(0)
    return prefix


def _read(stream: BinaryIO, size: int) -> bytes:
    """Read ``size`` bytes in small blocks, or fewer at the end of the stream.

    Each read allocates the full requested size. Requesting a whole part for every small document
    would fragment the heap, and memory usage would grow with the number of documents.
    """
    blocks = []
    while size and (block := stream.read(min(size, READ_BYTES))):
        blocks.append(block)
        size -= len(block)
    return b"".join(blocks)


def split_document(
    stream: BinaryIO, zipped: bool, part_bytes: int = PART_BYTES
) -> Iterator[tuple]:
    """Yield ``PART_COLUMNS`` rows for one document. Only the last row can report a fault."""
    magic = _read_prefix(stream, len(GZIP_MAGIC))
    if not magic or (magic == GZIP_MAGIC) != zipped:
        yield 0, True, WRONG_COMPRESSION if magic else EMPTY, None
        return
    reader = gzip.GzipFile(fileobj=stream, mode="rb") if zipped else stream
    part_no = 0
    try:
        buffer = _read(reader, part_bytes)
        # Increase the read size within a large object to avoid rescanning it for every block.
        while block := _read(
            reader, max(part_bytes, min(len(buffer) // 2, LONGEST_VALUE // 8))
        ):
            part, buffer = _split_part(buffer)
            buffer += block
            if len(buffer) > LONGEST_VALUE:
                raise OverflowError(
                    "an object is too long for a Spark row, or never ends"
                )
            if part:
                yield part_no, False, None, _mask_duplicate_structure_keys(part)
                part_no += 1
    except (EOFError, zlib.error, gzip.BadGzipFile):
        yield part_no, part_no == 0, BROKEN, None
    else:
        yield part_no, part_no == 0, None, _mask_duplicate_structure_keys(buffer)


def _iter_batch_parts(
    batch: pa.RecordBatch, part_bytes: int
) -> Iterator[tuple[int, tuple]]:
    is_path = pa.types.is_string(batch["source"].type)
    for row_idx, (source, zipped) in enumerate(
        zip(batch["source"], batch["zipped"].to_pylist())
    ):
        if not source.is_valid:
            yield row_idx, (0, True, UNREACHABLE if is_path else EMPTY, None)
            continue
        stream = (
            open_file(source.as_py())
            if is_path
            else pa.BufferReader(source.as_buffer())
        )
        with stream:
            try:
                yield from (
                    (row_idx, part)
                    for part in split_document(stream, zipped, part_bytes)
                )
            except OverflowError as exc:
                raise OverflowError(f"In {batch['name'][row_idx]}, {exc}.") from None


def read_document_parts(
    documents: DataFrame, keep_cols: Sequence[str], part_bytes: int = PART_BYTES
) -> DataFrame:
    """Return one row per part with its document's ``keep_cols``, rebalanced across partitions."""
    part_schema = StructType.fromDDL(PART_COLUMNS)
    part_type = to_arrow_type(part_schema)
    schema = StructType([*documents.select(*keep_cols).schema, *part_schema])
    keep_cols, column_names = list(keep_cols), schema.names

    def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for group in batch_by_size(
            _iter_batch_parts(batch, part_bytes), lambda item: len(item[1][-1] or b"")
        ):
            row_indices, parts = zip(*group)
            passthrough_cols = batch.select(keep_cols).take(list(row_indices)).columns
            yield pa.record_batch(
                passthrough_cols + pa.array(parts, part_type).flatten(), column_names
            )

    source = documents["payload" if "payload" in documents.columns else "path"]
    url = col("source_url")
    source_cols = (
        source.alias("source"),
        is_gzip(url).alias("zipped"),
        url.alias("name"),
    )
    input_df = documents.select(*keep_cols, *source_cols)
    return map_batches(input_df, split_batch, schema).hint(
        "rebalance", "fetch_id", "part_no"
    )
