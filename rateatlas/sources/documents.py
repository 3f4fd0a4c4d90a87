"""Validate, parse and chunk plain or gzipped index documents.

A document is a row with ``fetch_id``, ``insurer``, ``source_url`` and either its bytes in
``payload`` or, if it is too large for a row, the ``path`` of its file. Its parts are parsed
independently. Only one metadata row per part is then shuffled, to determine whether the whole
document is readable and to compute each part's object offset.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    array_size,
    bit_xor,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    from_json,
    least,
    lit,
    max_by,
    pmod,
    posexplode_outer,
    regexp_replace,
    sequence,
    shiftrightunsigned,
    stack,
    to_json,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from rateatlas.functions.chunks import (
    CHUNK_SIZE,
    chunk_name,
    build_chunk_label,
    landing_folder,
)
from rateatlas.functions.months import is_dated, reporting_month
from rateatlas.functions.urls import document_name, file_name, is_gzip
from rateatlas.runtime import materialize, shuffle_partitions
from rateatlas.schemas import TOC_OBJECT_SCHEMA, STRUCTURE_KEY
from rateatlas.settings import SMALL_PYTHON_BATCHES, filled_in
from rateatlas.sources.files import (
    Framing,
    list_files,
    decode_path_segment,
    write_files,
)
from rateatlas.sources.json_text import (
    OUTLINE_SCHEMA,
    cast_json,
    conform_json,
    quote_numbers,
)
from rateatlas.sources.parts import (
    BROKEN,
    EMPTY,
    PART_BYTES,
    UNREACHABLE,
    WRONG_COMPRESSION,
    read_document_parts,
)
from rateatlas.sources.web import RETRY_DELAYS, download_all

NO_STRUCTURE = "no_structure"
READABLE = "readable"
OK = "ok"
# In ascending precedence: a document takes the highest-precedence status of any of its parts.
STATUSES = [NO_STRUCTURE, READABLE, BROKEN, WRONG_COMPRESSION, EMPTY, UNREACHABLE]
FETCH_COLUMNS = ["fetch_id", "insurer", "index_file_name", "reporting_month"]
CHUNK_COLUMNS = ["chunk_name", "chunk_no", "first_object_no", "objects"]


def _fetch_id(*columns: str) -> Column:
    """Build a deterministic ID per document version, so that each version is ingested once."""
    return shiftrightunsigned(xxhash64(*columns), 1).alias("fetch_id")


def _repartition_documents(documents_df: DataFrame) -> DataFrame:
    """Repartition explicitly, because the rows are small but reference large files."""
    return documents_df.repartition(
        shuffle_partitions(documents_df.sparkSession), "fetch_id"
    )


def list_document_files(spark: SparkSession, folder: str) -> DataFrame:
    """List ``<folder>/<insurer>/<document>`` files as documents, without loading their content."""
    files_df = materialize(list_files(spark, folder, "*")).select(
        _fetch_id("path", "modified_at"),
        decode_path_segment(regexp_replace("name", "/[^/]*\\z", "")).alias("insurer"),
        col("path").alias("source_url"),
        col("modified_at").alias("fetched_at"),
        "path",
    )
    return _repartition_documents(files_df)


def download_documents(
    urls_df: DataFrame, pauses: Sequence[float] = RETRY_DELAYS
) -> DataFrame:
    """Eagerly download the document for each row of ``insurer`` and ``source_url``.

    ``pauses`` are the retry delays. A document that is still unreachable has a null ``path``.
    """
    fetches_df = download_all(urls_df, pauses).select(
        _fetch_id("insurer", "source_url", "digest"),
        *("insurer", "source_url", "path", "failure"),
        lit(datetime.now(UTC)).alias("fetched_at"),
    )
    return _repartition_documents(fetches_df)


def with_name_and_month(documents_df: DataFrame) -> DataFrame:
    """Add ``index_file_name`` and ``reporting_month``, both derived from the URL."""
    named_df = documents_df.withColumn("index_file_name", document_name("source_url"))
    return named_df.withColumn("reporting_month", reporting_month("index_file_name"))


def resolve_routes(documents_df: DataFrame) -> DataFrame:
    """Derive each document's file names, compression, reporting month and landing folder."""
    return with_name_and_month(documents_df).select(
        "fetch_id",
        file_name("source_url").alias("base_name"),
        "index_file_name",
        is_gzip("source_url").alias("is_gzip"),
        "reporting_month",
        landing_folder("insurer", "reporting_month").alias("landing_folder"),
    )


@dataclass(frozen=True)
class ParsedDocuments:
    """Materialized parse results that can be queried repeatedly without reparsing.

    ``verdicts`` holds each document's ``status`` and, if it is readable, its ``objects`` count
    and a ``digest`` of its decompressed bytes.
    ``items`` holds each object of a readable document as ``item``, with its position in
    ``object_no`` and the document's object count in ``total``.
    ``spans`` holds the same numbering per part: its first ``object_no`` and its ``objects`` count.
    """

    verdicts: DataFrame
    items: DataFrame
    spans: DataFrame

    def readable(self) -> DataFrame:
        return self.verdicts.where(col("status") == READABLE).drop("status")

    def unreadable(self) -> dict[str, int]:
        """Count unreadable documents by status."""
        failed_df = self.verdicts.where(col("status") != READABLE)
        return dict(failed_df.groupBy("status").count().collect())

    def objects(self) -> DataFrame:
        """Return the items with their fields flattened into columns."""
        return self.items.select("*", "item.*").drop("item", "total")


def _content_as_string() -> Column:
    return col("content").cast("string")


def _document_schema(structure_type: DataType) -> StructType:
    return StructType().add(STRUCTURE_KEY, structure_type)


def _structure_elements() -> Column:
    return col("value")[STRUCTURE_KEY]


def _validate_parts(parsed_df: DataFrame) -> DataFrame:
    json_status = when(_structure_elements().isNull(), NO_STRUCTURE).otherwise(READABLE)
    status = coalesce("fault", when(col("is_json"), json_status).otherwise(BROKEN))
    object_count = array_size(array_compact(_structure_elements()))
    digest = xxhash64("part_no", "content")
    return parsed_df.withColumns(
        {"status": status, "objects": object_count, "digest": digest}
    )


def _overall_status() -> Column:
    return max_by("status", array_position(lit(STATUSES), col("status")))


def _aggregate_statuses(parts_df: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    status = _overall_status()
    return parts_df.groupBy(*group_columns).agg(
        status.alias("status"),
        when(status == READABLE, F.sum("objects")).alias("objects"),
        when(status == READABLE, bit_xor("digest")).alias("digest"),
    )


def _materialize_items(
    parsed_df: DataFrame, keep_columns: Sequence[str], items: Column
) -> DataFrame:
    """Materialize one row per item, indexed within its part by ``at``. Empty parts keep one row."""
    with filled_in(parsed_df.sparkSession, SMALL_PYTHON_BATCHES):
        return materialize(
            _validate_parts(parsed_df).select(
                *keep_columns,
                *("part_no", "is_only_part", "status", "objects", "digest"),
                posexplode_outer(array_compact(items)).alias("at", "item"),
            )
        )


def _one_per_part(items_df: DataFrame) -> DataFrame:
    return items_df.where("at IS NULL OR at = 0").drop("item")


def _build_parsed_documents(
    items_df: DataFrame, parts_df: DataFrame, keep_columns: Sequence[str]
) -> ParsedDocuments:
    join_keys = ["fetch_id", "part_no"]
    document_window = Window.partitionBy("fetch_id")
    offsets_df = parts_df.where("NOT is_only_part").select(
        *join_keys,
        _overall_status().over(document_window).alias("status"),
        (
            F.sum("objects").over(document_window.orderBy("part_no")) - col("objects")
        ).alias("before"),
        F.sum("objects").over(document_window).alias("total"),
    )
    offsets_df = materialize(offsets_df.where(col("status") == READABLE).drop("status"))
    part_offset = when(col("is_only_part"), 0).otherwise(col("before"))

    def add_object_numbers(df: DataFrame, value_column: str) -> DataFrame:
        numbered_df = df.join(offsets_df, join_keys, "left").select(
            *keep_columns,
            (part_offset + col("at") + 1).alias("object_no"),
            coalesce("total", "objects").alias("total"),
            value_column,
        )
        return numbered_df.where("object_no IS NOT NULL")

    return ParsedDocuments(
        _aggregate_statuses(parts_df, keep_columns),
        add_object_numbers(items_df, "item"),
        add_object_numbers(parts_df, "objects"),
    )


def read_documents(
    documents_df: DataFrame,
    keep_columns: Sequence[str] = FETCH_COLUMNS,
    part_bytes: int = PART_BYTES,
) -> ParsedDocuments:
    """Parse documents into the fixed schema.

    ``keep_columns`` must include ``fetch_id`` and ``index_file_name``.
    """
    parts_df = read_document_parts(
        with_name_and_month(documents_df), keep_columns, part_bytes
    )
    parsed_df = conform_json(
        parts_df,
        _content_as_string(),
        _document_schema(ArrayType(TOC_OBJECT_SCHEMA)),
        "index_file_name",
    )
    items_df = _materialize_items(parsed_df, keep_columns, _structure_elements())
    return _build_parsed_documents(items_df, _one_per_part(items_df), keep_columns)


def _parse_outlines(documents_df: DataFrame, part_bytes: int) -> DataFrame:
    parts_df = read_document_parts(
        with_name_and_month(documents_df), FETCH_COLUMNS, part_bytes
    )
    return cast_json(
        parts_df,
        _content_as_string(),
        _document_schema(OUTLINE_SCHEMA),
        "index_file_name",
    )


def _apply_intake_checks(statuses_df: DataFrame) -> DataFrame:
    """Mark readable documents ``ok`` unless they have no objects or no date in the file name."""
    status = (
        when(col("status") != READABLE, col("status"))
        .when(col("objects") == 0, "no_objects")
        .when(~is_dated("index_file_name"), "undated")
        .otherwise(OK)
    )
    return statuses_df.withColumn("status", status).drop("digest")


def validate_documents(
    documents_df: DataFrame, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Return each document's status (``ok`` or a rejection reason) and object count."""
    statuses_df = _aggregate_statuses(
        _validate_parts(_parse_outlines(documents_df, part_bytes)), FETCH_COLUMNS
    )
    return _apply_intake_checks(statuses_df).select(
        "fetch_id", "insurer", "status", "objects"
    )


def _with_chunk_columns(numbered: DataFrame, chunk_size: int) -> DataFrame:
    """Add ``CHUNK_COLUMNS`` and the in-chunk index ``piece_no`` from ``object_no`` and ``total``."""
    object_no = col("object_no")
    piece_no = (object_no - 1) % chunk_size
    chunk_offset = object_no - 1 - piece_no
    object_count = least(col("total") - chunk_offset, lit(chunk_size))
    label = build_chunk_label(chunk_offset + object_count, object_count, chunk_size)
    return numbered.withColumns(
        {
            "chunk_name": chunk_name("index_file_name", label),
            "chunk_no": ceil(object_no / chunk_size),
            "first_object_no": when(object_count > 0, chunk_offset + 1),
            "objects": object_count,
            "piece_no": piece_no,
        }
    )


def _build_chunk_pieces(items_df: DataFrame, chunk_size: int) -> DataFrame:
    object_no = col("object_no")
    total = col("total")
    object_count = col("objects")
    # If a document's last chunk is full, a sentinel row produces the empty closing chunk.
    with_sentinel = stack(lit(2), object_no, "item", object_no + 1, lit(None))
    piece_no = col("piece_no")
    prefix = when(piece_no == 0, "[").otherwise(",")
    suffix = when(piece_no + 1 >= object_count, "]")
    return (
        items_df.select(*FETCH_COLUMNS, total, with_sentinel.alias("object_no", "item"))
        .transform(_with_chunk_columns, chunk_size)
        .where(col("item").isNotNull() | ((object_no > total) & (piece_no == 0)))
        .withColumn("json_text", concat_ws("", prefix, "item", suffix))
        .select(*FETCH_COLUMNS, *CHUNK_COLUMNS, "piece_no", "json_text")
    )


def _list_chunks(spans_df: DataFrame, chunk_size: int) -> DataFrame:
    """Return one row per chunk, derived from the span in which the chunk starts."""
    first_object_no = col("object_no")
    last_object_no = first_object_no + col("objects") - 1
    start = first_object_no + pmod(1 - first_object_no, lit(chunk_size))
    # An empty closing chunk starts immediately after the document's last object.
    end = when(last_object_no < col("total"), last_object_no).otherwise(
        last_object_no + 1
    )
    starts = when(start <= end, sequence(start, end, lit(chunk_size)))
    chunk_starts_df = spans_df.withColumn("object_no", explode(starts))
    return _with_chunk_columns(chunk_starts_df, chunk_size).select(
        *FETCH_COLUMNS, *CHUNK_COLUMNS
    )


def chunk_documents(
    documents_df: DataFrame, chunk_size: int = CHUNK_SIZE, part_bytes: int = PART_BYTES
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the chunks of ``ok`` documents, a chunk listing, and rejected documents with status.

    Each chunk's ``json_text`` is split into one row per object, starting at ``piece_no`` 0, to
    avoid holding a whole chunk in memory. Objects keep all keys, even outside the fixed schema.
    """
    if chunk_size < 1:
        raise ValueError("A chunk must hold at least one object.")
    element_texts = from_json(
        quote_numbers(_content_as_string()), _document_schema(ArrayType(StringType()))
    )[STRUCTURE_KEY]
    object_texts = zip_with(
        _structure_elements(),
        element_texts,
        lambda outline, text: when(outline.isNotNull(), text),
    )
    items_df = _materialize_items(
        _parse_outlines(documents_df, part_bytes), FETCH_COLUMNS, object_texts
    )
    # Only the chunk text needs the objects. Everything else uses one metadata row per part.
    parsed = _build_parsed_documents(
        items_df, materialize(_one_per_part(items_df)), FETCH_COLUMNS
    )
    has_month = col("reporting_month").isNotNull()
    return (
        _build_chunk_pieces(parsed.items.where(has_month), chunk_size),
        _list_chunks(parsed.spans.where(has_month), chunk_size),
        _apply_intake_checks(parsed.verdicts)
        .where(col("status") != OK)
        .drop("objects"),
    )


def write_documents(
    objects_df: DataFrame, folder: str, path: Column, item: Column, order: Column
) -> None:
    """Write one index document per ``path``, streaming out each ``item`` sorted by ``order``.

    The brackets are added at write time, so the objects need not be counted or numbered.
    Identical items with the same ``order`` are deduplicated.
    """
    text = to_json(item, {"ignoreNullFields": "false"})
    framing = Framing(b'{"%s":[' % STRUCTURE_KEY.encode(), b",", b"]}")
    write_files(objects_df, folder, path, text, order, framing, drop_copies=True)
