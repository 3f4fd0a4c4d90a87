"""Read and write chunk files: small JSON arrays of objects in a landing folder.

Chunks are stored at ``<landing>/<insurer>/<MM-YYYY>/report_objs/<write id>~<chunk name>``. The
write ID distinguishes the chunks of a refetched document; files without one can also be read.

Streams never list the landing folder, which may hold millions of files. They read its manifest
instead, to which a path is added once the file is fully written.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    concat,
    inline,
    isnull,
    lit,
    regexp_extract,
    replace,
    when,
)
from pyspark.sql.types import ArrayType

from rateatlas.functions.chunks import (
    LANDING_FOLDER,
    extract_document_name,
    extract_chunk_label,
    chunk_name,
    landing_folder,
)
from rateatlas.functions.months import month_folder
from rateatlas.runtime import cached
from rateatlas.schemas import TOC_OBJECT_SCHEMA
from rateatlas.sources.files import (
    CONTINUATION,
    list_files,
    path_segment,
    read_files,
    decode_path_segment,
    write_files,
)
from rateatlas.sources.json_text import OUTLINE_SCHEMA, cast_json, conform_json
from rateatlas.sources.tables import file_stream
from rateatlas.sources.warehouse import Warehouse

# Maximum number of manifest files per micro-batch when processing a backlog.
MANIFEST_FILES_PER_BATCH = 100
CHUNK_PATH_PATTERN = rf"([^/]+)/[^/]+/{LANDING_FOLDER}/(?:(-?\d+)~)?([^/]+)\z"


def chunk_path(write_id_column: str) -> Column:
    """Build each chunk's path relative to the landing folder."""
    return concat(
        landing_folder(path_segment("insurer"), month_folder("index_file_name")),
        lit("/"),
        col(write_id_column).cast("string"),
        lit("~"),
        path_segment(chunk_name("index_file_name", extract_chunk_label("chunk_name"))),
    )


def add_to_manifest(files_df: DataFrame, warehouse: Warehouse) -> None:
    """Append each ``path`` not yet in the manifest. ``files_df`` must already be deduplicated."""
    manifest = warehouse.manifest()
    with cached(
        manifest.missing(files_df.select("path"), ["path"], [()])
    ) as new_paths_df:
        if not new_paths_df.isEmpty():
            # Rebalance: caching preserves empty partitions, and an empty file would waste a batch.
            manifest.append(new_paths_df.hint("rebalance"))


def find_chunk_files(
    warehouse: Warehouse, landing_path: str | None = None, only: str = "*"
) -> DataFrame:
    """List the chunk files in a landing folder.

    Pass the result to ``add_to_manifest`` to register files written by another tool.
    ``only`` limits the listing to matching folders, such as ``acme/01-2025`` or ``*/01-2025``.
    """
    files_df = list_files(warehouse.spark, landing_path or warehouse.landing, only)
    is_chunk = replace("path", lit(CONTINUATION)).rlike(CHUNK_PATH_PATTERN)
    return files_df.where(is_chunk & col("path").endswith(".json"))


def write_chunk_files(
    chunks_df: DataFrame,
    warehouse: Warehouse,
    write_id_column: str = "write_id",
    order: Column | None = None,
    listing_df: DataFrame | None = None,
) -> None:
    """Write each chunk's ``json_text`` to its insurer and month folder, and update the manifest.

    If a zero-based ``order`` is given, a chunk's text may span several rows. Pass ``listing_df``,
    with one row per chunk, to update the manifest without reading the text again.
    """
    write_files(
        chunks_df,
        warehouse.landing,
        chunk_path(write_id_column),
        col("json_text"),
        order,
    )
    path = concat(lit(f"{warehouse.landing}/"), chunk_path(write_id_column)).alias(
        "path"
    )
    if listing_df is None:
        listing_df = chunks_df if order is None else chunks_df.where(order == 0)
    add_to_manifest(listing_df.select(path), warehouse)


def _load_chunks(files_df: DataFrame) -> DataFrame:
    path = replace("path", lit(CONTINUATION))
    insurer, write_id, name = (
        regexp_extract(path, CHUNK_PATH_PATTERN, group) for group in (1, 2, 3)
    )
    return read_files(files_df).select(
        write_id.try_cast("bigint").alias("write_id"),
        decode_path_segment(insurer).alias("insurer"),
        extract_document_name(decode_path_segment(name)).alias("index_file_name"),
        decode_path_segment(name).alias("chunk_name"),
        col("modified_at").alias("landed_at"),
        col("content").cast("string").alias("json_text"),
    )


def read_chunk_files(warehouse: Warehouse) -> DataFrame:
    """Return one row per chunk file in the manifest, using the ``landed_chunks`` schema."""
    return _load_chunks(warehouse.manifest().read())


def stream_chunk_files(
    warehouse: Warehouse, manifest_files_per_batch: int = MANIFEST_FILES_PER_BATCH
) -> DataFrame:
    """Return the streaming equivalent of ``read_chunk_files``."""
    manifest = warehouse.manifest()
    # Use a glob pattern so that the stream can start before the folder exists.
    parent, _, name = manifest.path.rpartition("/")
    reader = file_stream(warehouse.spark, manifest_files_per_batch).schema(
        manifest.schema
    )
    return _load_chunks(reader.parquet(f"{parent}/{{{name}}}"))


def parse_chunks(chunks_df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Parse each chunk into an ``objects`` array that conforms to the fixed schema.

    If the text is not a single complete JSON array, ``objects`` is null and the raw text is kept
    in ``broken_content``.
    """
    text = col("json_text")
    return conform_json(
        chunks_df, text, ArrayType(TOC_OBJECT_SCHEMA), "chunk_name"
    ).select(
        *keep_columns,
        array_compact("value").alias("objects"),
        when(isnull("value"), text.cast("binary")).alias("broken_content"),
    )


def explode_chunk_objects(parsed_df: DataFrame) -> DataFrame:
    """Explode valid chunks into one row per object."""
    return parsed_df.select("*", inline("objects")).drop("objects", "broken_content")


def count_chunk_elements(
    chunks_df: DataFrame, keep_columns: Sequence[Column | str]
) -> DataFrame:
    """Count the ``elements`` in each chunk; null if it is not a single complete JSON array."""
    outlines_df = cast_json(chunks_df, col("json_text"), OUTLINE_SCHEMA, "chunk_name")
    return outlines_df.select(
        *keep_columns, array_size("value").cast("bigint").alias("elements")
    )
