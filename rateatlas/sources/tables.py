"""Readers for input tables, each a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from rateatlas.schemas import TOC_OBJECT_SCHEMA

OBJECT_COLUMNS = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in TOC_OBJECT_SCHEMA
)

SCHEMAS = {
    # One row per delivery of a landed object. Rows with the same object_id are duplicates.
    "toc_objects": f"""object_id bigint, insurer string, index_file_name string,
        object_no bigint, landed_at timestamp, {OBJECT_COLUMNS}""",
    # One row per document download, with the raw payload: uncompressed, gzip or corrupt.
    "index_documents": """fetch_id bigint, insurer string, source_url string,
        fetched_at timestamp, payload binary""",
    # One row per chunk file write, with its content. The same chunk name may be rewritten.
    "landed_chunks": """write_id bigint, insurer string, index_file_name string,
        chunk_name string, landed_at timestamp, json_text string""",
    # Index rows appended by previous runs, including duplicates.
    "stored_index": """insurer string, reporting_month string, index_file_name string,
        date_index_processed timestamp, url string""",
    # Manually assigned plan types for plan names. Labels may be null or conflicting.
    "plan_labels": "label_id bigint, plan_name string, plan_type string, labelled_at timestamp",
    "insurers": "insurer string, display_name string, is_active boolean",
    "state_codes": "state_code string, service_zone string",
    # Saved lookup requests. A null insurer or month matches any value.
    "lookup_requests": """request_id bigint, state_code string, plan_text string,
        insurer string, reporting_month string""",
}

# Process a backlog in micro-batches of this size, so that a failure reprocesses only one batch.
BYTES_PER_BATCH = 256 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``toc_objects``, which has one row per delivery of a landed object."""
    return read_table(spark, data_dir, "toc_objects")


def file_stream(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a file stream reader that limits batches by file count if given, otherwise by size."""
    # By default Spark skips new files with week-old timestamps, which copied files may have.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch is None:
        return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    return reader.option("maxFilesPerTrigger", files_per_batch)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the table as a stream that picks up new files in its directory."""
    # A file source accepts a single file only through a glob, which also matches a directory.
    path = f"{data_dir}/{name}.{{parquet}}"
    return file_stream(spark, files_per_batch).schema(SCHEMAS[name]).parquet(path)
