"""Landing jobs: split index documents into chunk files and compact them into a columnar table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc,
    lit,
    posexplode,
    raise_error,
)

from rateatlas.functions.chunks import CHUNK_SIZE
from rateatlas.operators.skew import first_per_key, union_all
from rateatlas.runtime import cached, materialize
from rateatlas.schemas import INSURER_MONTH
from rateatlas.settings import SMALL_PYTHON_BATCHES, filled_in
from rateatlas.sources.chunks import chunk_path, parse_chunks, write_chunk_files
from rateatlas.sources.dataset import Dataset
from rateatlas.sources.documents import OK, validate_documents, chunk_documents
from rateatlas.sources.files import read_files
from rateatlas.sources.parts import UNREACHABLE
from rateatlas.sources.tables import OBJECT_COLUMNS, SCHEMAS
from rateatlas.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def landing_log(warehouse: Warehouse) -> Dataset:
    """Return the landing log: one row per landed chunk or rejected document, with its status."""
    return warehouse.dataset(
        "landing_log",
        """fetch_id bigint, insurer string, index_file_name string, reporting_month string,
        status string, chunk_name string, chunk_no bigint, first_object_no bigint,
        objects bigint""",
    )


def landed_chunks(warehouse: Warehouse) -> DataFrame:
    return landing_log(warehouse).read().where(col("status") == OK)


def land_documents(
    documents: DataFrame, warehouse: Warehouse, chunk_size: int = CHUNK_SIZE
) -> dict[str, int]:
    """Split unprocessed fetches into chunk files and return reject counts by status.

    A document is landed only if it is fully readable. An interrupted run is safe to retry because
    files already written are detected by name. Unreachable documents are retried and counted in
    every run that fails to reach them.
    """
    log_table = landing_log(warehouse)
    pending_df = documents
    if log_table.exists():
        processed_ids_df = (
            log_table.read()
            .where(col("status") != UNREACHABLE)
            .select("fetch_id")
            .distinct()
        )
        # Materialize the IDs so Spark knows their size and can broadcast them, avoiding a payload shuffle.
        pending_df = documents.join(
            materialize(processed_ids_df), "fetch_id", "left_anti"
        )
    pieces_df, chunks_df, rejected_df = chunk_documents(pending_df, chunk_size)
    write_chunk_files(pieces_df, warehouse, "fetch_id", col("piece_no"), chunks_df)
    reject_counts = dict(rejected_df.groupBy("status").count().collect())
    log_table.append(union_all([chunks_df.withColumn("status", lit(OK)), rejected_df]))
    log.info(
        "Landed documents in %s; rejected %s",
        warehouse.landing,
        reject_counts or "none",
    )
    return reject_counts


def read_landed_objects(warehouse: Warehouse) -> DataFrame:
    """Read objects from the landed chunk files, each with its position in the source document."""
    path = concat(lit(f"{warehouse.landing}/"), chunk_path("fetch_id"))
    files_df = read_files(landed_chunks(warehouse).withColumn("path", path))
    chunks_df = files_df.withColumn("json_text", col("content").cast("string"))
    lineage_cols = ["fetch_id", *INSURER_MONTH, "index_file_name", "chunk_no"]
    corrupt_chunk_error = raise_error(
        concat(lit("A landed chunk is no longer whole: "), "path")
    )
    return (
        parse_chunks(chunks_df, [*lineage_cols, "first_object_no", "path"])
        .select(
            "*",
            posexplode(coalesce("objects", corrupt_chunk_error)).alias("at", "item"),
        )
        .select(
            *lineage_cols,
            (col("first_object_no") + col("at")).alias("object_no"),
            "item.*",
        )
    )


def quarantine(warehouse: Warehouse) -> Dataset:
    """Return the dataset of rejected documents, with their payload or path and failure reason."""
    schema = f"{SCHEMAS['index_documents']}, path string, status string"
    return warehouse.dataset("quarantine", schema)


def audit_intake(documents: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Validate every document, quarantine the failures and return the validation results."""
    with filled_in(warehouse.spark, SMALL_PYTHON_BATCHES):
        validation_df = materialize(validate_documents(documents))
    quarantine_table = quarantine(warehouse)
    failed_df = validation_df.where(col("status") != OK).select("fetch_id", "status")
    failed_df = materialize(quarantine_table.missing(failed_df, ["fetch_id"]))
    quarantine_table.append(
        documents.join(failed_df, "fetch_id").to(quarantine_table.schema)
    )
    return validation_df


def compact_chunks(chunks: DataFrame, warehouse: Warehouse) -> tuple[Dataset, Dataset]:
    """Store the objects from each chunk's latest valid write and record chunks without one."""
    objects_table = warehouse.dataset(
        "compacted_objects",
        f"""insurer string, chunk_name string, element_no int, write_id bigint,
        index_file_name string, {OBJECT_COLUMNS}""",
    )
    unusable_table = warehouse.dataset(
        "unusable_chunks",
        "insurer string, chunk_name string, index_file_name string, landed_at timestamp",
    )
    writes_df = parse_chunks(
        chunks, ["write_id", "insurer", "index_file_name", "chunk_name", "landed_at"]
    ).drop("broken_content")
    is_corrupt = col("objects").isNull()
    order_by = [is_corrupt, desc("landed_at"), desc("write_id")]
    with cached(
        first_per_key(writes_df, ["chunk_name", "insurer"], order_by)
    ) as latest_df:
        exploded_df = latest_df.select("*", posexplode("objects").alias("at", "item"))
        objects_table.replace(
            exploded_df.select("*", "item.*", (col("at") + 1).alias("element_no"))
        )
        unusable_table.replace(latest_df.where(is_corrupt).hint("rebalance"))
    return objects_table, unusable_table
