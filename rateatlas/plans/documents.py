"""Queries on fetched documents (``index_documents``)."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from rateatlas.jobs.ingest import dataset_sizes, ingest
from rateatlas.jobs.insurers import load_insurers, plans_with_lineage
from rateatlas.jobs.landing import audit_intake, land_documents, landed_chunks
from rateatlas.jobs.sync import sync_documents, build_sync_report
from rateatlas.operators.history import diff_refetches
from rateatlas.operators.lookup import DEFAULT_PLAN_TEXT, DEFAULT_STATE
from rateatlas.plans.sql import DATE_PATTERN, url_file_name
from rateatlas.schemas import INSURER_MONTH, OBJECT_FIELDS
from rateatlas.sources.documents import read_documents, resolve_routes
from rateatlas.sources.tables import read_table
from rateatlas.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def documents_to_datasets(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    state: str = DEFAULT_STATE,
    plan_text: str = DEFAULT_PLAN_TEXT,
) -> DataFrame:
    """Ingest documents into the index, plan and result datasets and return their row counts."""
    warehouse = Warehouse(spark, root)
    ingest(read_table(spark, data_dir, "index_documents"), warehouse, state, plan_text)
    return dataset_sizes(warehouse, state, plan_text)


def land_index_documents(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Split documents into chunk files for streaming ingestion and list the chunks."""
    warehouse = Warehouse(spark, root)
    land_documents(read_table(spark, data_dir, "index_documents"), warehouse)
    return landed_chunks(warehouse).select(
        "fetch_id", "chunk_name", *INSURER_MONTH, "first_object_no", "objects"
    )


def read_index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every readable document into numbered objects with the fixed schema."""
    read_result = read_documents(read_table(spark, data_dir, "index_documents"))
    if log.isEnabledFor(logging.INFO):
        log.info("Unreadable documents: %s", read_result.unreadable() or "none")
    return read_result.objects().select(
        "fetch_id", "object_no", "insurer", *OBJECT_FIELDS
    )


def document_intake_audit(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Validate each fetch for landing, quarantining invalid fetches and reporting the reason."""
    return audit_intake(
        read_table(spark, data_dir, "index_documents"), Warehouse(spark, root)
    )


def load_listed_insurers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load each active insurer's documents from their latest readable fetch; return plan rows."""
    warehouse = Warehouse(spark, root)
    documents = read_table(spark, data_dir, "index_documents")
    load_insurers(
        documents, read_table(spark, data_dir, "insurers"), warehouse, datetime.now(UTC)
    )
    return plans_with_lineage(warehouse).read()


def sync_document_urls(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Process each fetch as a download attempt for its URL and report its changes or failure."""
    warehouse = Warehouse(spark, root)
    sync_documents(
        read_table(spark, data_dir, "index_documents"), warehouse, datetime.now(UTC)
    )
    return build_sync_report(warehouse)


def refetch_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the changes in each document refetch so that unchanged ones can be skipped."""
    return diff_refetches(read_table(spark, data_dir, "index_documents"))


def route_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each document's name, month, compression and landing folder from its URL."""
    return resolve_routes(read_table(spark, data_dir, "index_documents"))


ROUTE_DOCUMENTS_SQL = f"""
WITH named AS (
    SELECT *, {url_file_name("source_url")} AS base_name,
        string_split(base_name, '.')[1] AS index_file_name,
        nullif(regexp_extract(index_file_name, '{DATE_PATTERN}'), '') AS day
    FROM index_documents
)
SELECT fetch_id, base_name, index_file_name, ends_with(source_url, '.gz') AS is_gzip,
    day[6:7] || '-' || day[1:4] AS reporting_month,
    insurer || '/' || reporting_month || '/report_objs' AS landing_folder
FROM named
"""
