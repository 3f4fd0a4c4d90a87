"""Incrementally sync documents keyed by URL, with a ledger of every download attempt."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from rateatlas.operators.index import INDEX_KEY, to_index_schema, earliest_document_name
from rateatlas.operators.links import get_file_listings, build_packed_plan_rows
from rateatlas.operators.skew import (
    first_per_key,
    join_skewed,
    with_group_row_number,
    union_all,
)
from rateatlas.runtime import materialize, run_concurrently
from rateatlas.schemas import INSURER_MONTH
from rateatlas.sources.dataset import Dataset
from rateatlas.sources.documents import (
    FETCH_COLUMNS,
    ParsedDocuments,
    read_documents,
    with_name_and_month,
)
from rateatlas.sources.warehouse import PLAN_SCHEMA, Warehouse

DOCUMENT_KEY = ["insurer", "source_url"]
FETCH_ORDER = ["fetched_at", "fetch_id"]
ATTEMPT_KEY = [*DOCUMENT_KEY, *FETCH_ORDER]
UNDATED = "undated"
FAILED = "failed"
NEW = "new"
UNCHANGED = "unchanged"
CHANGED = "changed"


def synced(warehouse: Warehouse) -> Warehouse:
    """Return the warehouse section that ``sync_documents`` writes to."""
    return warehouse.section("synced")


def synced_plans(warehouse: Warehouse) -> Dataset:
    """Return the synced plan dataset, which records the source URL of each row."""
    schema = f"{PLAN_SCHEMA}, source_url string"
    return synced(warehouse).dataset("plan", schema, INSURER_MONTH, ["plan_name"])


def _ledger_dataset(warehouse: Warehouse) -> Dataset:
    return synced(warehouse).dataset(
        "ledger",
        """insurer string, source_url string, fetched_at timestamp, fetch_id bigint,
        reporting_month string, digest bigint, outcome string""",
        ["insurer"],
    )


def _get_latest_attempts(attempts: DataFrame) -> DataFrame:
    return first_per_key(attempts, DOCUMENT_KEY, list(map(desc, FETCH_ORDER)))


def _get_current_versions(attempts: DataFrame) -> DataFrame:
    """Return the latest attempt with new or changed content for each document."""
    return _get_latest_attempts(attempts.where(col("outcome").isin(NEW, CHANGED)))


def _with_outcomes(attempts: DataFrame) -> DataFrame:
    """Add an ``outcome`` column, given each document's full attempt history.

    Only attempts with readable content have a ``digest``.
    """
    readable = materialize(
        with_group_row_number(
            attempts.where("digest is not null"), DOCUMENT_KEY, FETCH_ORDER
        )
    )
    next_row_number = (col("number") + 1).alias("number")
    previous = readable.select(
        *DOCUMENT_KEY, next_row_number, col("digest").alias("previous")
    )
    change_status = when(col("digest") == col("previous"), UNCHANGED).otherwise(CHANGED)
    classified = join_skewed(
        readable, previous, [*DOCUMENT_KEY, "number"], "left"
    ).select(
        *attempts.columns,
        when(isnull("previous"), NEW).otherwise(change_status).alias("outcome"),
    )
    failure_reason = when(isnull("reporting_month"), UNDATED).otherwise(FAILED)
    return classified.union(
        attempts.where("digest is null").withColumn("outcome", failure_reason)
    )


def _load_documents(
    attempts: DataFrame,
    parsed: ParsedDocuments,
    warehouse: Warehouse,
    processed_at: datetime,
) -> None:
    """Upsert the documents fetched by ``attempts`` and rebuild the index for the affected months."""
    section = synced(warehouse)
    plans = synced_plans(warehouse)
    files = section.dataset(
        "files",
        """insurer string, reporting_month string, source_url string, index_file_name string,
        landed_at timestamp, url string""",
        INSURER_MONTH,
    )
    objects = parsed.objects().join(
        attempts.select("fetch_id"), "fetch_id", "left_semi"
    )
    listings = get_file_listings(objects.withColumnRenamed("fetched_at", "landed_at"))
    run_concurrently(
        warehouse.spark,
        lambda: plans.upsert(build_packed_plan_rows(objects), DOCUMENT_KEY, attempts),
        lambda: files.upsert(
            listings.select(*files.schema.names).distinct(), DOCUMENT_KEY, attempts
        ),
    )
    partitions = files.partitions_of(attempts)
    urls = files.read(partitions).groupBy(*INDEX_KEY).agg(earliest_document_name())
    section.index().replace(
        to_index_schema(urls.withColumn("date_index_processed", lit(processed_at))),
        partitions,
    )


def sync_documents(
    documents: DataFrame, warehouse: Warehouse, processed_at: datetime
) -> None:
    """Record download attempts in the ledger and load new or changed documents.

    Unchanged content is not reloaded, and a failed attempt leaves existing rows in place.
    Attempts already in the ledger are skipped, so an interrupted run can be retried safely.
    """
    ledger = _ledger_dataset(warehouse)
    unprocessed = with_name_and_month(ledger.missing(documents, ATTEMPT_KEY))
    parsed = read_documents(
        unprocessed.where("reporting_month is not null"),
        [*FETCH_COLUMNS, "source_url", "fetched_at"],
    )
    columns = [*ATTEMPT_KEY, "reporting_month", "digest"]
    incoming = union_all(
        [parsed.verdicts, unprocessed.where("reporting_month is null")]
    )
    incoming = materialize(incoming.select(*columns))
    existing = ledger.matching(incoming, DOCUMENT_KEY).select(*columns)
    classified = materialize(_with_outcomes(incoming.union(existing)))
    to_load = materialize(
        _get_current_versions(classified).join(
            incoming.select(*ATTEMPT_KEY), ATTEMPT_KEY, "left_semi"
        )
    )
    if not to_load.isEmpty():
        _load_documents(to_load, parsed, warehouse, processed_at)
    # Update the ledger last so that attempts from an interrupted run are reprocessed on the next run.
    ledger.upsert(classified, ATTEMPT_KEY)


def get_urls_to_retry(warehouse: Warehouse) -> DataFrame:
    """Return the latest attempt for each document if that attempt failed."""
    return (
        _get_latest_attempts(_ledger_dataset(warehouse).read())
        .where(col("outcome") == FAILED)
        .select(*ATTEMPT_KEY)
    )


def build_sync_report(warehouse: Warehouse) -> DataFrame:
    """Report each attempt's outcome, count of currently stored plan rows and retry flag."""
    attempts = _ledger_dataset(warehouse).read()
    plan_counts = (
        synced_plans(warehouse)
        .read()
        .groupBy(*DOCUMENT_KEY)
        .agg(count("*").alias("plan_rows"))
    )
    counts_by_attempt = (
        _get_current_versions(attempts)
        .select(*ATTEMPT_KEY)
        .join(plan_counts, DOCUMENT_KEY)
    )
    pending_retries = get_urls_to_retry(warehouse).withColumn("is_due", lit(True))
    return (
        attempts.join(counts_by_attempt, ATTEMPT_KEY, "left")
        .join(pending_retries, ATTEMPT_KEY, "left")
        .select(
            "fetch_id",
            *DOCUMENT_KEY,
            "outcome",
            zeroifnull("plan_rows").alias("plan_rows"),
            isnotnull("is_due").alias("needs_retry"),
        )
    )
