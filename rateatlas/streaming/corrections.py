"""Streams in which a newer object supersedes the earlier one at the same document position."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rateatlas.jobs.datasets import Delivery, rebuild_datasets
from rateatlas.jobs.upserts import current_objects, upsert_objects
from rateatlas.operators.index import INDEX_KEY
from rateatlas.operators.links import (
    PLAN_ROW_FIELDS,
    filter_dated,
    get_files_with_plans,
)
from rateatlas.runtime import cached
from rateatlas.schemas import DOCUMENT_KEY, INSURER_MONTH
from rateatlas.sources.dataset import Dataset
from rateatlas.sources.warehouse import Warehouse
from rateatlas.streaming.runner import (
    AVAILABLE_NOW,
    TriggerInterval,
    run_stream,
    prune_columns,
)

URL_COLUMNS = (
    "insurer string, reporting_month string, url string, network_file_name string"
)


def stream_current_objects(
    objects: DataFrame, warehouse: Warehouse, pace: TriggerInterval = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert each micro-batch into the current objects table."""

    def load_batch(batch_df: DataFrame, _: str) -> None:
        upsert_objects(batch_df, warehouse)

    return run_stream(objects, "current_objects", warehouse, pace, load_batch)


def corrected(warehouse: Warehouse) -> Warehouse:
    """Return the warehouse section where ``stream_corrected_datasets`` writes its index and plan."""
    return warehouse.section("corrected")


def withdrawn_urls(warehouse: Warehouse) -> Dataset:
    """Return the dataset of URLs linked only by superseded objects, per insurer and month."""
    return corrected(warehouse).dataset("withdrawn_urls", URL_COLUMNS, INSURER_MONTH)


def stream_corrected_datasets(
    objects: DataFrame,
    warehouse: Warehouse,
    processed_at: datetime,
    pace: TriggerInterval = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain index and plan datasets from current objects only, and track withdrawn URLs.

    Each batch rebuilds the affected insurer-month partitions. Every step is idempotent, so replays
    are safe. This is best suited to trigger intervals of minutes rather than seconds.
    """
    section = corrected(warehouse)
    url_history = section.dataset("linked_urls", URL_COLUMNS, INSURER_MONTH)

    def load_batch(batch_df: DataFrame, load_id: str) -> None:
        partitions = upsert_objects(batch_df, section)
        urls = (
            get_files_with_plans(batch_df, "plan_id")
            .select(*url_history.schema.names)
            .distinct()
        )
        url_history.append(url_history.missing(urls, INDEX_KEY, partitions), load_id)
        current_df = current_objects(section).read(partitions)
        # Sizing and writing the two datasets takes several passes, so cache to scan only once.
        with cached(
            prune_columns(current_df, [*DOCUMENT_KEY, "landed_at"], *PLAN_ROW_FIELDS)
        ) as pruned_df:
            rebuild_datasets(Delivery.of(pruned_df), section, processed_at)
        withdrawn_df = section.index().missing(
            url_history.read(partitions), INDEX_KEY, partitions
        )
        withdrawn_urls(warehouse).replace(withdrawn_df, partitions)

    return run_stream(filter_dated(objects), "corrected", warehouse, pace, load_batch)
