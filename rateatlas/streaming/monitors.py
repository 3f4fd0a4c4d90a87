"""Streams that maintain landing metrics, exact even with late or duplicate rows.

The aggregates live in Spark's state store. Each micro-batch upserts the changed ones into a
dataset, rewriting only the affected partitions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    lag,
    lit,
    posexplode,
    sort_array,
    struct,
    unix_micros,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from rateatlas.functions.chunks import (
    CHUNK_SIZE,
    extract_chunk_label,
    is_final_chunk,
    parse_label_number,
)
from rateatlas.functions.months import month_folder
from rateatlas.functions.objects import URLS, link_count, plan_count
from rateatlas.operators.links import filter_dated
from rateatlas.schemas import DOCUMENT_KEY, INSURER_MONTH
from rateatlas.sources.chunks import count_chunk_elements
from rateatlas.sources.dataset import Dataset
from rateatlas.sources.warehouse import Warehouse
from rateatlas.streaming.runner import AVAILABLE_NOW, TriggerInterval, run_stream

SESSION_GAP_MINUTES = 30


def _stream_upserts(
    metrics_df: DataFrame,
    dataset: Dataset,
    key: list[str],
    warehouse: Warehouse,
    pace: TriggerInterval,
) -> StreamingQuery:
    def upsert_batch(batch_df: DataFrame, _: str) -> None:
        dataset.upsert(batch_df.drop("batch_id"), key)

    return run_stream(metrics_df, dataset.name, warehouse, pace, upsert_batch, "update")


def landing_rate(warehouse: Warehouse) -> Dataset:
    return warehouse.dataset(
        "landing_rate",
        "insurer string, hour_start timestamp, objects bigint, links bigint, empty_objects bigint",
        ["insurer"],
    )


def stream_rate(
    objects: DataFrame, warehouse: Warehouse, pace: TriggerInterval = AVAILABLE_NOW
) -> StreamingQuery:
    """Count objects and their links per insurer and UTC hour of landing."""
    projected_df = objects.select(
        "object_id", "insurer", "landed_at", link_count().alias("links")
    )
    hourly_df = (
        projected_df.dropDuplicates(["object_id"])
        .groupBy("insurer", window("landed_at", "1 hour"))
        .agg(
            count("*").alias("objects"),
            F.sum("links").alias("links"),
            count_if(col("links") == 0).alias("empty_objects"),
        )
        .withColumn("hour_start", col("window.start"))
    )
    return _stream_upserts(
        hourly_df, landing_rate(warehouse), ["insurer", "hour_start"], warehouse, pace
    )


def file_usage(warehouse: Warehouse) -> Dataset:
    return warehouse.dataset(
        "file_usage",
        """insurer string, reporting_month string, url string, objects bigint, links bigint,
        first_landed_at timestamp, last_landed_at timestamp""",
        INSURER_MONTH,
    )


def stream_usage(
    objects: DataFrame, warehouse: Warehouse, pace: TriggerInterval = AVAILABLE_NOW
) -> StreamingQuery:
    """Count the objects and links that reference each URL, per insurer and month."""
    metadata_cols = [*INSURER_MONTH, "landed_at"]
    projected_df = filter_dated(objects.where(link_count() > 0)).select(
        "object_id",
        *metadata_cols,
        plan_count().alias("plans"),
        sort_array(URLS).alias("urls"),
    )
    # The array is sorted, so duplicate URLs within an object are adjacent.
    is_duplicate = col("url").eqNullSafe(get("urls", col("at") - 1))
    usage_df = (
        projected_df.dropDuplicates(["object_id"])
        .select("*", posexplode("urls").alias("at", "url"))
        .where(col("url").isNotNull())
        .groupBy(*INSURER_MONTH, "url")
        .agg(
            count_if(~is_duplicate).alias("objects"),
            F.sum("plans").alias("links"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
    return _stream_upserts(
        usage_df, file_usage(warehouse), [*INSURER_MONTH, "url"], warehouse, pace
    )


def _landing_slots(warehouse: Warehouse) -> Dataset:
    return warehouse.dataset(
        "landing_slots",
        """insurer string, index_file_name string, slot timestamp, first_at timestamp,
        last_at timestamp, objects bigint, first_object_no bigint, last_object_no bigint""",
        ["insurer"],
    )


def stream_sessions(
    objects: DataFrame, warehouse: Warehouse, pace: TriggerInterval = AVAILABLE_NOW
) -> StreamingQuery:
    """Aggregate each document's objects into tumbling windows (slots) sized to the session gap.

    A slot cannot span two sessions, so ``landing_sessions`` needs only one row per slot.
    A session window is unsuitable: it emits results only once late rows are no longer accepted.
    """
    projected_df = objects.select("object_id", *DOCUMENT_KEY, "object_no", "landed_at")
    slots_df = (
        projected_df.dropDuplicates(["object_id"])
        .groupBy(*DOCUMENT_KEY, window("landed_at", f"{SESSION_GAP_MINUTES} minutes"))
        .agg(
            F.min("landed_at").alias("first_at"),
            F.max("landed_at").alias("last_at"),
            count("*").alias("objects"),
            F.min("object_no").alias("first_object_no"),
            F.max("object_no").alias("last_object_no"),
        )
        .withColumn("slot", col("window.start"))
    )
    return _stream_upserts(
        slots_df, _landing_slots(warehouse), [*DOCUMENT_KEY, "slot"], warehouse, pace
    )


def landing_sessions(warehouse: Warehouse) -> DataFrame:
    """Return each document's landing sessions so far, split by the inactivity gap."""
    document_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("slot")
    gap_micros = unix_micros("first_at") - unix_micros(
        lag("last_at").over(document_window)
    )
    return (
        _landing_slots(warehouse)
        .read()
        .withColumn("opens", gap_micros > SESSION_GAP_MINUTES * 60_000_000)
        .withColumn("session", count_if("opens").over(document_window))
        .groupBy(*DOCUMENT_KEY, "session")
        .agg(
            F.min("first_at").alias("session_start"),
            F.max("last_at").alias("session_end"),
            F.sum("objects").alias("objects"),
            F.min("first_object_no").alias("first_object_no"),
            F.max("last_object_no").alias("last_object_no"),
        )
        .drop("session")
    )


def complete_documents(warehouse: Warehouse) -> Dataset:
    """Return the dataset of documents that currently have a final chunk and no missing chunks."""
    return warehouse.dataset(
        "complete_documents",
        """insurer string, index_file_name string, chunks bigint, objects bigint,
        started_at timestamp, completed_at timestamp""",
        ["insurer"],
    )


def stream_completion(
    chunks: DataFrame,
    warehouse: Warehouse,
    pace: TriggerInterval = AVAILABLE_NOW,
    chunk_size: int = CHUNK_SIZE,
) -> StreamingQuery:
    """Track each chunk's first valid write and recheck each batch's documents for completeness.

    State is keyed by chunk, so a document with millions of chunks is spread across all tasks.
    """
    complete_dataset = complete_documents(warehouse)
    chunk_key = [*DOCUMENT_KEY, "label", "month"]
    seen_chunks = warehouse.dataset(
        "complete_documents.chunks",
        """insurer string, index_file_name string, label string, month string,
        first struct<landed_at: timestamp, write_id: bigint, elements: bigint>""",
        ["insurer", "month"],
    )
    is_final = is_final_chunk(col("label"))
    label_number = parse_label_number(col("label"), chunk_size)
    is_contiguous = count(label_number) * chunk_size == coalesce(
        F.max(label_number), lit(0)
    )
    agg_exprs = [
        count("*").alias("chunks"),
        F.sum("first.elements").alias("objects"),
        F.min("first.landed_at").alias("started_at"),
        F.max("first.landed_at").alias("completed_at"),
        (F.max(is_final) & is_contiguous).alias("is_complete"),
    ]

    def load_batch(batch_df: DataFrame, load_id: str) -> None:
        seen_chunks.append(batch_df, load_id)
        affected_df = batch_df.select(*DOCUMENT_KEY, "month").distinct()
        earliest_df = (
            seen_chunks.matching(affected_df, DOCUMENT_KEY)
            .groupBy(*chunk_key)
            .agg(F.min("first").alias("first"))
        )
        status_df = earliest_df.groupBy(*DOCUMENT_KEY).agg(*agg_exprs)
        complete_dataset.upsert(
            status_df.where("is_complete"), DOCUMENT_KEY, affected_df
        )

    labelled_df = chunks.withColumns(
        {
            "label": extract_chunk_label("chunk_name"),
            "month": month_folder("index_file_name"),
        }
    ).where(is_final | label_number.isNotNull())
    first_writes_df = (
        count_chunk_elements(labelled_df, [*chunk_key, "landed_at", "write_id"])
        .where(col("elements").isNotNull())
        .groupBy(*chunk_key)
        .agg(F.min(struct("landed_at", "write_id", "elements")).alias("first"))
    )
    return run_stream(
        first_writes_df, complete_dataset.name, warehouse, pace, load_batch, "update"
    )
