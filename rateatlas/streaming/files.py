"""Streams that process each rate file once, when it is first seen."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from rateatlas.functions.urls import file_name
from rateatlas.operators.links import get_file_listings
from rateatlas.operators.lookup import match_links_to_requests
from rateatlas.runtime import shuffle_partitions
from rateatlas.sources.dataset import Dataset
from rateatlas.sources.warehouse import Warehouse
from rateatlas.streaming.runner import AVAILABLE_NOW, TriggerInterval, run_stream
from rateatlas.streaming.state import aggregate_first_seen

# Number of low bits that monotonically_increasing_id uses for the row number within a partition.
ROW_BITS = 33
# Each batch gets its own ID range. This allows for 20 years at one batch every 5 seconds.
IDS_PER_BATCH = 2**36
# Target bucket size and minimum bucket count for lookups against the stored index.
URLS_PER_BUCKET = 500_000
MIN_BUCKETS = 8


def file_ids(warehouse: Warehouse) -> Dataset:
    return warehouse.dataset(
        "file_ids", "url string, network_file_name string, file_id bigint"
    )


def _assign_ids(urls: DataFrame) -> DataFrame:
    """Assign unique IDs without coordination: each of n partitions uses every n-th number.

    Hash partitioning and sorting first keeps the IDs deterministic across task retries.
    """
    num_partitions = shuffle_partitions(urls.sparkSession)
    first_id = col("batch_id") * IDS_PER_BATCH + 1
    row_idx = monotonically_increasing_id() % 2**ROW_BITS
    return (
        urls.repartition(num_partitions, xxhash64("url"))
        .sortWithinPartitions("url")
        .withColumn(
            "file_id", row_idx * num_partitions + spark_partition_id() + first_id
        )
    )


def stream_ids(
    objects: DataFrame, warehouse: Warehouse, pace: TriggerInterval = AVAILABLE_NOW
) -> StreamingQuery:
    """Assign each linked URL a stable surrogate key, using a counter to avoid hash collisions."""
    ids_dataset = file_ids(warehouse)

    def load_batch(new_urls: DataFrame, load_id: str) -> None:
        ids_dataset.append(
            _assign_ids(new_urls).withColumn("network_file_name", file_name("url")),
            load_id,
        )

    urls = aggregate_first_seen(
        get_file_listings(objects).where(col("url").isNotNull()), ["url"]
    )
    return run_stream(urls, "file_ids", warehouse, pace, load_batch, "update")


def alerts(warehouse: Warehouse) -> Dataset:
    return warehouse.dataset(
        "alerts",
        "request_id bigint, insurer string, url string, network_file_name string",
    )


def stream_alerts(
    objects: DataFrame,
    requests: DataFrame,
    stored_index: DataFrame,
    warehouse: Warehouse,
    pace: TriggerInterval = AVAILABLE_NOW,
) -> StreamingQuery:
    """Emit one alert per lookup request and matching URL that is not in the stored index.

    The stored index is bucketed once, and each batch reads only the buckets of its new matches.
    """
    alerts_dataset = alerts(warehouse)
    file_key = ["insurer", "url"]
    num_buckets = max(MIN_BUCKETS, stored_index.count() // URLS_PER_BUCKET)
    bucket = pmod(xxhash64(*file_key), lit(num_buckets)).cast("string")
    schema = "insurer string, url string, bucket string"
    known_urls = Warehouse(warehouse.spark).dataset("known_urls", schema, ["bucket"])
    known_urls.replace(
        stored_index.select(*file_key).dropna().distinct().withColumn("bucket", bucket)
    )

    def load_batch(matches: DataFrame, load_id: str) -> None:
        new_alerts = known_urls.missing(matches.withColumn("bucket", bucket), file_key)
        alerts_dataset.append(
            new_alerts.withColumn("network_file_name", file_name("url")), load_id
        )

    new_matches = aggregate_first_seen(
        match_links_to_requests(objects, requests), ["request_id", *file_key]
    )
    return run_stream(new_matches, "alerts", warehouse, pace, load_batch, "update")
