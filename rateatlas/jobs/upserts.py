"""Upserts into current-state tables. Loads are idempotent and can be applied in any order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    flatten,
    lit,
    sort_array,
    when,
)

from rateatlas.functions.months import month_folder
from rateatlas.functions.objects import file_count, plan_count
from rateatlas.operators.links import filter_dated, get_file_listings
from rateatlas.operators.skew import first_per_key, repartition_by_weight
from rateatlas.runtime import materialize, shuffle_partitions
from rateatlas.schemas import DOCUMENT_KEY
from rateatlas.sources.dataset import Dataset, Partition
from rateatlas.sources.tables import OBJECT_COLUMNS
from rateatlas.sources.warehouse import Warehouse

POSITION_KEY = [*DOCUMENT_KEY, "object_no", "month"]
POSITION_SCHEMA = (
    "insurer string, index_file_name string, object_no bigint, month string"
)
PARTITION_COLUMNS = ["insurer", "month"]


def current_objects(warehouse: Warehouse) -> Dataset:
    """Return the dataset holding the latest object and version count per document position."""
    return warehouse.dataset(
        "current_objects",
        f"""{POSITION_SCHEMA}, object_id bigint, landed_at timestamp, {OBJECT_COLUMNS},
        versions bigint""",
        PARTITION_COLUMNS,
    )


def upsert_objects(objects: DataFrame, warehouse: Warehouse) -> set[Partition]:
    """Upsert a batch of landed objects into ``current_objects`` and return the affected partitions.

    The IDs of superseded versions are kept in a separate narrow table so that a redelivered
    version is not counted twice.
    """
    incoming = objects.withColumn("month", month_folder("index_file_name"))
    current = current_objects(warehouse)
    ledger = warehouse.dataset(
        "object_versions", f"{POSITION_SCHEMA}, object_id bigint", PARTITION_COLUMNS
    )
    partitions = current.partitions_of(incoming)
    incoming_versions = incoming.select(*POSITION_KEY, "object_id").distinct()
    ledger.append(ledger.missing(incoming_versions, ["object_id"], partitions))

    all_versions = repartition_by_weight(ledger.read(partitions), POSITION_KEY)
    version_counts = all_versions.groupBy(*POSITION_KEY).agg(
        count("*").alias("versions")
    )
    existing = current.read(partitions).drop("versions")
    weight = 1 + file_count() + plan_count()
    # With fewer partitions than the join uses, Spark would shuffle and sort all objects again.
    n_partitions = shuffle_partitions(warehouse.spark)
    candidates = repartition_by_weight(
        existing.union(incoming.select(*existing.columns)),
        POSITION_KEY,
        weight,
        n_partitions,
    )
    latest = first_per_key(
        candidates, POSITION_KEY, [desc("landed_at"), desc("object_id")]
    )
    current.replace(latest.join(version_counts, POSITION_KEY), partitions)
    return partitions


def file_registry(warehouse: Warehouse) -> Dataset:
    """Return the dataset of first and last seen times, months and sources per insurer and URL."""
    return warehouse.dataset(
        "file_registry",
        """insurer string, url string, first_seen timestamp, last_seen timestamp,
        months array<string>, indexed boolean, landed boolean""",
        ["insurer"],
    )


def _upsert_registry(
    listings: DataFrame, timestamp_col: str, is_landed: bool, warehouse: Warehouse
) -> None:
    entries = materialize(
        listings.where(col("url").isNotNull())
        .groupBy("insurer", "url")
        .agg(
            F.min(timestamp_col).alias("first_seen"),
            F.max(timestamp_col).alias("last_seen"),
            sort_array(collect_set("reporting_month")).alias("months"),
            lit(not is_landed).alias("indexed"),
            lit(is_landed).alias("landed"),
        )
    )
    registry = file_registry(warehouse)
    merge_key = ["insurer", "url"]
    merged = (
        entries.unionByName(registry.matching(entries, merge_key))
        .groupBy(*merge_key)
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            sort_array(array_distinct(flatten(collect_list("months")))).alias("months"),
            F.max("indexed").alias("indexed"),
            F.max("landed").alias("landed"),
        )
    )
    registry.upsert(merged, merge_key)


def register_index(stored_index: DataFrame, warehouse: Warehouse) -> None:
    """Upsert the URLs of a stored index into the file registry."""
    _upsert_registry(stored_index, "date_index_processed", False, warehouse)


def register_objects(objects: DataFrame, warehouse: Warehouse) -> None:
    """Upsert the URLs referenced by landed objects into the file registry."""
    _upsert_registry(
        get_file_listings(filter_dated(objects)), "landed_at", True, warehouse
    )


def registry_changes(warehouse: Warehouse) -> DataFrame:
    """Classify each registry URL as inserted, updated or untouched by landed objects."""
    change_type = (
        when(~col("indexed"), "inserted")
        .when(~col("landed"), "untouched")
        .otherwise("updated")
    )
    return (
        file_registry(warehouse)
        .read()
        .select(
            "insurer",
            "url",
            "first_seen",
            "last_seen",
            array_size("months").cast("bigint").alias("months"),
            change_type.alias("change"),
        )
    )
