"""The monthly index: one row per insurer, month and URL. Null counts as a single URL."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    every,
    inline,
    isnotnull,
    lit,
    sha2,
    struct,
    unix_micros,
)

from rateatlas.functions.objects import evaluate_once
from rateatlas.functions.urls import (
    canonical_url,
    expires_at,
    file_name,
    first_piece,
    third_piece,
)
from rateatlas.operators.links import (
    filter_dated,
    get_files_with_plans,
    get_file_listings,
)
from rateatlas.operators.skew import repartition_by_weight, join_skewed, union_all
from rateatlas.runtime import materialize
from rateatlas.schemas import INSURER_MONTH, PLAN_FIELDS

INDEX_KEY = [*INSURER_MONTH, "url"]
FILE_NAME_JOIN_KEY = [*INSURER_MONTH, "network_file_name"]


def to_index_schema(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Project rows to the full index schema, deriving its last three columns from the URL."""
    return df.withColumn("network_file_name", file_name("url")).select(
        *INSURER_MONTH,
        "index_file_name",
        "date_index_processed",
        "url",
        "network_file_name",
        first_piece("network_file_name").alias("state1"),
        third_piece("network_file_name").alias("state2"),
        *extra_cols,
    )


def earliest_document_name() -> Column:
    """Return an aggregate that selects the ``index_file_name`` with the earliest ``landed_at``."""
    earliest = F.min(struct("landed_at", "index_file_name"))
    return earliest["index_file_name"].alias("index_file_name")


def index_rows(objects: DataFrame, processed_at: datetime) -> DataFrame:
    """Build one index row per linked URL, attributed to the earliest document that listed it."""
    return to_index_schema(
        repartition_by_weight(get_file_listings(filter_dated(objects)), INDEX_KEY)
        .groupBy(*INDEX_KEY)
        .agg(earliest_document_name())
        .withColumn("date_index_processed", lit(processed_at))
    )


def get_linked_files(objects: DataFrame) -> DataFrame:
    """Return each distinct non-null linked ``file_url`` and its file name per insurer and month."""
    return (
        get_file_listings(filter_dated(objects))
        .select(*INSURER_MONTH, col("url").alias("file_url"))
        .where(col("file_url").isNotNull())
        .distinct()
        .withColumn("network_file_name", file_name("file_url"))
    )


def join_links_to_file_ids(objects: DataFrame) -> DataFrame:
    """Join each link to every file with the same file name, adding that file's id.

    The id is the URL's SHA-256, so it needs no coordination and is stable across runs. Most names
    match only the link's own URL, so only shared names are looked up, once per listed file.
    """
    files = get_linked_files(objects)
    shared_names = files.groupBy(*FILE_NAME_JOIN_KEY).count().where("count > 1")
    colliding_files = materialize(
        join_skewed(files, shared_names, FILE_NAME_JOIN_KEY, "left_semi")
    )
    return (
        get_files_with_plans(filter_dated(objects), *PLAN_FIELDS)
        .where(col("url").isNotNull())
        .join(colliding_files, FILE_NAME_JOIN_KEY, "left")
        .withColumn("file_url", coalesce("file_url", "url"))
        .withColumn("file_id", evaluate_once(sha2("file_url", 256)))
        .select("*", inline("plans"))
        .select(
            *INSURER_MONTH,
            *PLAN_FIELDS,
            "url",
            "network_file_name",
            "file_url",
            "file_id",
        )
    )


def deduplicate_index(stored_index: DataFrame) -> DataFrame:
    """Keep the earliest stored row per index key, with the original row count in ``copies``."""
    earliest = F.min(struct("date_index_processed", "index_file_name"))
    deduplicated = stored_index.groupBy(*INDEX_KEY).agg(
        earliest.alias("first"), count("*").alias("copies")
    )
    return to_index_schema(deduplicated.select("*", "first.*"), "copies")


def build_canonical_index(objects: DataFrame) -> DataFrame:
    """Build the index by canonical URL, merging URLs that differ only in signature or formatting."""
    return (
        get_file_listings(filter_dated(objects))
        .groupBy(*INDEX_KEY)
        .agg(F.max("landed_at").alias("landed_at"))
        .withColumn("canonical_url", evaluate_once(canonical_url("url")))
        .where(col("canonical_url") != "")
        .groupBy(*INSURER_MONTH, "canonical_url")
        .agg(
            count("*").alias("spellings"),
            F.max(struct("landed_at", "url"))["url"].alias("latest_url"),
        )
        .select(
            *INSURER_MONTH,
            "canonical_url",
            file_name("canonical_url").alias("file_name"),
            "spellings",
            "latest_url",
        )
    )


def compute_download_deadlines(objects: DataFrame) -> DataFrame:
    """Return the files listed only under expiring URLs, each with its latest-expiring URL.

    ``hours_left`` counts from when that URL first landed, and is negative if it had already expired.
    """
    latest_expiry = F.max(struct("expires_at", "url", "landed_at"))
    hours_left = (unix_micros("expires_at") - unix_micros("landed_at")) / 3_600_000_000
    return (
        get_file_listings(filter_dated(objects))
        .groupBy(*INDEX_KEY)
        .agg(
            F.min("landed_at").alias("landed_at"), expires_at("url").alias("expires_at")
        )
        .groupBy(*INSURER_MONTH, canonical_url("url").alias("canonical_url"))
        .agg(
            latest_expiry.alias("longest"),
            every(isnotnull("expires_at")).alias("all_expire"),
        )
        .where("all_expire")
        .select(*INSURER_MONTH, "canonical_url", "longest.*")
        .withColumnRenamed("url", "download_url")
        .withColumn("hours_left", hours_left)
    )


def find_name_collisions(objects: DataFrame) -> DataFrame:
    """Find file names shared by several URLs and count the extra rows they add to a join by name."""
    return (
        get_file_listings(filter_dated(objects))
        .where(col("url").isNotNull())
        .groupBy(*INDEX_KEY)
        .agg(F.sum("plans").alias("links"))
        .groupBy(*INSURER_MONTH, file_name("url").alias("network_file_name"))
        .agg(
            count("*").alias("urls"),
            F.min("url").alias("first_url"),
            F.sum("links").alias("links"),
        )
        .where(col("urls") > 1)
        .withColumn("extra_rows", col("links") * (col("urls") - 1))
    )


def reconcile_index(objects: DataFrame, stored_index: DataFrame) -> DataFrame:
    """Compare the stored index with the URLs listed in the objects, per insurer and month."""
    occurrences = union_all(
        [
            get_file_listings(filter_dated(objects)).select(
                *INDEX_KEY, lit(True).alias("listed")
            ),
            stored_index.select(*INDEX_KEY, lit(False).alias("listed")),
        ]
    )
    is_listed = col("listed")
    is_stored = col("stored_rows") > 0
    return (
        occurrences.groupBy(*INDEX_KEY)
        .agg(
            F.max(is_listed).alias("listed"), count_if(~is_listed).alias("stored_rows")
        )
        .groupBy(*INSURER_MONTH)
        .agg(
            count_if(is_listed).alias("listed_urls"),
            count_if(is_stored).alias("stored_urls"),
            count_if(is_listed & ~is_stored).alias("missing_urls"),
            count_if(~is_listed).alias("stale_urls"),
            (F.sum("stored_rows") - count_if(is_stored)).alias("surplus_rows"),
        )
    )
