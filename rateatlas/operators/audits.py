"""Data quality checks for dropped, invalid, duplicate, missing or anomalous landed objects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    every,
    exists,
    explode,
    inline,
    lit,
    min_by,
    posexplode,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
)

from rateatlas.functions.months import is_dated, format_month, series_name
from rateatlas.functions.objects import (
    URLS,
    file_count,
    length,
    plan_count,
    select_plan_fields,
)
from rateatlas.functions.plan_fields import rule_violations
from rateatlas.functions.text import is_not_blank
from rateatlas.operators.links import filter_dated, filter_valid_months, explode_objects
from rateatlas.operators.skew import join_skewed
from rateatlas.runtime import materialize
from rateatlas.schemas import DOCUMENT_KEY, INSURER_MONTH

# Volume anomaly thresholds: minimum documents per series, and deviation factor from the median.
MIN_SERIES_LENGTH = 3
ANOMALY_FACTOR = 2


def reconcile_object_counts(objects: DataFrame) -> DataFrame:
    """Count, per document, objects dropped for missing files or plans, objects kept, and links."""
    files, plans = col("files"), col("plans")
    return (
        objects.select(
            *DOCUMENT_KEY,
            file_count().alias("files"),
            plan_count().alias("plans"),
            length(array_compact(URLS)).alias("urls"),
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(
            count("*").alias("objects"),
            count_if(files == 0).alias("no_files"),
            count_if((files > 0) & (plans == 0)).alias("no_plans"),
            count_if((files > 0) & (plans > 0)).alias("kept"),
            F.sum(plans * files).alias("links"),
            F.sum(plans * (files - col("urls"))).alias("null_url_links"),
        )
    )


def plan_violations(objects: DataFrame) -> DataFrame:
    """Return one row per reported plan and violated rule. Only violations are shuffled."""
    return (
        objects.select(
            "object_id", "insurer", posexplode("reporting_plans").alias("at", "plan")
        )
        .select(
            "object_id",
            (col("at") + 1).alias("plan_no"),
            explode(rule_violations(col("plan"))).alias("violation"),
            "insurer",
        )
        .where(col("violation").isNotNull())
        .distinct()
    )


def _content_digest() -> Column:
    """Hash an object's document key and content, ignoring the order of array elements."""
    sorted_arrays = (
        when(array_size(name) > 0, sort_array(name)).alias(name)
        for name in ("in_network_files", "reporting_plans")
    )
    return unhex(
        sha2(to_json(struct(*DOCUMENT_KEY, "allowed_amount_file", *sorted_arrays)), 256)
    )


def find_duplicate_objects(objects: DataFrame) -> DataFrame:
    """Return objects whose content duplicates an object with a smaller id in the same document."""
    digest = _content_digest().alias("digest")
    digests = materialize(
        objects.select("object_id", *DOCUMENT_KEY, "object_no", digest)
    )
    originals = (
        digests.groupBy("digest")
        .agg(
            F.min("object_id").alias("original_id"),
            min_by("object_no", "object_id").alias("original_no"),
            F.max("object_id").alias("last_id"),
        )
        .where(col("last_id") != col("original_id"))
    )
    same_position = col("object_no") == col("original_no")
    return (
        join_skewed(digests, originals, ["digest"])
        .where(col("object_id") != col("original_id"))
        .select(
            "object_id",
            *DOCUMENT_KEY,
            "original_id",
            same_position.alias("same_position"),
        )
        .distinct()
    )


def plans_lacking_files(objects: DataFrame) -> DataFrame:
    """Return plans never listed with a non-blank file URL within their insurer and month."""
    plan_key = [*INSURER_MONTH, "plan_id", "plan_name"]
    has_file_url = coalesce(exists(URLS, lambda url: is_not_blank(url)), lit(False))
    reports = filter_dated(objects).select(
        *INSURER_MONTH,
        # Null the id of objects with a file URL, so they are aggregated before the shuffle.
        when(~has_file_url, col("object_id")).alias("object_id"),
        is_not_blank("allowed_amount_file.location").alias("allowed"),
        select_plan_fields("plan_id", "plan_name").alias("plans"),
    )
    return (
        explode_objects(reports, inline("plans"))
        .where(col("plan_id").isNotNull() | col("plan_name").isNotNull())
        .groupBy(*plan_key)
        .agg(
            count_distinct("object_id").alias("objects"),
            F.max("allowed").alias("has_allowed_amount_file"),
            every(col("object_id").isNotNull()).alias("always_without"),
        )
        .where("always_without")
        .drop("always_without")
    )


def volume_anomalies(objects: DataFrame) -> DataFrame:
    """Return documents whose object count is under half or over twice their series median."""
    series_key = ["insurer", "series_name"]
    sizes = (
        objects.where(is_dated("index_file_name"))
        .groupBy(*DOCUMENT_KEY)
        .agg(count_distinct("object_no").alias("objects"))
        .withColumn("series_name", series_name("index_file_name"))
    )
    # The median buffers one count per distinct size; n objects yield fewer than 2 * sqrt(n) sizes.
    series_medians = (
        sizes.groupBy(*series_key)
        .agg(F.median("objects").alias("median_objects"), count("*").alias("documents"))
        .where(col("documents") >= MIN_SERIES_LENGTH)
    )
    size = col("objects")
    median = col("median_objects")
    anomaly = when(size * ANOMALY_FACTOR < median, "small").when(
        size > median * ANOMALY_FACTOR, "large"
    )
    return (
        join_skewed(sizes, series_medians, series_key)
        .select(
            *DOCUMENT_KEY,
            "series_name",
            "objects",
            "median_objects",
            anomaly.alias("anomaly"),
        )
        .where(col("anomaly").isNotNull())
    )


def build_landing_calendar(objects: DataFrame, insurers: DataFrame) -> DataFrame:
    """Summarize landed documents per insurer for every month in which any insurer published."""
    time_range_aggs = [F.min("first").alias("first"), F.max("last").alias("last")]
    documents = objects.groupBy(*DOCUMENT_KEY).agg(
        F.min("landed_at").alias("first"), F.max("landed_at").alias("last")
    )
    monthly_landings = materialize(
        filter_valid_months(documents)
        .groupBy("insurer", "month")
        .agg(count("*").alias("count"), *time_range_aggs)
    )
    months = monthly_landings.agg(collect_set("month")).scalar()
    publishers = monthly_landings.select("insurer").distinct()
    status = (
        when(col("listed").isNull(), "unlisted")
        .when(col("count") > 0, "published")
        .when(col("is_active"), "missing")
        .otherwise("inactive")
    )
    return (
        insurers.withColumn("listed", lit(True))
        .join(publishers, "insurer", "full")
        .withColumn("months", months)
        .withColumn("month", explode("months"))
        .join(monthly_landings, ["insurer", "month"], "left")
        .select(
            "insurer",
            format_month(col("month")).alias("reporting_month"),
            coalesce("count", lit(0)).alias("documents"),
            col("first").alias("first_landed_at"),
            col("last").alias("last_landed_at"),
            status.alias("status"),
        )
    )
