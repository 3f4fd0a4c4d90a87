"""Flatten nested objects into plan-to-file links.

An object links each of its plans to each of its in-network files. A null array element is treated
as a struct with null fields; a null or empty array produces no links. All functions also support
streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, explode, inline, transform

from rateatlas.functions.months import (
    has_valid_month,
    is_dated,
    month_number,
    reporting_month,
)
from rateatlas.functions.objects import (
    PLAN_IDS,
    URLS,
    evaluate_once,
    file_count,
    distinct_non_null,
    plan_count,
    select_plan_fields,
)
from rateatlas.functions.urls import file_name
from rateatlas.schemas import INSURER_MONTH, OBJECT_FIELDS, PLAN_FIELDS

PLAN_ROW_FIELDS = ("plan_id", "plan_id_type", "plan_name")


def filter_dated(objects: DataFrame) -> DataFrame:
    """Keep rows whose index file name contains a date and add ``reporting_month``."""
    dated_objects = objects.where(is_dated("index_file_name"))
    return dated_objects.withColumn(
        "reporting_month", reporting_month("index_file_name")
    )


def filter_valid_months(objects: DataFrame) -> DataFrame:
    """Keep rows with a valid calendar month and add a chronologically sortable ``month`` number."""
    valid_objects = objects.where(has_valid_month("index_file_name"))
    return valid_objects.withColumn("month", month_number("index_file_name"))


def explode_objects(objects: DataFrame, generator: Column) -> DataFrame:
    """Append the output columns of ``generator``, evaluating the month only once per object."""
    for month_col in ("reporting_month", "month"):
        if month_col in objects.columns:
            objects = objects.withColumn(month_col, evaluate_once(col(month_col)))
    return objects.select("*", generator)


def _explode_files(objects: DataFrame, plans: Column) -> DataFrame:
    plans_and_urls = objects.withColumns({"plans": plans, "urls": col(URLS)}).drop(
        *OBJECT_FIELDS
    )
    return explode_objects(plans_and_urls, explode("urls").alias("url")).drop("urls")


def get_file_listings(objects: DataFrame) -> DataFrame:
    """Return one row per file of each object that has plans, with its ``url`` and ``plans`` count.

    Use this instead of ``links`` when the cross product of plans and files is not needed.
    """
    return _explode_files(objects.where(array_size(PLAN_IDS) > 0), plan_count())


def get_files_with_plans(objects: DataFrame, *plan_fields: str) -> DataFrame:
    """Like ``get_file_listings``, with ``network_file_name`` and ``plans`` as a struct array."""
    objects_with_plans = objects.where(
        array_size(f"reporting_plans.{plan_fields[0]}") > 0
    )
    files = _explode_files(objects_with_plans, select_plan_fields(*plan_fields))
    return files.withColumn("network_file_name", evaluate_once(file_name("url")))


def links(objects: DataFrame, *plan_fields: str) -> DataFrame:
    """Return one row per link, with ``plan_fields``, ``url`` and ``network_file_name``."""
    return (
        get_files_with_plans(objects, *plan_fields)
        .select("*", inline("plans"))
        .drop("plans")
    )


def flatten(objects: DataFrame) -> DataFrame:
    """Return every link with all plan fields and the identifiers of its source object."""
    return links(objects, *PLAN_FIELDS).select(
        "object_id",
        "insurer",
        "index_file_name",
        *PLAN_FIELDS,
        "url",
        "network_file_name",
    )


def plan_rows(objects: DataFrame) -> DataFrame:
    """Build the plan dataset: one row per link of a dated object, including duplicates."""
    return links(filter_dated(objects), *PLAN_ROW_FIELDS).select(
        *INSURER_MONTH, *PLAN_ROW_FIELDS, "network_file_name"
    )


def build_packed_plan_rows(objects: DataFrame) -> DataFrame:
    """Build ``plan_rows`` with one row per object and plan, and ``network_file_name`` as an array.

    Rows are filtered, shuffled and sorted in this compact form. The target table explodes them.
    """
    plans_and_files = (
        filter_dated(objects)
        .withColumns({"plans": select_plan_fields(*PLAN_ROW_FIELDS), "urls": col(URLS)})
        .drop(*OBJECT_FIELDS)
        .withColumn("network_file_name", evaluate_once(transform("urls", file_name)))
    )
    return explode_objects(plans_and_files, inline("plans")).drop("plans", "urls")


def get_id_and_url_sets(objects: DataFrame) -> DataFrame:
    """Return the distinct non-null ``plan_ids`` and ``urls`` of each dated object that has both."""
    return (
        filter_dated(objects)
        .select(
            *INSURER_MONTH,
            distinct_non_null(PLAN_IDS).alias("plan_ids"),
            distinct_non_null(URLS).alias("urls"),
        )
        .where((array_size("plan_ids") > 0) & (array_size("urls") > 0))
    )


def get_plan_url_pairs(objects: DataFrame) -> DataFrame:
    """Return the distinct linked (``plan_id``, ``url``) pairs per insurer and month."""
    return (
        links(filter_dated(objects), "plan_id")
        .select(*INSURER_MONTH, "plan_id", "url")
        .where(col("plan_id").isNotNull() & col("url").isNotNull())
        .distinct()
    )


def get_allowed_amount_links(objects: DataFrame) -> DataFrame:
    """Return the distinct (plan, out-of-network file) pairs per insurer and month."""
    files = filter_dated(objects).select(
        *INSURER_MONTH,
        col("allowed_amount_file.location").alias("url"),
        (file_count() > 0).alias("has_files"),
        "reporting_plans",
    )
    return (
        explode_objects(
            files.where(col("url").isNotNull()),
            explode("reporting_plans").alias("plan"),
        )
        .where(col("plan").isNotNull())
        .select("*", "plan.*")
        .groupBy(*INSURER_MONTH, *PLAN_ROW_FIELDS, "url")
        .agg(
            file_name("url").alias("file_name"),
            F.max("has_files").alias("with_network_files"),
        )
    )
