"""Look up rate files by state and plan type.

A file matches a state if the first or third segment of its name is the state code. A plan matches
a type if its name contains the type's text. Both matches are literal and case-sensitive.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    col,
    count,
    count_distinct,
    explode,
    inline,
    struct,
    when,
)

from rateatlas.functions.objects import evaluate_once
from rateatlas.functions.text import has_phrase
from rateatlas.functions.urls import (
    address,
    bare_file_name,
    file_name,
    name_tokens,
    matches_state,
    state_candidates,
)
from rateatlas.operators.index import FILE_NAME_JOIN_KEY, get_linked_files
from rateatlas.operators.links import (
    filter_dated,
    get_files_with_plans,
    filter_valid_months,
    links,
)
from rateatlas.operators.skew import with_group_row_number
from rateatlas.runtime import materialize
from rateatlas.schemas import DOCUMENT_KEY, INSURER_MONTH

# Default lookup criteria.
DEFAULT_STATE = "NY"
DEFAULT_PLAN_TEXT = "PPO"


def filter_by_state(df: DataFrame, state: str) -> DataFrame:
    """Keep the index or plan rows whose file name matches ``state``."""
    file_name_col = col("network_file_name")
    return df.where(file_name_col.contains(state) & matches_state(file_name_col, state))


def filter_by_plan_type(plans: DataFrame, plan_text: str) -> DataFrame:
    return plans.where(col("plan_name").contains(plan_text))


def match_files_to_plans(
    index: DataFrame, plans: DataFrame, state: str, plan_text: str
) -> DataFrame:
    """Join the state's indexed files to the plan rows of the given type that reference them.

    The state is derived from the join key, so both sides are filtered by it before the shuffle.
    """
    files = filter_by_state(index, state).select(
        *FILE_NAME_JOIN_KEY, col("url").alias("file_url")
    )
    return (
        filter_by_plan_type(filter_by_state(plans, state), plan_text)
        .join(files, FILE_NAME_JOIN_KEY)
        .select(
            *INSURER_MONTH,
            col("network_file_name").alias("file_name"),
            "file_url",
            "plan_name",
            "plan_id",
        )
    )


def find_lookup_mismatches(objects: DataFrame, state: str, plan_text: str) -> DataFrame:
    """Find the files and plan names where literal and token-based matching disagree.

    Token-based matching is case-insensitive. It matches the state against any file name token and
    the plan text as whole words. ``state_differs`` and ``plan_differs`` flag which rule disagrees.
    """

    def build_match_flags(literal_match: Column, token_match: Column) -> Column:
        literal_match = literal_match.eqNullSafe(True)
        token_match = token_match.eqNullSafe(True)
        return evaluate_once(
            struct(literal_match.alias("literal"), token_match.alias("as_read"))
        )

    file_flags = build_match_flags(
        matches_state("network_file_name", state),
        array_contains(name_tokens("url"), state.upper()),
    )
    plan_flags = build_match_flags(
        col("plan_name").contains(plan_text), has_phrase("plan_name", plan_text)
    )
    file, plan = col("file"), col("plan")
    is_literal_match = file.literal & plan.literal
    is_token_match = file.as_read & plan.as_read
    return (
        get_files_with_plans(filter_dated(objects), "plan_name")
        .where(col("url").rlike(f"(?i){re.escape(state)}"))
        .withColumn("file", file_flags)
        .where(file.literal | file.as_read)
        .select("*", inline("plans"))
        .groupBy(*INSURER_MONTH, "url", "plan_name", "file")
        .agg(count("*").alias("links"))
        .withColumn("plan", plan_flags)
        .where(is_literal_match != is_token_match)
        .withColumns(
            {
                "mistake": when(is_token_match, "missed").otherwise("wrongly_taken"),
                "state_differs": file.literal != file.as_read,
                "plan_differs": plan.literal != plan.as_read,
            }
        )
        .drop("file", "plan")
    )


def _matches_optional_filter(filter_col: str, value_col: str) -> Column:
    return col(filter_col).isNull() | (col(filter_col) == col(value_col))


def match_links_to_requests(objects: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row per link and matching lookup request.

    Files are equi-joined to requests on the state first, so plans are exploded only for files
    that match a request.
    """
    request_filters = requests.where(col("plan_text").isNotNull()).withColumnsRenamed(
        {"insurer": "only_insurer", "reporting_month": "only_month"}
    )
    return (
        get_files_with_plans(filter_dated(objects), "plan_id", "plan_name")
        .withColumn("state_code", explode(state_candidates("network_file_name")))
        .join(request_filters, "state_code")
        .where(
            _matches_optional_filter("only_insurer", "insurer")
            & _matches_optional_filter("only_month", "reporting_month")
        )
        .select("*", inline("plans"))
        .where(col("plan_name").contains(col("plan_text")))
        .select("request_id", *FILE_NAME_JOIN_KEY, "url", "plan_id")
    )


def summarize_request_matches(objects: DataFrame, requests: DataFrame) -> DataFrame:
    """Count the result rows and distinct plan ids per request and file."""
    return (
        match_links_to_requests(objects, requests)
        .groupBy("request_id", *FILE_NAME_JOIN_KEY)
        .agg(
            count("*").alias("result_rows"), count_distinct("plan_id").alias("plan_ids")
        )
        .join(get_linked_files(objects), FILE_NAME_JOIN_KEY)
        .select("request_id", *INSURER_MONTH, "file_url", "result_rows", "plan_ids")
    )


def downloads(objects: DataFrame, state: str, plan_text: str) -> DataFrame:
    """Return the distinct matching files of each insurer's latest month, with their latest URL."""
    valid_objects = filter_valid_months(objects)
    latest_months = materialize(
        valid_objects.groupBy("insurer").agg(F.max("month").alias("month"))
    )
    latest_links = links(
        valid_objects.join(latest_months, ["insurer", "month"], "left_semi"),
        "plan_id",
        "plan_name",
    )
    return (
        filter_by_plan_type(latest_links, plan_text)
        .where(matches_state(bare_file_name("url"), state))
        .groupBy("url", "insurer", "plan_id")
        .agg(F.max("landed_at").alias("landed_at"))
        .groupBy(address("url").alias("address"))
        .agg(
            F.max(struct("landed_at", "url"))["url"].alias("download_url"),
            count_distinct("insurer").alias("insurers"),
            count_distinct("plan_id").alias("plan_ids"),
        )
    )


def prune_objects(objects: DataFrame, state: str, plan_text: str) -> DataFrame:
    """Prune objects to their matching files and plans, and number them within each document."""
    matching_files = F.filter(
        "in_network_files", lambda file: matches_state(file_name(file.location), state)
    )
    matching_plans = F.filter(
        "reporting_plans", lambda plan: plan.plan_name.contains(plan_text)
    )
    pruned_objects = (
        objects.withColumn("reporting_plans", evaluate_once(matching_plans))
        .where(array_size("reporting_plans") > 0)
        .withColumn("in_network_files", evaluate_once(matching_files))
        .where(array_size("in_network_files") > 0)
        .select(
            "object_id",
            *DOCUMENT_KEY,
            "object_no",
            "in_network_files",
            "reporting_plans",
        )
        .distinct()
    )
    return with_group_row_number(
        pruned_objects, DOCUMENT_KEY, ["object_no", "object_id"]
    )
