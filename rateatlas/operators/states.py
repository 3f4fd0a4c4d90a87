"""Infer the state of each rate file and compute per-state coverage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count_distinct,
    exists,
    explode,
    flatten,
    inline,
    lit,
    transform,
    when,
)

from rateatlas.functions.objects import (
    PLAN_NAMES,
    URLS,
    distinct_non_null,
    link_count,
    select_plan_fields,
)
from rateatlas.functions.plan_fields import PLAN_TYPES
from rateatlas.functions.urls import (
    file_name,
    first_piece,
    name_tokens,
    state_candidates,
    third_piece,
)
from rateatlas.operators.graph import propagate_nearest_labels
from rateatlas.operators.links import filter_dated, explode_objects
from rateatlas.operators.skew import ROWS_PER_TASK
from rateatlas.schemas import INSURER_MONTH


def with_named_state(files: DataFrame, states: DataFrame) -> DataFrame:
    """Add ``named_state``: the state code in the file name's first token, or else its third."""
    name = file_name("url")
    first, third = (
        states.select(col("state_code").alias(alias)) for alias in ("first", "third")
    )
    return (
        files.join(first, first_piece(name) == col("first"), "left")
        .join(third, third_piece(name) == col("third"), "left")
        .select(*files.columns, coalesce("first", "third").alias("named_state"))
    )


def find_states_in_names(objects: DataFrame, states: DataFrame) -> DataFrame:
    """Find state codes in any token of each file name, ignoring case.

    ``found_by_position`` indicates whether the first-or-third-token rule also finds the code.
    """
    urls = (
        objects.select(explode(URLS).alias("url"))
        .where(col("url").isNotNull())
        .distinct()
    )
    tokens = urls.withColumn("state_code", explode(array_distinct(name_tokens("url"))))
    matches = tokens.join(states, "state_code")
    by_position = array_contains(state_candidates(file_name("url")), col("state_code"))
    return urls.join(matches, "url", "left").select(
        "url",
        "state_code",
        "service_zone",
        coalesce(by_position, lit(False)).alias("found_by_position"),
    )


def infer_states_from_neighbours(
    objects: DataFrame, states: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Label each file with the state of the nearest file whose name has a state code.

    Two files are neighbours if the same object lists both.
    """
    url_lists = filter_dated(objects).select(
        *INSURER_MONTH, "object_id", col(URLS).alias("urls")
    )
    object_urls = explode_objects(url_lists, explode("urls").alias("url")).drop("urls")
    memberships = with_named_state(
        object_urls.where(col("url").isNotNull()), states
    ).toDF(*INSURER_MONTH, "set_id", "member", "label")
    labelled = memberships.where(col("label").isNotNull()).drop("set_id").distinct()
    # Propagation only needs the state of an already labelled file, so null out its URL.
    unlabelled_member = when(col("label").isNull(), col("member"))
    inferred = propagate_nearest_labels(
        memberships.withColumn("member", unlabelled_member).distinct(),
        INSURER_MONTH,
        rows_per_task,
    )
    return inferred.unionByName(labelled.withColumn("hops", lit(0))).toDF(
        *INSURER_MONTH, "url", "state_code", "hops"
    )


def compute_coverage(
    objects: DataFrame, states: DataFrame, plan_types: Sequence[str] = PLAN_TYPES
) -> DataFrame:
    """Count distinct files, plan ids and insurers for every month, state and plan type.

    To avoid exploding plan-file links, files are counted against their object's plan types and
    plans against their object's states.
    """
    group_keys = ["reporting_month", "state_code", "plan_type"]
    exploded_type = explode(lit(list(plan_types)))
    linked_objects = (
        filter_dated(objects)
        .where(link_count() > 0)
        .select(
            *INSURER_MONTH,
            col(URLS).alias("urls"),
            select_plan_fields("plan_id", "plan_name").alias("plans"),
            F.filter(
                lit(list(plan_types)),
                lambda plan_type: exists(
                    PLAN_NAMES, lambda name: name.contains(plan_type)
                ),
            ).alias("types"),
        )
    )
    file_counts = (
        explode_objects(linked_objects, explode("urls").alias("url"))
        .withColumn("state_code", explode(state_candidates(file_name("url"))))
        .join(states, "state_code", "left_semi")
        .withColumn("plan_type", explode("types"))
        .groupBy(*group_keys)
        .agg(count_distinct("url").alias("files"))
    )
    candidates = flatten(
        transform("urls", lambda url: state_candidates(file_name(url)))
    )
    plan_counts = (
        linked_objects.withColumn("state_code", explode(distinct_non_null(candidates)))
        .join(states, "state_code", "left_semi")
        .select("*", inline("plans"))
        .withColumn("plan_type", exploded_type)
        .where(col("plan_name").contains(col("plan_type")))
        .groupBy(*group_keys)
        .agg(
            count_distinct("plan_id").alias("plan_ids"),
            count_distinct("insurer").alias("insurers"),
        )
    )
    grid = (
        states.select(
            "state_code", linked_objects.agg(collect_set("reporting_month")).scalar()
        )
        .toDF("state_code", "months")
        .withColumn("reporting_month", explode("months"))
        .withColumn("plan_type", exploded_type)
        .select(*group_keys)
    )
    return (
        grid.join(file_counts, group_keys, "left")
        .join(plan_counts, group_keys, "left")
        .fillna(0)
    )
