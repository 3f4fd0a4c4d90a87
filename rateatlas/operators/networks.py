"""Group, cluster and compare plans by their shared files and names."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    substr,
    transform,
    trim,
    when,
    xxhash64,
)

from rateatlas.functions.objects import select_plan_fields
from rateatlas.functions.plan_fields import is_non_placeholder_id
from rateatlas.functions.text import ascii_lower
from rateatlas.operators.graph import connected_components
from rateatlas.operators.links import (
    get_id_and_url_sets,
    get_plan_url_pairs,
    explode_objects,
)
from rateatlas.operators.skew import ROWS_PER_TASK, join_skewed, with_group_row_number
from rateatlas.runtime import materialize
from rateatlas.schemas import INSURER_MONTH

# Node prefixes that prevent a plan id from colliding with an identical URL or name.
PLAN_NODE, OTHER_NODE = "p", "x"
# A name shared by more plan ids than this is a generic product name and does not identify a plan.
MAX_IDS_PER_NAME = 5


def group_plans_by_file_set(objects: DataFrame) -> DataFrame:
    """Group plans with identical file sets per insurer and month into arrays of plan ids and URLs.

    Pairs are deduplicated first, so only the arrays that appear in the output are collected.
    """
    return (
        get_plan_url_pairs(objects)
        .groupBy("plan_id", *INSURER_MONTH)
        .agg(sort_array(collect_list("url")).alias("urls"))
        .groupBy(*INSURER_MONTH, "urls")
        .agg(sort_array(collect_list("plan_id")).alias("plan_ids"))
        .select(
            *INSURER_MONTH, get("plan_ids", 0).alias("bundle_id"), "plan_ids", "urls"
        )
    )


def _cluster_plans(
    plan_edges: DataFrame, group_cols: list[str], rows_per_task: int
) -> DataFrame:
    """Assign each ``plan_id`` to a connected component based on shared ``tie`` values.

    Each component has its smallest plan id (``first_plan``) and counts of ``plans`` and ``ties``.
    A null ``tie`` does not connect plans.
    """
    plan_node = concat(lit(PLAN_NODE), "plan_id")
    target_node = coalesce(concat(lit(OTHER_NODE), "tie"), plan_node)
    edges = plan_edges.select(
        *group_cols, plan_node.alias("source"), target_node.alias("target")
    ).distinct()
    node = col("node")
    nodes = materialize(
        connected_components(edges, group_cols, rows_per_task).select(
            *group_cols,
            "component",
            when(node.startswith(PLAN_NODE), substr(node, lit(2))).alias("plan_id"),
        )
    )
    component_stats = nodes.groupBy(*group_cols, "component").agg(
        F.min("plan_id").alias("first_plan"),
        F.count("plan_id").alias("plans"),
        count_if(col("plan_id").isNull()).alias("ties"),
    )
    plans = nodes.where(col("plan_id").isNotNull())
    return join_skewed(plans, component_stats, [*group_cols, "component"]).drop(
        "component"
    )


def find_network_components(
    objects: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Assign each plan id to its connected component in the plan-file graph.

    Each object connects its plans to one of its files and its files to one of its plans. This
    gives the same components as using every link, with plans + files edges, not plans * files.
    """
    id_and_url_sets = get_id_and_url_sets(objects).withColumns(
        {"first_plan": array_min("plan_ids"), "first_url": array_min("urls")}
    )

    def build_edge(plan_id: Column, url: Column) -> Column:
        return struct(plan_id.alias("plan_id"), url.alias("tie"))

    plan_edges = transform(
        "plan_ids", lambda plan_id: build_edge(plan_id, col("first_url"))
    )
    file_edges = transform("urls", lambda url: build_edge(col("first_plan"), url))
    edges = explode_objects(id_and_url_sets, inline(concat(plan_edges, file_edges)))
    components = _cluster_plans(edges, list(INSURER_MONTH), rows_per_task)
    return components.withColumnsRenamed(
        {
            "first_plan": "component_id",
            "plans": "component_plans",
            "ties": "component_files",
        }
    )


def find_identity_clusters(
    objects: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Cluster each insurer's plan ids that are transitively connected by distinctive names."""
    plan_names = (
        objects.select(
            "insurer", select_plan_fields("plan_id", "plan_name").alias("plans")
        )
        .select("insurer", inline("plans"))
        .where(is_non_placeholder_id("plan_id"))
        .select("insurer", "plan_id", ascii_lower(trim("plan_name")).alias("name"))
        .distinct()
    )
    ids_per_name = plan_names.groupBy("insurer", "name").count()
    is_distinctive = (col("name") != "") & (col("count") <= MAX_IDS_PER_NAME)
    edges = join_skewed(plan_names, ids_per_name, ["insurer", "name"]).withColumn(
        "tie", when(is_distinctive, col("name"))
    )
    return _cluster_plans(edges, ["insurer"], rows_per_task).select(
        "insurer",
        "plan_id",
        col("first_plan").alias("cluster_id"),
        col("plans").alias("cluster_size"),
    )


def _with_surrogate_key(df: DataFrame, key_col: str) -> DataFrame:
    """Add a unique numeric surrogate key and materialize the result to keep it stable."""
    return materialize(df.withColumn(key_col, monotonically_increasing_id()))


def _distinct_file_sets(objects: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct file sets (``set_no``, ``size``, smallest plan id) and their members
    (``set_no``, ``size``, ``file_no``). ``file_no`` is a surrogate key for insurer, month and URL.

    Sets are deduplicated by size and a 128-bit digest to avoid collecting them into arrays.
    """
    file_key = [*INSURER_MONTH, "url"]
    plan_key = [*INSURER_MONTH, "plan_id"]
    files = explode_objects(
        get_id_and_url_sets(objects), explode("urls").alias("url")
    ).drop("urls")
    plan_file_pairs = materialize(
        join_skewed(
            files,
            _with_surrogate_key(files.select(*file_key).distinct(), "file_no"),
            file_key,
        )
        .select(*INSURER_MONTH, explode("plan_ids").alias("plan_id"), "file_no")
        .repartition(*plan_key)
        .distinct()
    )
    digests = [
        bit_xor(xxhash64(lit(salt), "file_no")).alias(salt) for salt in ("high", "low")
    ]
    file_sets = _with_surrogate_key(
        plan_file_pairs.groupBy(*plan_key)
        .agg(F.count("*").alias("size"), *digests)
        .groupBy("high", "low", "size", *INSURER_MONTH)
        .agg(F.min("plan_id").alias("plan_id"))
        .drop("high", "low"),
        "set_no",
    )
    return file_sets, join_skewed(plan_file_pairs, file_sets, plan_key).select(
        "set_no", "size", "file_no"
    )


def _meets_threshold(count: Column, threshold: Fraction, total: Column) -> Column:
    return count * threshold.denominator >= total * threshold.numerator


def find_similar_file_sets(objects: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Find all pairs of distinct file sets with a Jaccard similarity of at least ``threshold``.

    Uses a prefix-filtered join (Xiao, Wang, Lin and Yu, 2008), which has no false negatives. With
    each set sorted by ascending file frequency, two similar sets must share a file in their
    prefixes. Files used by most plans sort last and so generate no candidate pairs.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    min_jaccard = Fraction(threshold).limit_denominator(1_000_000)
    file_sets, members = _distinct_file_sets(objects)
    size = col("size")

    # Drop sets too small to reach the threshold even against a superset with one extra file.
    members = materialize(members.where(_meets_threshold(size, min_jaccard, size + 1)))
    file_frequencies = (
        members.groupBy("file_no").agg(F.count("*").alias("sets")).where("sets > 1")
    )
    shared_members = materialize(join_skewed(members, file_frequencies, ["file_no"]))
    # `rest` counts the files from this one on: the maximum overlap if it is the first shared file.
    prefixes = materialize(
        with_group_row_number(shared_members, ["set_no"], ["sets", "file_no"])
        .withColumn("rest", col("total") - col("number") + 1)
        .where(_meets_threshold(col("rest"), min_jaccard, size))
        .select("file_no", struct("size", "set_no", "rest").alias("set"))
    )
    # The smaller set of a pair needs a higher overlap ratio, so a shorter prefix is sufficient.
    min_overlap_ratio = 2 * min_jaccard / (1 + min_jaccard)
    short_prefixes = prefixes.where(
        _meets_threshold(col("set.rest"), min_overlap_ratio, col("set.size"))
    )
    max_overlap = least("one.rest", "other.rest")
    combined_size = col("one.size") + col("other.size")
    candidates = (
        join_skewed(
            short_prefixes.toDF("file_no", "one"),
            prefixes.toDF("file_no", "other"),
            ["file_no"],
        )
        .where(
            (col("one") < col("other"))
            & _meets_threshold(max_overlap, min_jaccard, combined_size - max_overlap)
        )
        .withColumn("sizes", combined_size)
        .selectExpr("one.set_no", "other.set_no AS other", "sizes")
        .distinct()
    )

    set_file_pairs = shared_members.select("set_no", "file_no")
    intersection_size = col("shared_files")
    union_size = col("sizes") - col("shared_files")
    similar_pairs = (
        join_skewed(candidates, set_file_pairs, ["set_no"])
        .join(
            set_file_pairs.toDF("other", "file_no"), ["other", "file_no"], "left_semi"
        )
        .groupBy("set_no", "other", "sizes")
        .agg(F.count("*").alias("shared_files"))
        .where(_meets_threshold(intersection_size, min_jaccard, union_size))
    )
    other_sets = file_sets.selectExpr("set_no AS other", "plan_id AS other_id")
    return join_skewed(
        join_skewed(similar_pairs, other_sets, ["other"]), file_sets, ["set_no"]
    ).select(
        *INSURER_MONTH,
        least("plan_id", "other_id").alias("plan_id_a"),
        greatest("plan_id", "other_id").alias("plan_id_b"),
        "shared_files",
        (intersection_size / union_size).alias("jaccard"),
    )
