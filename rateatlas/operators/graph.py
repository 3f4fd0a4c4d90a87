"""Graph searches over many independent groups, such as one per insurer and month.

A group whose row count is within ``rows_per_task`` is solved by a single task. Larger groups
are processed with iterative distributed joins until they fit in a task or converge.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from rateatlas.operators.skew import ROWS_PER_TASK, join_skewed, split_by_group_size
from rateatlas.runtime import materialize, scratch_path
from rateatlas.tasks import apply_per_group

ENDPOINT_COLUMNS = ("source", "target")


def _union_find(sources: list[str], targets: list[str]) -> Iterator[tuple[str, str]]:
    parent = {node: node for node in sources + targets}

    def find_root(node: str) -> str:
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for source, target in zip(sources, targets):
        source_root = find_root(source)
        target_root = find_root(target)
        parent[max(source_root, target_root)] = min(source_root, target_root)
    return ((node, find_root(node)) for node in parent)


def connected_components(
    edges: DataFrame,
    group_cols: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
    seed: int = 0,
) -> DataFrame:
    """Assign each ``node`` of the ``source``-``target`` edges to a ``component``.

    A component is identified by one of its nodes.
    """
    small_groups, large_groups = split_by_group_size(
        edges.select(*group_cols, *ENDPOINT_COLUMNS), group_cols, rows_per_task
    )
    components = apply_per_group(
        small_groups,
        group_cols,
        _union_find,
        ENDPOINT_COLUMNS,
        "node string, component string",
    )
    if large_groups is None:
        return components
    return materialize(
        components.unionByName(
            contracted_components(large_groups, group_cols, rows_per_task, seed)
        )
    )


def _contract_edges(
    edges: DataFrame, group_cols: Sequence[str], priorities: dict[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Return the ``node``-to-``hub`` mapping and the distinct edges remaining between hubs.

    A node's hub is the node with the smallest priority value among itself and its neighbours.
    """
    source, target = (
        struct(priorities[endpoint].alias("lot"), col(endpoint).alias("hub"))
        for endpoint in ENDPOINT_COLUMNS
    )
    hubs = materialize(
        edges.withColumn("node", explode(array(*ENDPOINT_COLUMNS)))
        .groupBy("node", *group_cols)
        .agg(F.min(least(source, target))["hub"].alias("hub"))
    )
    contracted = edges
    for endpoint in ENDPOINT_COLUMNS:
        with_hub = join_skewed(
            contracted,
            hubs.withColumnRenamed("node", endpoint),
            [*group_cols, endpoint],
        )
        contracted = with_hub.withColumn(endpoint, col("hub")).drop("hub")
    hub_edges = contracted.where("source != target").select(
        *group_cols,
        least(*ENDPOINT_COLUMNS).alias("source"),
        greatest(*ENDPOINT_COLUMNS).alias("target"),
    )
    return hubs, hub_edges.distinct()


def contracted_components(
    edges: DataFrame,
    group_cols: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
    seed: int = 0,
) -> DataFrame:
    """Compute ``connected_components`` for groups that may be large. The edges are read twice.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the
    neighbour with the smallest hash. Each pass removes a constant fraction of the nodes regardless
    of the graph's shape, so even a long chain takes O(log n) passes.
    """
    priorities = {
        endpoint: xxhash64(lit(seed), endpoint) for endpoint in ENDPOINT_COLUMNS
    }
    hubs, hub_edges = _contract_edges(edges, group_cols, priorities)
    hub_components = connected_components(
        hub_edges, group_cols, rows_per_task, seed + 1
    )
    expanded = join_skewed(
        hubs,
        hub_components.withColumnRenamed("node", "hub"),
        [*group_cols, "hub"],
        "left",
    )
    return expanded.select(
        *group_cols, "node", coalesce("component", "hub").alias("component")
    )


def min_label_components(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Label each ``node`` of a single graph of any size with its ``component``'s smallest node.

    The ``source``-``target`` edges are read twice, and contracted by joins until none remain.
    """
    # Alternate strategies: merging by smallest id collapses a star in one pass, and merging by
    # hash shortens a chain.
    use_hash = depth % 2
    priorities = {
        endpoint: xxhash64(lit(depth), endpoint) if use_hash else lit(0)
        for endpoint in ENDPOINT_COLUMNS
    }
    hubs, hub_edges = _contract_edges(edges, [], priorities)
    hub_edges = materialize(hub_edges)
    if not hub_edges.isEmpty():
        hub_components = min_label_components(hub_edges, depth + 1).toDF("hub", "upper")
        expanded = join_skewed(hubs, hub_components, ["hub"], "left")
        hubs = expanded.select("node", coalesce("upper", "hub").alias("hub"))
    if not use_hash:
        return hubs.withColumnRenamed("hub", "component")
    hubs = materialize(hubs)
    min_nodes = hubs.groupBy("hub").agg(F.min("node").alias("component"))
    return join_skewed(hubs, min_nodes, ["hub"]).drop("hub")


def _breadth_first_search(
    sets: list, members: list[str], labels: list[str | None]
) -> Iterator[tuple]:
    unlabelled_by_set = defaultdict(list)
    sets_by_member = defaultdict(list)
    frontier = {}

    def update_min_label(min_labels: dict, key, label: str) -> None:
        min_labels[key] = min(label, min_labels.get(key, label))

    for set_id, member, label in zip(sets, members, labels):
        if label is None:
            unlabelled_by_set[set_id].append(member)
            sets_by_member[member].append(set_id)
        else:
            update_min_label(frontier, set_id, label)
    hops = 0
    while frontier:
        hops, reached = hops + 1, {}
        for set_id, label in frontier.items():
            for member in unlabelled_by_set.pop(set_id, []):
                if member in sets_by_member:
                    update_min_label(reached, member, label)
        frontier = {}
        for member, label in reached.items():
            yield member, label, hops
            for set_id in sets_by_member.pop(member):
                update_min_label(frontier, set_id, label)
    yield from ((member, None, None) for member in sets_by_member)


def _breadth_first_search_by_joins(
    memberships: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute ``propagate_nearest_labels`` with joins over materialized memberships.

    Each hop writes only the newly reached members.
    """
    member_key = [*group_cols, "member"]
    set_key = [*group_cols, "set_id"]
    min_label = F.min("label").alias("label")
    unlabelled = memberships.where("label is null").drop("label")
    labelled = memberships.where("label is not null")
    recent_levels = []
    scratch_dir = scratch_path(memberships.sparkSession, "reached")
    for hops in count(1):
        frontier = labelled.groupBy(*set_key).agg(min_label)
        reached = (
            join_skewed(unlabelled, frontier, set_key)
            .groupBy(*member_key)
            .agg(min_label)
        )
        # An already visited neighbour can only be in the previous two BFS levels.
        for visited in recent_levels:
            reached = join_skewed(reached, visited, member_key, "left_anti")
        reached = materialize(reached, f"{scratch_dir}/hops={hops}")
        if reached.isEmpty():
            break
        labelled = join_skewed(unlabelled, reached, member_key)
        recent_levels = [*recent_levels[-1:], reached]
    all_reached = memberships.sparkSession.read.parquet(scratch_dir)
    return join_skewed(
        unlabelled.select(*member_key).distinct(), all_reached, member_key, "left"
    )


def propagate_nearest_labels(
    memberships: DataFrame,
    group_cols: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Assign each unlabelled ``member`` the smallest ``label`` among its nearest labelled members.

    Each input row links a ``member`` to a ``set_id``; members of the same set are one hop apart.
    The search alternates between sets and members, so it never generates member pairs.
    ``label`` and ``hops`` are null for unreachable members.
    """
    small_groups, large_groups = split_by_group_size(
        memberships, group_cols, rows_per_task
    )
    input_cols = ["set_id", "member", "label"]
    output_schema = "member string, label string, hops int"
    propagated = apply_per_group(
        small_groups, group_cols, _breadth_first_search, input_cols, output_schema
    )
    return (
        propagated
        if large_groups is None
        else propagated.unionByName(
            _breadth_first_search_by_joins(large_groups, group_cols)
        )
    )
