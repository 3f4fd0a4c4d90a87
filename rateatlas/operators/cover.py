"""Greedy set cover: a small set of files that covers every plan of an insurer and month.

Files are selected greedily by their number of uncovered plans, and those made redundant by later
selections are then pruned. A group within ``rows_per_task`` runs both steps in one task. A larger
one makes the same greedy selections in distributed batches until the remainder fits in a task.
"""

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, greatest, lit, struct, xxhash64

from rateatlas.functions.objects import evaluate_once
from rateatlas.operators.links import get_id_and_url_sets, explode_objects
from rateatlas.operators.skew import (
    ROWS_PER_TASK,
    join_skewed,
    with_group_row_number,
    split_by_group_size,
    union_all,
)
from rateatlas.runtime import materialize
from rateatlas.schemas import INSURER_MONTH
from rateatlas.tasks import apply_per_group

FILE_KEY = [*INSURER_MONTH, "url"]
PLAN_KEY = [*INSURER_MONTH, "plan_id"]


def _plans_by_url(plan_ids: list[str], urls: list[str]) -> dict[str, list[str]]:
    url_to_plans = defaultdict(list)
    for plan_id, url in zip(plan_ids, urls):
        url_to_plans[url].append(plan_id)
    return url_to_plans


def _greedy_set_cover(url_to_plans: dict[str, list[str]]) -> Iterator[tuple[int, str]]:
    """Yield ``(-gain, url)`` in selection order, where gain is the count of newly covered plans."""
    # Lazy greedy: gains never increase, so a popped file whose cached gain is current is the best.
    heap = sorted((-len(plans), url) for url, plans in url_to_plans.items())
    covered = set()
    while heap:
        cached_priority, url = heapq.heappop(heap)
        gain = sum(plan not in covered for plan in url_to_plans[url])
        if gain == -cached_priority:
            yield cached_priority, url
            covered.update(url_to_plans[url])
        elif gain:
            heapq.heappush(heap, (-gain, url))


def _select_from_top_candidates(
    plan_ids: list[str], urls: list[str], totals: list[int]
) -> Iterator[tuple]:
    """Select from the top-ranked of ``totals[0]`` files until an omitted file could rank higher."""
    url_to_plans = _plans_by_url(plan_ids, urls)
    cutoff = max((-len(plans), url) for url, plans in url_to_plans.items())
    selected = takewhile(
        lambda priority: priority <= cutoff or len(url_to_plans) == totals[0],
        _greedy_set_cover(url_to_plans),
    )
    return ((url,) for _, url in selected)


def _select_remaining_files(
    plan_ids: list[str], urls: list[str]
) -> Iterator[tuple[str]]:
    return ((url,) for _, url in _greedy_set_cover(_plans_by_url(plan_ids, urls)))


def _solve_cover(plan_ids: list[str], urls: list[str]) -> Iterator[tuple[str, int]]:
    url_to_plans = _plans_by_url(plan_ids, urls)
    selected_urls = [url for _, url in _greedy_set_cover(url_to_plans)]
    coverage_counts = Counter(
        plan for url in selected_urls for plan in url_to_plans[url]
    )
    for url in reversed(selected_urls):
        if all(coverage_counts[plan] > 1 for plan in url_to_plans[url]):
            coverage_counts.subtract(url_to_plans[url])
        else:
            yield url, len(url_to_plans[url])


def _solve_cover_per_group(pairs: DataFrame) -> DataFrame:
    return apply_per_group(
        pairs,
        INSURER_MONTH,
        _solve_cover,
        ["plan_id", "url"],
        "url string, plan_ids bigint",
    )


def _find_locally_best_files(scored_pairs: DataFrame) -> DataFrame:
    """Return the files with the lowest ``bid`` for every one of their plans. No two share a plan."""
    best_per_plan = scored_pairs.groupBy(*PLAN_KEY).agg(
        F.min(struct("bid", "url", "plan_ids")).alias("best")
    )
    return materialize(
        best_per_plan.groupBy(*INSURER_MONTH, "best.url", "best.plan_ids")
        .count()
        .where("count = plan_ids")
        .select(*FILE_KEY)
    )


def _count_plans_per_file(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*FILE_KEY).agg(count("*").alias("plan_ids"))


def _filter_uncovered_pairs(pairs: DataFrame, files: DataFrame) -> DataFrame:
    covered_plans = (
        join_skewed(pairs, files, FILE_KEY, "left_semi").select(*PLAN_KEY).distinct()
    )
    return join_skewed(pairs, covered_plans, PLAN_KEY, "left_anti")


def _next_choices(uncovered: DataFrame, rows_per_task: int) -> DataFrame:
    """Return a batch of files that the greedy algorithm is guaranteed to select.

    Two strategies are combined. A file that outranks all files it shares a plan with is always
    selected eventually, which resolves most of a group with little overlap in one pass. One task
    also runs the greedy algorithm on as many top-ranked files as fit, which resolves a chain of
    tied files a whole range at a time.
    """
    gains = _count_plans_per_file(uncovered).withColumn("bid", -col("plan_ids"))
    ranked = materialize(with_group_row_number(gains, INSURER_MONTH, ["bid", "url"]))
    max_files = greatest(rows_per_task / col("plan_ids"), lit(1)).alias("room")
    file_limits = ranked.where("number = 1").select(*INSURER_MONTH, max_files)
    scored_pairs = join_skewed(
        uncovered, join_skewed(ranked, file_limits, INSURER_MONTH), FILE_KEY
    )
    top_candidates = scored_pairs.where("number <= room")
    input_cols = ["plan_id", "url", "total"]
    selected = apply_per_group(
        top_candidates,
        INSURER_MONTH,
        _select_from_top_candidates,
        input_cols,
        "url string",
    )
    return selected.union(_find_locally_best_files(scored_pairs)).distinct()


def _distributed_greedy_cover(pairs: DataFrame, rows_per_task: int) -> DataFrame:
    """Run greedy set cover in passes, each reading only the pairs that are still uncovered."""
    selected_dfs = []
    while pairs is not None:
        batch = materialize(_next_choices(pairs, rows_per_task))
        small_groups, pairs = split_by_group_size(
            _filter_uncovered_pairs(pairs, batch), INSURER_MONTH, rows_per_task
        )
        remaining_files = apply_per_group(
            small_groups,
            INSURER_MONTH,
            _select_remaining_files,
            ["plan_id", "url"],
            "url string",
        )
        selected_dfs += [batch, remaining_files]
    return materialize(union_all(selected_dfs))


def _prune_redundant_files(pairs: DataFrame, rows_per_task: int) -> DataFrame:
    """Iteratively keep files that uniquely cover a plan and drop redundant ones until none remain."""
    retained_dfs = []
    while True:
        small_groups, pairs = split_by_group_size(pairs, INSURER_MONTH, rows_per_task)
        retained_dfs.append(_solve_cover_per_group(small_groups).select(*FILE_KEY))
        if pairs is None:
            return materialize(union_all(retained_dfs))
        files_per_plan = pairs.groupBy(*PLAN_KEY).agg(
            count("*").alias("files"), F.min("url").alias("url")
        )
        required_files = materialize(
            files_per_plan.where("files = 1").select(*FILE_KEY).distinct()
        )
        retained_dfs.append(required_files)
        uncovered = materialize(_filter_uncovered_pairs(pairs, required_files))
        hash_priority = xxhash64(lit(len(retained_dfs)), "url")
        redundant_files = _find_locally_best_files(
            join_skewed(
                uncovered, _count_plans_per_file(uncovered), FILE_KEY
            ).withColumn("bid", hash_priority)
        )
        pairs = join_skewed(uncovered, redundant_files, FILE_KEY, "left_anti")


def _build_candidate_pairs(objects: DataFrame) -> DataFrame:
    """Return distinct (``plan_id``, ``url``) pairs, excluding files that can never be selected.

    Files that are listed with the same plan lists always tie, so only the smallest URL can be
    selected. They are deduplicated by a 128-bit digest before the plan-file pairs are exploded.
    """
    digest_fields = "high", "low"
    digest = struct(
        *(xxhash64(lit(field), "plan_ids").alias(field) for field in digest_fields)
    )
    id_and_url_sets = get_id_and_url_sets(objects).withColumn(
        "digest", evaluate_once(digest)
    )
    listings = explode_objects(id_and_url_sets, explode("urls").alias("url"))
    digest_sums = (
        F.sum(col("digest")[field].cast("decimal(20, 0)")).alias(field)
        for field in digest_fields
    )
    deduplicated_files = (
        listings.groupBy(*FILE_KEY)
        .agg(*digest_sums)
        .groupBy(*digest_fields, *INSURER_MONTH)
        .agg(F.min("url").alias("url"))
    )
    # URLs share long prefixes, so leading the join key with a hash makes the sort much faster.
    hash_cols = {"hash": xxhash64(*FILE_KEY)}
    return (
        listings.withColumns(hash_cols)
        .join(
            deduplicated_files.withColumns(hash_cols),
            [*hash_cols, *FILE_KEY],
            "left_semi",
        )
        .select(*INSURER_MONTH, explode("plan_ids").alias("plan_id"), "url")
        .distinct()
    )


def download_cover(objects: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Return the selected files, each with the number of plan ids that it covers."""
    small_groups, large_groups = split_by_group_size(
        _build_candidate_pairs(objects), INSURER_MONTH, rows_per_task
    )
    cover = _solve_cover_per_group(small_groups)
    if large_groups is None:
        return cover
    selected_pairs = join_skewed(
        large_groups,
        _distributed_greedy_cover(large_groups, rows_per_task),
        FILE_KEY,
        "left_semi",
    )
    pruned_pairs = join_skewed(
        large_groups,
        _prune_redundant_files(selected_pairs, rows_per_task),
        FILE_KEY,
        "left_semi",
    )
    return cover.unionByName(_count_plans_per_file(pruned_pairs))
