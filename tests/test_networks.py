"""Compare graph and set cover jobs with brute-force results, in single-task and distributed modes."""

import random
from collections import Counter, defaultdict
from itertools import combinations
from unittest import mock

import pytest

from rateatlas.operators.cover import download_cover
from rateatlas.operators.networks import find_network_components, find_similar_file_sets
from rateatlas.operators.states import infer_states_from_neighbours
from rateatlas.plans import networks
from rateatlas.runtime import materialize
from tests import brute_force as slow
from tests.builders import FEBRUARY, landed, create_objects_df, create_states_df
from tests.support import assert_same_rows, read_table_rows


@pytest.fixture
def objects(data_dir):
    return read_table_rows(data_dir, "toc_objects")


def expected_components(objects):
    for insurer_month, rows in slow.group_by_insurer_month(objects).items():
        plans_by_url = slow.plans_by_url(rows)
        for component in slow.merge_overlapping(plans_by_url.values()):
            file_count = sum(1 for plans in plans_by_url.values() if plans & component)
            yield from (
                (*insurer_month, plan_id, min(component), len(component), file_count)
                for plan_id in component
            )


def test_components_match_brute_force(spark, data_dir, objects):
    actual_df = networks.plan_network_components(spark, data_dir)
    assert_same_rows(actual_df, expected_components(objects))


def test_distributed_components_match_brute_force(spark):
    names = [str(n) for n in random.Random(1).sample(range(10_000), 401)]
    rows = [landed([names[n]], names[n : n + 2]) for n in range(400) if n != 300]
    rows += [landed(["alone"], ["own"]), landed(["1", "2"], ["1"], FEBRUARY)]
    actual_df = find_network_components(
        create_objects_df(spark, rows), rows_per_task=250
    )
    assert_same_rows(actual_df, expected_components(rows))


def test_identity_clusters_match_brute_force(spark, data_dir, objects):
    plan_ids_by_insurer = defaultdict(lambda: defaultdict(set))
    for row in objects:
        for plan in slow.get_plans(row):
            if (plan["plan_id"] or "").strip("0- "):
                name = (plan["plan_name"] or "").strip(" ").encode().lower()
                plan_ids_by_insurer[row["insurer"]][name].add(plan["plan_id"])
    expected = []
    for insurer, ids_by_name in plan_ids_by_insurer.items():
        singletons = [{plan_id} for ids in ids_by_name.values() for plan_id in ids]
        same_name_groups = [
            ids for name, ids in ids_by_name.items() if name and len(ids) <= 5
        ]
        for cluster in slow.merge_overlapping(singletons + same_name_groups):
            expected += [
                (insurer, plan_id, min(cluster), len(cluster)) for plan_id in cluster
            ]
    assert_same_rows(networks.plan_identity_clusters(spark, data_dir), expected)


def expected_states(objects, state_codes):
    for insurer_month, rows in slow.group_by_insurer_month(objects).items():
        url_sets = [set(slow.get_urls(row)) - {None} for row in rows]
        states_by_url = {
            url: [token for token in slow.state_pieces(url) if token in state_codes]
            for url in set().union(*url_sets)
        }
        nearest, previous = {
            url: (0, states[0]) for url, states in states_by_url.items() if states
        }, None
        while nearest != previous:
            previous = dict(nearest)
            for urls in url_sets:
                if candidates := [
                    (nearest[url][0] + 1, nearest[url][1])
                    for url in urls
                    if url in nearest
                ]:
                    nearest |= {
                        url: min(min(candidates), nearest.get(url, min(candidates)))
                        for url in urls
                    }
        yield from (
            (*insurer_month, url, *nearest.get(url, (None, None))[::-1])
            for url in states_by_url
        )


def test_state_propagation_matches_brute_force(spark, data_dir, objects):
    state_codes = {
        row["state_code"] for row in read_table_rows(data_dir, "state_codes")
    }
    actual_df = networks.propagate_file_states(spark, data_dir)
    assert_same_rows(actual_df, expected_states(objects, state_codes))


@pytest.mark.parametrize("rows_per_task", [2, 11, 1000])
def test_states_propagate_transitively_for_any_task_size(spark, rows_per_task):
    chain = ["NY_end", "a", "b", "c", "x_y_CA"]
    rows = [landed([], chain[n : n + 2]) for n in range(4)]
    rows += [
        landed([], ["b", "d"]),
        landed([], ["x", "y", "z"]),
        landed([], chain, FEBRUARY),
    ]
    actual_df = infer_states_from_neighbours(
        create_objects_df(spark, rows),
        create_states_df(spark, "NY", "CA"),
        rows_per_task,
    )
    assert_same_rows(actual_df, expected_states(rows, {"NY", "CA"}))


def assert_valid_set_cover(cover_df, objects):
    selected_by_month = defaultdict(list)
    for insurer, month, url, plan_count in cover_df.collect():
        selected_by_month[insurer, month].append((url, plan_count))
    for month, rows in slow.group_by_insurer_month(objects).items():
        plans_by_url, selected = slow.plans_by_url(rows), selected_by_month.pop(
            month, []
        )
        coverage_counts = Counter(
            plan for url, _ in selected for plan in plans_by_url[url]
        )
        assert set(coverage_counts) == set().union(*plans_by_url.values())
        assert len(selected) <= len(slow.greedy_cover(plans_by_url))
        for url, plan_count in selected:
            assert plan_count == len(plans_by_url[url])
            assert any(coverage_counts[plan] == 1 for plan in plans_by_url[url])
    assert not selected_by_month


def test_set_cover_is_complete_small_and_non_redundant(spark, data_dir, objects):
    assert_valid_set_cover(networks.small_download_cover(spark, data_dir), objects)


@pytest.mark.parametrize("rows_per_task", [1, 60])
def test_distributed_set_cover_is_valid(spark, rows_per_task):
    rng = random.Random(3)
    rows = [landed(map(str, rng.sample(range(25), 3)), [f"file{n}"]) for n in range(25)]
    # Greedy selects both wide files first. Each ends up redundant, but only one can be removed.
    rows += [
        landed(["s", "a", "b", "c"], ["wide1"]),
        landed(["s", "d", "e", "f"], ["wide2"]),
    ]
    rows += [landed([name, name * 2], [f"narrow_{name}"]) for name in "abcdef"]
    rows += [landed(["1"], ["only"], FEBRUARY)]
    assert_valid_set_cover(
        download_cover(create_objects_df(spark, rows), rows_per_task), rows
    )


def test_set_cover_of_long_uniform_chain_avoids_one_iteration_per_file(spark):
    rows = [landed([str(n), str(n + 1)], [f"{n:04}"]) for n in range(1999)]
    selected = {
        int(row.url)
        for row in download_cover(create_objects_df(spark, rows), 1500).collect()
    }
    assert all(n - 1 in selected or n in selected for n in range(2000))
    assert not any({n - 1, n + 1} <= selected for n in selected)
    assert len(selected) <= 1.25 * 1000


def test_distributed_set_cover_of_overlapping_files_is_no_larger_than_greedy(spark):
    rows = [landed(map(str, range(n, n + 40)), [f"{n:04}"]) for n in range(600)]
    assert_valid_set_cover(
        download_cover(create_objects_df(spark, rows), rows_per_task=6_000), rows
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_similarity_search_finds_all_pairs_meeting_jaccard_threshold(spark, threshold):
    rng = random.Random(5)
    url_sets = {
        frozenset(["all", *rng.sample("abcdefghij", rng.randint(0, 10))])
        for _ in range(300)
    }
    urls_by_plan = {f"{n:03}": urls for n, urls in enumerate(url_sets)}
    expected = [
        (
            plan_a,
            plan_b,
            len(urls_a & urls_b),
            len(urls_a & urls_b) / len(urls_a | urls_b),
        )
        for (plan_a, urls_a), (plan_b, urls_b) in combinations(urls_by_plan.items(), 2)
        if len(urls_a & urls_b) / len(urls_a | urls_b) >= threshold
    ]
    rows = [landed([plan_id], urls) for plan_id, urls in urls_by_plan.items()]
    actual_df = find_similar_file_sets(create_objects_df(spark, rows), threshold)
    assert_same_rows(actual_df.drop("insurer", "reporting_month"), expected)


def test_files_with_identical_plans_do_not_trigger_distributed_set_cover(spark):
    rows = [
        landed(map(str, range(n, n + 30)), [f"{n}-{k}" for k in range(50)])
        for n in (0, 20)
    ]
    with mock.patch(
        "rateatlas.operators.cover._next_choices", side_effect=AssertionError
    ):
        cover_df = download_cover(
            create_objects_df(spark, rows + rows), rows_per_task=100
        )
    assert_same_rows(cover_df.select("url", "plan_ids"), [("0-0", 30), ("20-0", 30)])


def test_similarity_search_materializes_each_url_once(spark):
    urls = [f"file{n}" for n in range(12)]
    rows = [landed(["a", "b"], urls[:10]), landed(["c"], urls), landed(["d"], urls[:5])]
    with mock.patch(
        "rateatlas.operators.networks.materialize", side_effect=materialize
    ) as spy:
        actual_df = find_similar_file_sets(create_objects_df(spark, rows))
    materialized_dfs = [call.args[0] for call in spy.call_args_list]
    assert sum(df.count() for df in materialized_dfs if "url" in df.columns) == len(
        urls
    )
    assert_same_rows(
        actual_df.drop("insurer", "reporting_month"), [("a", "c", 10, 10 / 12)]
    )
