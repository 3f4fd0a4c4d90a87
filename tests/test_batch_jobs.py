"""Test how batch jobs update their tables across multiple runs."""

import pytest

from rateatlas.jobs import upserts
from rateatlas.jobs.datasets import (
    Delivery,
    run_lookup,
    compact_index,
    append_to_index,
    rebuild_datasets,
    rebuild_index,
    rebuild_plans,
)
from rateatlas.operators.index import index_rows
from rateatlas.plans import catalogs
from rateatlas.sources.tables import read_table
from tests.builders import FEBRUARY, BASE_TIMESTAMP, at, landed, create_objects_df, plan
from tests.support import (
    Crash,
    assert_matches_sql,
    assert_same_rows,
    crash_before_commit,
    local_path,
    read_published_parquet,
    read_table_rows,
)

MARCH_INDEX_NAME = "2025-03-01_index"


@pytest.fixture
def deliver(spark):
    return lambda *rows: Delivery.of(create_objects_df(spark, list(rows)))


def test_backfill_overwrites_only_delivered_months(warehouse, deliver):
    first_delivery = deliver(
        landed(["1"], ["a"]),
        landed(["1"], ["b"], FEBRUARY),
        landed(["1"], ["c"], MARCH_INDEX_NAME),
    )
    rebuild_index(first_delivery, warehouse, at(1))
    second_delivery = deliver(
        landed(["1"], ["d"]),
        landed([], ["c"], MARCH_INDEX_NAME),
        landed(["1"], ["e"], "undated"),
    )
    index = rebuild_index(second_delivery, warehouse, at(2))

    result_df = read_published_parquet(index).select("url", "date_index_processed")
    assert_same_rows(result_df, [("d", at(2)), ("b", at(1))])
    assert index.counts() == {"undated_rows": 1}


def test_incremental_load_appends_only_new_urls_per_month(warehouse, deliver):
    index = warehouse.index()
    append_to_index(deliver(landed(["1"], ["a", None])), index, at(1))
    second_delivery = deliver(
        landed(["1"], ["a", None, "b"]), landed(["1"], ["a"], FEBRUARY)
    )
    append_to_index(second_delivery, index, at(2))
    append_to_index(second_delivery, index, at(3))

    assert_same_rows(
        index.read().select("reporting_month", "url", "date_index_processed"),
        [
            ("01-2025", "a", at(1)),
            ("01-2025", None, at(1)),
            ("01-2025", "b", at(2)),
            ("02-2025", "a", at(2)),
        ],
    )


def test_lookups_and_subsets_apply_filter_parameters(warehouse, deliver):
    plans = [plan("1", "A PPO"), plan("2", "B HMO")]
    delivery = deliver(landed(plans, ["x/NY_1", "x/a_b_CA_2", "y/a_b_CA_2"]))
    rebuild_datasets(delivery, warehouse, BASE_TIMESTAMP)
    new_york = run_lookup(warehouse, "NY", "PPO")
    california = run_lookup(warehouse, "CA", "HMO")

    assert_same_rows(new_york.read().select("file_url", "plan_id"), [("x/NY_1", "1")])
    assert_same_rows(
        california.read().select("file_url", "plan_id"),
        [("x/a_b_CA_2", "2"), ("y/a_b_CA_2", "2")] * 2,
    )
    assert rebuild_index(delivery, warehouse, BASE_TIMESTAMP, "CA").read().count() == 2
    assert rebuild_plans(delivery, warehouse, "HMO").read().count() == 3
    assert warehouse.plan().read().count() == 6

    rebuild_datasets(deliver(landed(plans, ["x/TX_1"])), warehouse, BASE_TIMESTAMP)
    assert run_lookup(warehouse, "NY", "PPO").read().isEmpty()


def test_single_month_lookup_reads_and_overwrites_only_that_partition(
    warehouse, deliver
):
    def load(plan_id):
        monthly_rows = (
            landed([plan_id], ["x/NY_1"], name) for name in (FEBRUARY, MARCH_INDEX_NAME)
        )
        rebuild_datasets(deliver(*monthly_rows), warehouse, BASE_TIMESTAMP)

    load("old")
    run_lookup(warehouse, "NY", "PPO")
    load("new")
    # Corrupt the February partitions so that the lookup fails if it reads them.
    for dataset in warehouse.index(), warehouse.plan():
        for path in local_path(dataset.path).glob(
            "*/reporting_month=02-2025/*.parquet"
        ):
            path.write_bytes(b"not Parquet")
    for _ in range(2):
        result = run_lookup(warehouse, "NY", "PPO", [("acme", "03-2025")])
    published_df = read_published_parquet(result).select("reporting_month", "plan_id")
    assert_same_rows(published_df, [("02-2025", "old"), ("03-2025", "new")])


def test_interrupted_compaction_preserves_all_urls(spark, warehouse):
    index = warehouse.index()
    for minute, urls in enumerate([["a", None], ["a", None, "b"]]):
        index.append(
            index_rows(create_objects_df(spark, [landed(["1"], urls)]), at(minute))
        )
    with crash_before_commit("index"), pytest.raises(Crash):
        compact_index(index)
    assert warehouse.index().read().count() == 5

    assert_same_rows(
        compact_index(index).select("url", "copies"), [("a", 2), (None, 2), ("b", 1)]
    )
    assert_same_rows(
        read_published_parquet(index).select("url", "date_index_processed"),
        [("a", at(0)), (None, at(0)), ("b", at(1))],
    )


@pytest.fixture
def loads(spark, odd_dir):
    """Split the edge-case objects into two overlapping loads."""
    rows = read_table_rows(odd_dir, "toc_objects")
    return [create_objects_df(spark, rows[:300]), create_objects_df(spark, rows[200:])]


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0, 0)])
def test_object_upsert_is_idempotent_and_order_independent(
    odd_dir, warehouse, loads, order
):
    for load_index in order:
        upserts.upsert_objects(loads[load_index], warehouse)
    current_df = upserts.current_objects(warehouse).read().drop("month")
    assert_matches_sql(current_df, catalogs.UPSERT_CORRECTED_OBJECTS_SQL, odd_dir)


def test_registry_merge_is_idempotent_and_order_independent(
    spark, odd_dir, warehouse, loads
):
    upserts.register_index(read_table(spark, odd_dir, "stored_index"), warehouse)
    for load_index in (1, 0, 1):
        upserts.register_objects(loads[load_index], warehouse)
    changes_df = upserts.registry_changes(warehouse)
    assert_matches_sql(changes_df, catalogs.MERGE_FILE_REGISTRY_SQL, odd_dir)
