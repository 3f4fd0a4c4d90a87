"""Test that plan writes bound the sort size per task when a few objects explode into many links."""

import pyarrow.parquet as pq
import pytest

from rateatlas.plans import datasets
from rateatlas.sources import dataset
from tests.builders import append_table_file, landed
from tests.support import local_path

PLANS, FILES, ROWS_PER_TASK = 4, 3_000, 1_000


@pytest.fixture
def wide_dir(tmp_path, monkeypatch) -> str:
    """Create input data with one object whose plans each have more links than the per-task limit."""
    monkeypatch.setattr(dataset, "UNPACKED_ROWS_PER_TASK", ROWS_PER_TASK, raising=False)
    high_fanout_row = landed(
        map(str, range(PLANS)), [f"host/NY_{n}" for n in range(FILES)]
    )
    append_table_file(
        tmp_path / "tables",
        "toc_objects",
        [high_fanout_row, landed(["0"], None), landed(["0"], [])],
    )
    return str(tmp_path / "tables")


def assert_balanced_write_tasks(plan_dataset: dataset.Dataset) -> None:
    row_counts = [
        pq.read_metadata(path).num_rows
        for path in local_path(plan_dataset.path).rglob("*.parquet")
    ]
    assert sum(row_counts) == plan_dataset.read().distinct().count() == PLANS * FILES
    assert max(row_counts) <= 1.5 * ROWS_PER_TASK


def test_refresh_balances_plan_appends(spark, wide_dir, warehouse):
    [month_summary] = datasets.refresh_monthly_results(
        spark, wide_dir, warehouse.root
    ).collect()
    assert month_summary.rows_after == PLANS * FILES
    assert_balanced_write_tasks(warehouse.plan())


def test_lookup_balances_plan_rebuild(spark, wide_dir, warehouse):
    assert (
        datasets.state_plan_lookup(spark, wide_dir, warehouse.root).count()
        == PLANS * FILES
    )
    assert_balanced_write_tasks(warehouse.plan())


def test_stream_balances_plan_appends(spark, wide_dir, warehouse):
    datasets.stream_monthly_plans(spark, wide_dir, warehouse.root)
    assert_balanced_write_tasks(warehouse.plan())


def test_corrections_stream_balances_plan_rebuild(spark, wide_dir, warehouse):
    assert (
        datasets.stream_dataset_retractions(spark, wide_dir, warehouse.root).count()
        == FILES
    )
    assert_balanced_write_tasks(datasets.corrected(warehouse).plan())


def test_stream_balances_appends_for_single_plan_type(spark, wide_dir, warehouse):
    datasets.stream_state_plan_datasets(spark, wide_dir, warehouse.root)
    assert_balanced_write_tasks(warehouse.plan("PPO"))


def test_stream_balances_plan_appends_by_bytes_for_long_file_names(
    spark, tmp_path, monkeypatch, warehouse
):
    bytes_per_task, long_name = 2**19, "n" * 2_000
    monkeypatch.setattr(
        dataset, "UNPACKED_BYTES_PER_TASK", bytes_per_task, raising=False
    )
    urls = [None, *(f"host/{long_name}_{n}" for n in range(1, FILES))]
    append_table_file(tmp_path / "tables", "toc_objects", [landed(["0", "1"], urls)])
    datasets.stream_state_plan_datasets(spark, str(tmp_path / "tables"), warehouse.root)

    plan_dataset = warehouse.plan("PPO")
    row_counts = [
        pq.read_metadata(path).num_rows
        for path in local_path(plan_dataset.path).rglob("*.parquet")
    ]
    assert sum(row_counts) == plan_dataset.read().distinct().count() == 2 * FILES
    assert max(row_counts) * len(long_name) <= 1.5 * bytes_per_task
