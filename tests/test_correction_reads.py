"""A batch of corrections avoids redundant reads of the data it has stored."""

from collections import defaultdict

from rateatlas.jobs.upserts import current_objects
from rateatlas.plans.datasets import stream_dataset_retractions
from rateatlas.sources.dataset import Dataset
from rateatlas.streaming.corrections import corrected
from tests.builders import append_table_file, landed
from tests.support import assert_same_rows, with_row_counter


def test_current_objects_are_read_back_once(spark, warehouse, tmp_path, monkeypatch):
    original_read = Dataset.read
    row_counters = defaultdict(lambda: spark.sparkContext.accumulator(0))

    def read_with_counter(dataset, partitions=None):
        return with_row_counter(
            original_read(dataset, partitions), row_counters[dataset.name]
        )

    monkeypatch.setattr(Dataset, "read", read_with_counter)
    rows = [landed(["1"], [f"host/{n}"], minute=n, object_no=n % 4) for n in range(6)]
    append_table_file(tmp_path, "toc_objects", rows)
    stream_dataset_retractions(spark, str(tmp_path), warehouse.root)
    assert row_counters["current_objects"].value == 4


def test_nulls_duplicates_and_empty_arrays_are_counted_consistently_across_batches(
    spark, warehouse, tmp_path
):
    def run_batch(*rows):
        append_table_file(tmp_path, "toc_objects", list(rows))
        sizes_df = stream_dataset_retractions(spark, str(tmp_path), warehouse.root)
        return sizes_df.drop("reporting_month")

    first = landed(["1", None], ["x/a", "x/a", None], insurer="", object_no=1)
    no_plans = landed(None, ["x/b"], insurer="", object_no=2)
    undated = landed(["1"], ["x/c"], name="index")
    assert_same_rows(
        run_batch(first, first, no_plans, undated),
        [("", "a", 4, 1, 0), ("", None, 2, 1, 0)],
    )

    emptied = landed(["1"], [], insurer="", minute=1, object_no=1)
    mirror = landed(["1"], ["y/a"], insurer="", object_no=3)
    assert_same_rows(
        run_batch(first, emptied, mirror), [("", "a", 1, 1, 1), ("", None, 0, 0, 1)]
    )
    current_df = current_objects(corrected(warehouse)).read()
    assert_same_rows(
        current_df.select("object_no", "versions"), [(1, 2), (2, 1), (3, 1)]
    )
