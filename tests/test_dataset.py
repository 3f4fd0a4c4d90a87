"""Datasets are plain Parquet, apply each load once and never delete files."""

from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

from rateatlas.plans import monitors
from rateatlas.runtime import materialize, scratch_folder, scratch_path
from rateatlas.settings import DEFAULTS, apply_session_defaults
from rateatlas.sources.hadoop import Folder
from tests.support import (
    Crash,
    assert_same_rows,
    crash_on_move,
    crash_before_commit,
    local_path,
    read_published_parquet,
)

SCHEMA = "part string, key string, amount bigint"
KEY_COLUMNS = ["part", "key"]


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA)


@pytest.fixture
def table(warehouse):
    return warehouse.dataset("amounts", SCHEMA, ["part"])


def test_missing_dataset_reads_as_empty(table):
    assert table.read().columns == ["part", "key", "amount"]
    assert table.read().isEmpty()
    assert table.counts() == {}


def test_named_load_is_idempotent_after_compaction(warehouse, table, rows):
    for _ in range(2):
        reopened = warehouse.dataset("amounts", SCHEMA, ["part"])
        for load_id, amount in ("first", 2), ("second", 3):
            reopened.append(rows(("a", "x", amount)), load_id)
            reopened.record(load_id, rejected=amount)
        reopened.compact()

    assert_same_rows(read_published_parquet(table), [("a", "x", 2), ("a", "x", 3)])
    assert len(table.read().inputFiles()) == 1
    assert table.counts() == {"rejected": 5}


def test_replace_preserves_other_partitions_and_existing_files(table, rows):
    table.append(rows(("a/%41", "x", 1), ("", "x", 2), ("007", "x", 3)))
    first_path = table.path
    paths_before = set(local_path(table.path).rglob("*"))
    table.replace(rows(("a/%41", "y", 4)), partitions=[("a/%41",), ("",)])

    assert_same_rows(
        read_published_parquet(table), [("a/%41", "y", 4), ("007", "x", 3)]
    )
    assert_same_rows(table.read([("a/%41",)]), [("a/%41", "y", 4)])
    assert all(path.exists() for path in paths_before)
    assert table.retired_paths() == [first_path]
    [unchanged_file] = local_path(table.path).glob("part=007/*.parquet")
    assert unchanged_file.samefile(
        local_path(first_path) / "part=007" / unchanged_file.name
    )


def test_read_lists_only_requested_partitions(table, rows):
    names = ["a", "b}", "c*", "cc", "", "é :=#[x]\n"]
    table.append(rows(*((name, "x", 1) for name in names)))
    for name in names:
        assert [row.part for row in table.read([(name,), ("absent",)]).collect()] == [
            name
        ]


def test_partition_read_cost_does_not_grow_with_load_history(warehouse, table, rows):
    def count_path_lookups() -> int:
        with mock.patch.object(
            Folder, "_at", autospec=True, side_effect=Folder._at
        ) as spy:
            warehouse.dataset("amounts", SCHEMA, ["part"]).read([("a",)])
        return spy.call_count

    table.append(rows(("a", "x", 1)))
    initial_lookups = count_path_lookups()
    for part in "bcd":
        table.append(rows((part, "x", 1)))
    assert count_path_lookups() == initial_lookups


@pytest.mark.parametrize("write", ["append", "replace"])
def test_uncommitted_write_is_not_visible(table, rows, write):
    table.append(rows(("a", "x", 1)))
    with crash_before_commit("amounts"), pytest.raises(Crash):
        getattr(table, write)(rows(("a", "x", 2)))
    assert_same_rows(read_published_parquet(table), [("a", "x", 1)])


@pytest.mark.parametrize("target, after", [(r"v\d+/.*", 1), ("_added/.*", 0)])
def test_replay_completes_append_interrupted_while_moving_files(
    table, rows, target, after
):
    table.append(rows(("a", "x", 1)))
    new_rows = [(part, "y", 2) for part in "abc"]
    with crash_on_move("amounts", target, after), pytest.raises(Crash):
        table.append(rows(*new_rows), "second")
    table.append(rows(*new_rows), "second")
    assert_same_rows(read_published_parquet(table), [("a", "x", 1), *new_rows])


def test_appends_only_missing_keys_with_null_safe_matching(table, rows):
    table.append(table.missing(rows(("a", "x", 1), ("a", None, 1)), KEY_COLUMNS))
    table.append(
        table.missing(rows(("a", None, 2), ("a", "", 2), ("b", "x", 2)), KEY_COLUMNS)
    )
    assert_same_rows(
        table.read(), [("a", "x", 1), ("a", None, 1), ("a", "", 2), ("b", "x", 2)]
    )


def test_upsert_replaces_existing_rows_in_published_parquet(table, rows):
    table.upsert(
        rows(("a", "x", 1), ("a", None, 1), ("b", "z", 1), ("c", "z", 1)), KEY_COLUMNS
    )
    for _ in range(2):
        table.upsert(rows(("a", None, 10), ("a", "w", 10)), KEY_COLUMNS)
    table.upsert(rows(), KEY_COLUMNS, touched=rows(("c", "z", None)))
    expected = [("a", "x", 1), ("a", None, 10), ("a", "w", 10), ("b", "z", 1)]
    assert_same_rows(read_published_parquet(table), expected)


def test_append_explodes_arrays_in_scalar_columns(spark, table):
    array_rows = [("a", "x", [1, 1, None]), ("a", "y", []), ("b", "z", None)]
    table.append(
        spark.createDataFrame(
            array_rows, "part string, key string, amount array<bigint>"
        )
    )
    assert_same_rows(table.read(), [("a", "x", 1), ("a", "x", 1), ("a", "x", None)])


def test_clustering_sorts_keys_and_splits_skewed_key_across_files(spark, warehouse):
    key = when(col("id") % 2 == 0, "hot").otherwise((col("id") % 500).cast("string"))
    skewed_df = (
        spark.range(0, 40_000, 1, 16)
        .select(lit("a"), key, "id")
        .toDF("part", "key", "amount")
    )
    table = warehouse.dataset("amounts", SCHEMA, ["part"], cluster_by=["key"])
    table.append(skewed_df)

    paths = sorted(local_path(table.path).rglob("*.parquet"))
    keys_per_file = [pq.ParquetFile(path).read()["key"].to_pylist() for path in paths]
    keys_in_file_order = [key for keys in keys_per_file for key in keys]
    assert keys_in_file_order == sorted(keys_in_file_order)
    assert max(map(len, keys_per_file)) < 15_000


def test_scratch_paths_are_under_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert local_path(scratch_path(spark, "any")).is_relative_to(checkpoint_dir)
    assert all(
        str(checkpoint_dir) in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_folder_is_deleted_on_exit(spark):
    with scratch_folder(spark, "any") as folder:
        assert materialize(spark.range(3), f"{folder}/rows").count() == 3
    assert not local_path(folder).exists()


def test_job_leaves_session_config_unchanged(spark, odd_dir):
    session = spark.newSession()
    before = session.conf.getAll
    assert not monitors.stream_landing_rate(session, odd_dir).isEmpty()
    assert session.conf.getAll == before


def test_defaults_do_not_override_session_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "123")
    before = session.conf.getAll
    after = apply_session_defaults(session).conf.getAll
    assert before.items() < after.items()
    assert DEFAULTS.keys() <= after.keys()


def test_defaults_do_not_reenable_broadcast_joins(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert (
        "spark.sql.adaptive.autoBroadcastJoinThreshold"
        not in apply_session_defaults(session).conf.getAll
    )
