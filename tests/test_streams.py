"""Test that streaming output matches batch output across micro-batch boundaries and restarts."""

import json
import os
from functools import partial
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from rateatlas.jobs.datasets import Delivery, run_lookup, rebuild_index
from rateatlas.jobs.ingest import dataset_sizes, ingest
from rateatlas.operators.index import INDEX_KEY
from rateatlas.operators.links import filter_dated, get_files_with_plans, plan_rows
from rateatlas.operators.lookup import match_files_to_plans
from rateatlas.plans import chunks, datasets, lookups, monitors
from rateatlas.plans.datasets import PROCESSED_AT
from rateatlas.sources.chunks import (
    add_to_manifest,
    find_chunk_files,
    stream_chunk_files,
    write_chunk_files,
)
from rateatlas.sources.dataset import Dataset
from rateatlas.sources.tables import read_table, stream_table
from rateatlas.streaming import corrections, files
from rateatlas.streaming import datasets as loads
from rateatlas.streaming import monitors as figures
from rateatlas.streaming.runner import MICRO_BATCH_INTERVAL, AVAILABLE_NOW, run_stream
from tests import brute_force as slow
from tests.builders import (
    FEBRUARY,
    JANUARY,
    BASE_TIMESTAMP,
    append_table_file,
    at,
    make_chunk_row,
    make_fetch_row,
    create_df,
    item,
    landed,
    plan,
)
from tests.support import (
    Crash,
    assert_matches_sql,
    assert_same_rows,
    crash_on_move,
    crash_before_commit,
    local_path,
    read_published_parquet,
    read_table_rows,
)


def run_with_crash(start_stream, table: str, after_loads: int = 1):
    """Run a stream with a failure injected while writing to ``table``, then restart it."""
    injected_crash = crash_before_commit(table, after_loads)
    with injected_crash, pytest.raises(StreamingQueryException, match="Crash"):
        start_stream()
    return start_stream()


@pytest.fixture
def objects(spark, odd_dir):
    """Stream the edge-case objects in two micro-batches, with duplicate and late rows across them."""
    return stream_table(spark, odd_dir, "toc_objects", files_per_batch=1)


def test_index_stream_deduplicates_urls(objects, warehouse, odd_dir):
    run_with_crash(
        partial(loads.stream_index, objects, warehouse, PROCESSED_AT), "index"
    )
    sql = f"SELECT * EXCLUDE index_file_name FROM ({datasets.MONTHLY_INDEX_SQL})"
    assert_matches_sql(warehouse.index().read().drop("index_file_name"), sql, odd_dir)


def test_index_stream_skips_backfilled_urls(spark, objects, warehouse, odd_dir):
    backfill_df = read_table(spark, odd_dir, "toc_objects").where("object_no < 3")
    rebuild_index(Delivery.of(backfill_df), warehouse, PROCESSED_AT)
    loads.stream_index(objects, warehouse, PROCESSED_AT)
    sql = f"SELECT * EXCLUDE index_file_name FROM ({datasets.MONTHLY_INDEX_SQL})"
    assert_matches_sql(warehouse.index().read().drop("index_file_name"), sql, odd_dir)


def test_plan_rows_are_written_exactly_once(objects, warehouse, odd_dir):
    run_with_crash(partial(loads.stream_plans, objects, warehouse), "plan")
    assert_matches_sql(warehouse.plan().read(), datasets.MONTHLY_PLANS_SQL, odd_dir)


def test_reads_new_file_with_old_modification_time(spark, warehouse, tmp_path):
    for part_no, minute in enumerate([0, -100_000]):
        append_table_file(tmp_path, "toc_objects", [landed(["1"], ["a"])])
        part_path = tmp_path / "toc_objects.parquet" / f"part-{part_no}.parquet"
        os.utime(part_path, (at(minute).timestamp(),) * 2)
        loads.stream_plans(stream_table(spark, str(tmp_path), "toc_objects"), warehouse)
    assert warehouse.plan().read().count() == 2


def test_index_and_plan_streams_persist_undated_row_counts(objects, warehouse, odd_dir):
    rows = read_table_rows(odd_dir, "toc_objects")
    expected = sum(not slow.parse_month(row["index_file_name"]) for row in rows)
    for _ in range(2):
        loads.stream_index(objects, warehouse, PROCESSED_AT)
        loads.stream_plans(objects, warehouse)
        assert (
            warehouse.index().counts()
            == warehouse.plan().counts()
            == {"undated_rows": expected}
        )


@pytest.mark.parametrize("dataset", ["index+NY", "plan+PPO"])
def test_subsets_match_batch_output_after_restart(objects, warehouse, odd_dir, dataset):
    start_stream = partial(
        loads.stream_subsets, objects, warehouse, "NY", "PPO", PROCESSED_AT
    )
    run_with_crash(start_stream, dataset)
    index_dataset = warehouse.index("NY")
    plan_dataset = warehouse.plan("PPO")
    sql = f"SELECT * EXCLUDE index_file_name FROM ({datasets.STATE_INDEX_DATASET_SQL})"
    assert_matches_sql(index_dataset.read().drop("index_file_name"), sql, odd_dir)
    assert_matches_sql(plan_dataset.read(), datasets.PLAN_TYPE_DATASET_SQL, odd_dir)
    file_names = (
        row["index_file_name"] for row in read_table_rows(odd_dir, "toc_objects")
    )
    undated_count = sum(not slow.parse_month(name) for name in file_names)
    assert (
        index_dataset.counts()
        == plan_dataset.counts()
        == {"undated_rows": undated_count}
    )


@pytest.mark.parametrize("dataset", ["current_objects", "withdrawn_urls"])
def test_corrections_stream_recovers_after_restart(
    spark, objects, warehouse, odd_dir, dataset
):
    start_stream = partial(
        corrections.stream_corrected_datasets, objects, warehouse, BASE_TIMESTAMP
    )
    run_with_crash(start_stream, dataset)
    sizes_df = datasets.stream_dataset_retractions(spark, odd_dir, warehouse.root)
    assert_matches_sql(sizes_df, datasets.CORRECTED_DATASET_SIZES_SQL, odd_dir)


def test_corrections_retract_and_restore_url(spark, warehouse, tmp_path):
    def load_and_get_urls(url, minute):
        append_table_file(
            tmp_path, "toc_objects", [landed(["1"], [url], minute=minute, object_no=1)]
        )
        source_df = stream_table(spark, str(tmp_path), "toc_objects")
        corrections.stream_corrected_datasets(source_df, warehouse, BASE_TIMESTAMP)
        corrected = corrections.corrected(warehouse)
        withdrawn = corrections.withdrawn_urls(warehouse)
        output_dfs = (
            read_published_parquet(corrected.index()),
            read_published_parquet(corrected.plan()),
            withdrawn.read(),
        )
        return [
            "".join(sorted(row.network_file_name for row in df.collect()))
            for df in output_dfs
        ]

    assert load_and_get_urls("a", minute=1) == ["a", "a", ""]
    assert load_and_get_urls("b", minute=3) == ["b", "b", "a"]
    assert load_and_get_urls("c", minute=2) == ["b", "b", "ac"]
    assert load_and_get_urls("a", minute=4) == ["a", "a", "bc"]


def test_lookup_supports_stream_stream_join(objects, warehouse, odd_dir):
    urls_df = (
        get_files_with_plans(filter_dated(objects), "plan_id")
        .drop("plans")
        .dropDuplicates(INDEX_KEY)
    )
    joined_df = match_files_to_plans(urls_df, plan_rows(objects), "NY", "PPO")
    result = warehouse.result("NY", "PPO")
    run_stream(joined_df, "joined", warehouse, AVAILABLE_NOW, result.append)
    assert_matches_sql(result.read(), datasets.STATE_PLAN_RESULT_SQL, odd_dir)


@pytest.mark.parametrize("table", ["result+NY+PPO", "result+NY+PPO.plans"])
def test_joins_files_and_plans_across_batches(objects, warehouse, odd_dir, table):
    run_with_crash(partial(loads.stream_result, objects, warehouse, "NY", "PPO"), table)
    result = warehouse.result("NY", "PPO")
    assert_matches_sql(result.read(), datasets.STATE_PLAN_RESULT_SQL, odd_dir)


def test_landing_rate_counts_each_object_once(objects, warehouse, odd_dir):
    run_with_crash(partial(figures.stream_rate, objects, warehouse), "landing_rate")
    rate_df = figures.landing_rate(warehouse).read()
    assert_matches_sql(rate_df, monitors.LANDING_RATE_SQL, odd_dir)


def test_usage_upsert_is_idempotent_on_batch_replay(objects, warehouse, odd_dir):
    original_upsert = Dataset.upsert

    def upsert_then_crash(*args):
        original_upsert(*args)
        raise Crash

    with mock.patch.object(Dataset, "upsert", upsert_then_crash):
        with pytest.raises(StreamingQueryException, match="Crash"):
            figures.stream_usage(objects, warehouse)
    run_with_crash(partial(figures.stream_usage, objects, warehouse), "file_usage")
    assert_matches_sql(
        figures.file_usage(warehouse).read(), monitors.FILE_USAGE_SQL, odd_dir
    )


@pytest.mark.parametrize("name", ["stream_rate", "stream_usage", "stream_sessions"])
def test_streaming_metrics_avoid_python_udfs(objects, warehouse, capsys, name):
    getattr(figures, name)(objects, warehouse).explain()
    query_plan = capsys.readouterr().out
    assert (
        "StateStoreSave" in query_plan
        and "Arrow" not in query_plan
        and "Python" not in query_plan
    )


def test_alerts_are_not_duplicated(spark, objects, warehouse, odd_dir):
    static_dfs = [
        read_table(spark, odd_dir, name) for name in ("lookup_requests", "stored_index")
    ]
    run_with_crash(
        partial(files.stream_alerts, objects, *static_dfs, warehouse), "alerts"
    )
    assert_matches_sql(
        files.alerts(warehouse).read(), lookups.STREAM_REQUEST_ALERTS_SQL, odd_dir
    )


def test_completion_stream_restores_chunk_state_after_restart(
    spark, warehouse, odd_dir
):
    source_df = stream_table(spark, odd_dir, "landed_chunks", files_per_batch=1)
    run_with_crash(
        partial(figures.stream_completion, source_df, warehouse), "complete_documents"
    )
    complete_df = figures.complete_documents(warehouse).read()
    assert_matches_sql(complete_df, chunks.STREAM_DOCUMENT_COMPLETION_SQL, odd_dir)


def test_completion_is_retracted_when_later_chunk_reveals_gap(
    spark, warehouse, tmp_path
):
    def load_and_get_chunk_counts(*labels):
        append_table_file(
            tmp_path, "landed_chunks", [make_chunk_row(label) for label in labels]
        )
        figures.stream_completion(
            stream_table(spark, str(tmp_path), "landed_chunks"), warehouse
        )
        return [
            row.chunks for row in figures.complete_documents(warehouse).read().collect()
        ]

    assert load_and_get_chunk_counts(10, "leftover") == [2]
    assert load_and_get_chunk_counts(30) == []
    assert load_and_get_chunk_counts(20) == [4]


def test_late_object_merges_adjacent_sessions(spark, warehouse, tmp_path):
    def load_and_get_sessions(*rows):
        append_table_file(tmp_path, "toc_objects", list(rows))
        figures.stream_sessions(
            stream_table(spark, str(tmp_path), "toc_objects"), warehouse
        )
        return figures.landing_sessions(warehouse).select("session_start", "objects")

    first_row = landed(minute=10)
    assert_same_rows(
        load_and_get_sessions(first_row, landed(minute=70)), [(at(10), 1), (at(70), 1)]
    )
    assert_same_rows(load_and_get_sessions(first_row, landed(minute=40)), [(at(10), 3)])


def test_each_linked_url_has_unique_id(spark, data_dir):
    urls = {
        url for _, url in slow.get_links(read_table_rows(data_dir, "toc_objects"))
    } - {None}
    ids_df = monitors.stream_file_ids(spark, data_dir)
    assert_same_rows(
        ids_df.drop("file_id"), [(url, slow.url_file_name(url)) for url in urls]
    )
    assert ids_df.select("file_id").dropna().distinct().count() == len(urls)


def test_ids_do_not_change_when_more_files_arrive(spark, warehouse, tmp_path):
    def load_and_get_ids(urls):
        append_table_file(
            tmp_path, "toc_objects", [landed(["1"], list(map(str, urls)))]
        )
        files.stream_ids(stream_table(spark, str(tmp_path), "toc_objects"), warehouse)
        return {
            row.url: row.file_id for row in files.file_ids(warehouse).read().collect()
        }

    ids_before = load_and_get_ids(range(50, 100))
    ids_after = load_and_get_ids(range(150))
    assert ids_before.items() < ids_after.items()
    assert (
        len(set(ids_after.values())) == files.file_ids(warehouse).read().count() == 150
    )


def test_index_and_plan_streams_run_concurrently_as_named_queries(
    spark, objects, warehouse, odd_dir
):
    queries = [
        loads.stream_index(
            objects.where("insurer = 'acme'"),
            warehouse,
            BASE_TIMESTAMP,
            MICRO_BATCH_INTERVAL,
        ),
        loads.stream_plans(objects, warehouse, MICRO_BATCH_INTERVAL),
    ]
    try:
        assert {query.name for query in spark.streams.active} == {"index", "plan"}
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert warehouse.index().count_appends() == 2
    assert_matches_sql(warehouse.plan().read(), datasets.MONTHLY_PLANS_SQL, odd_dir)


def test_running_stream_loads_or_quarantines_new_files(spark, warehouse):
    source_df = stream_chunk_files(warehouse)
    query = loads.stream_objects(source_df, warehouse, MICRO_BATCH_INTERVAL)
    try:
        # The second and third chunks are intentionally truncated.
        chunk_rows = [
            make_chunk_row(10, [item(["1"])]),
            make_chunk_row(20, "[{}, {"),
            make_chunk_row(30, ""),
        ]
        write_chunk_files(create_df(spark, "landed_chunks", chunk_rows), warehouse)
        chunk_dir = local_path(warehouse.landing) / "acme" / "01-2025" / "report_objs"
        (chunk_dir / ".draft").write_text(json.dumps([item()]))
        (chunk_dir / ".draft").rename(chunk_dir / "by_another_tool-0.json")
        add_to_manifest(find_chunk_files(warehouse, only="*/01-2025"), warehouse)
        query.processAllAvailable()
    finally:
        query.stop()

    assert_same_rows(
        loads.chunk_objects(warehouse).read().select("write_id", "index_file_name"),
        [(chunk_rows[0]["write_id"], JANUARY), (None, "by_another_tool")],
    )
    assert_same_rows(
        loads.broken_chunks(warehouse).read().select("chunk_name", "broken_content"),
        [(f"{JANUARY}-20.json", b"[{}, {"), (f"{JANUARY}-30.json", b"")],
    )


def test_load_resumes_from_checkpoint_and_backfills_new_lookup(spark, warehouse):
    run_load = partial(
        loads.stream_datasets,
        stream_chunk_files(warehouse, 1),
        warehouse,
        BASE_TIMESTAMP,
    )

    def write_chunk(chunk_no):
        chunk_rows = [
            make_chunk_row(
                10 * chunk_no,
                [item([str(chunk_no)], ["x/NY_1", f"host{chunk_no}/NY_1"])],
            )
        ]
        write_chunk_files(create_df(spark, "landed_chunks", chunk_rows), warehouse)

    def get_row_counts():
        return warehouse.index().read().count(), warehouse.plan().read().count()

    write_chunk(1)
    run_load()
    assert get_row_counts() == (2, 2)
    write_chunk(2)
    write_chunk(3)
    with crash_on_move("index", "_added/.*"), pytest.raises(StreamingQueryException):
        run_load()
    assert get_row_counts() == (3, 2)
    run_load()
    assert get_row_counts() == (4, 6)
    run_load([("NY", "PPO")])
    assert get_row_counts() == (4, 6)
    assert warehouse.result("NY", "PPO").read().count() == 4 * 6


def test_result_stays_consistent_when_other_jobs_write_between_batches(
    spark, warehouse
):
    def write_and_load_chunk(chunk_no, *lookup_keys):
        chunk_rows = [
            make_chunk_row(
                10 * chunk_no, [item([str(chunk_no)], [f"host{chunk_no}/NY_1"])]
            )
        ]
        write_chunk_files(create_df(spark, "landed_chunks", chunk_rows), warehouse)
        source_df = stream_chunk_files(warehouse)
        loads.stream_datasets(source_df, warehouse, BASE_TIMESTAMP, lookup_keys)

    write_and_load_chunk(1)
    result = run_lookup(warehouse, "NY", "PPO")
    write_and_load_chunk(2, ("NY", "PPO"))
    assert result.read().count() == 2 * 2

    for table in (warehouse.index(), warehouse.plan(), result):
        table.compact()
    write_and_load_chunk(3, ("NY", "PPO"))
    assert result.read().count() == 3 * 3

    published_path = result.path
    write_and_load_chunk(4, ("NY", "PPO"))
    assert (result.path, read_published_parquet(result).count()) == (
        published_path,
        4 * 4,
    )
    write_and_load_chunk(5)
    write_and_load_chunk(6, ("NY", "PPO"))
    assert read_published_parquet(result).count() == 6 * 6


@pytest.mark.parametrize("dataset", ["index", "plan", "result+NY+PPO"])
def test_result_recovers_from_crash_between_dataset_writes(spark, warehouse, dataset):
    def run_ingest(run_no):
        fetch_rows = [make_fetch_row([item([str(run_no)], [f"host{run_no}/NY_1"])])]
        ingest(create_df(spark, "index_documents", fetch_rows), warehouse)

    run_ingest(1)
    with crash_on_move(dataset, "_added/.*"), pytest.raises(StreamingQueryException):
        run_ingest(2)
    run_ingest(3)
    assert_same_rows(
        dataset_sizes(warehouse, "NY", "PPO"), [("acme", "01-2025", 3, 3, 3, 9)]
    )


def test_ingest_prunes_unaffected_months_and_counts_corrupt_chunks(spark, warehouse):
    def run_ingest(document_name):
        fetch_rows = [
            make_fetch_row([item(["1"], ["x/NY_1"])], f"{document_name}.json")
        ]
        return ingest(create_df(spark, "index_documents", fetch_rows), warehouse)

    run_ingest(JANUARY)
    # Corrupt the January partitions so that reading them would fail, then add one corrupt chunk.
    for path in local_path(warehouse.root).glob(
        "*/v*/*/reporting_month=01-2025/*.parquet"
    ):
        path.write_bytes(b"not Parquet")
    write_chunk_files(
        create_df(spark, "landed_chunks", [make_chunk_row(10, "[{", FEBRUARY)]),
        warehouse,
    )
    assert run_ingest(FEBRUARY) == {"broken_chunk": 1}
    assert warehouse.result("NY", "PPO").read([("acme", "02-2025")]).count() == 1


def test_late_mirror_url_without_matching_plans_joins_existing_plan_rows(
    spark, warehouse, tmp_path
):
    append_table_file(
        tmp_path, "toc_objects", [landed([plan("1", "A PPO")], ["x/NY_1"])]
    )
    append_table_file(
        tmp_path, "toc_objects", [landed([plan("2", "B HMO")], ["y/NY_1"])]
    )
    source_df = stream_table(spark, str(tmp_path), "toc_objects", files_per_batch=1)
    loads.stream_result(source_df, warehouse, "NY", "PPO")
    pairs_df = warehouse.result("NY", "PPO").read().select("file_url", "plan_id")
    assert_same_rows(pairs_df, [("x/NY_1", "1"), ("y/NY_1", "1")])


def test_ingest_rerun_loads_only_missing_data(spark, warehouse):
    initial_rows = [
        make_fetch_row([item([plan("1", "A HMO")], ["x/CA_1"])] * 12),
        make_fetch_row(b""),
    ]
    new_rows = [make_fetch_row([item([plan("2", "B PPO")], ["x/CA_1", "y/CA_1"])])]

    def run_ingest(rows):
        return ingest(create_df(spark, "index_documents", rows), warehouse, "CA", "HMO")

    with crash_before_commit("landing_log"), pytest.raises(Crash):
        run_ingest(initial_rows)
    assert run_ingest(initial_rows) == {"empty": 1}
    assert run_ingest(initial_rows + new_rows) == {}
    assert_same_rows(
        dataset_sizes(warehouse, "CA", "HMO"), [("acme", "01-2025", 13, 14, 2, 24)]
    )
