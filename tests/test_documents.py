"""Check document reading, validation, landing and loading against a brute-force reference."""

import gzip
import json
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from rateatlas.jobs.export import export_documents, find_latest_export
from rateatlas.jobs.insurers import listed, load_insurers, plans_with_lineage
from rateatlas.jobs.landing import (
    audit_intake,
    compact_chunks,
    land_documents,
    read_landed_objects,
    landing_log,
    quarantine,
)
from rateatlas.operators.chunk_audits import chunk_gaps
from rateatlas.plans import documents
from rateatlas.schemas import TOC_OBJECT_SCHEMA, OBJECT_FIELDS
from rateatlas.sources.chunks import read_chunk_files
from rateatlas.sources.documents import (
    validate_documents,
    chunk_documents,
    list_document_files,
    read_documents,
)
from rateatlas.sources.parts import read_document_parts
from rateatlas.sources.tables import read_objects, read_table
from rateatlas.tasks import map_batches
from tests import brute_force as slow
from tests.builders import (
    FEBRUARY,
    JANUARY,
    BASE_TIMESTAMP,
    make_chunk_row,
    make_document,
    make_fetch_row,
    create_df,
    item,
    landed,
    create_objects_df,
)
from tests.support import (
    Crash,
    assert_same_rows,
    to_multiset,
    crash_on_move,
    local_path,
    read_table_rows,
)


@pytest.fixture
def fetches(data_dir):
    return read_table_rows(data_dir, "index_documents")


def iter_ingestible_documents(fetches):
    for row, items in slow.readable(fetches):
        if items and (month := slow.parse_month(slow.document_name(row))):
            yield row, month, items


def test_parses_readable_documents_and_counts_unreadable_ones(spark, data_dir, fetches):
    expected = [
        (row["fetch_id"], object_no, row["insurer"], *obj.values())
        for row, items in slow.readable(fetches)
        for object_no, obj in enumerate(items, 1)
    ]
    assert_same_rows(documents.read_index_documents(spark, data_dir), expected)

    unreadable_counts = read_documents(
        read_table(spark, data_dir, "index_documents")
    ).unreadable()
    parse_results = map(slow.read_document, fetches)
    assert unreadable_counts == Counter(
        status for status, items in parse_results if items is None
    )


def test_splitting_documents_into_parts_does_not_change_results(spark, odd_dir):
    source_df = read_table(spark, odd_dir, "index_documents")
    assert (
        read_document_parts(source_df, ["fetch_id"], 300).count()
        > 5 * source_df.count()
    )
    assert_same_rows(
        read_documents(source_df, part_bytes=300).items, read_documents(source_df).items
    )
    assert_same_rows(
        validate_documents(source_df, part_bytes=300), validate_documents(source_df)
    )
    for actual, expected in zip(
        chunk_documents(source_df, part_bytes=300), chunk_documents(source_df)
    ):
        assert_same_rows(actual, expected)


def test_landing_preserves_numeric_literals(spark, warehouse):
    content = b'{"reporting_structure":[{"reporting_plans":[{"plan_id": 1.50, "plan_name":1e3}]}]}'
    land_documents(
        create_df(spark, "index_documents", [make_fetch_row(content)]), warehouse
    )
    plans_df = read_landed_objects(warehouse).select("reporting_plans")
    assert_same_rows(plans_df, [[[("1.50", None, None, "1e3")]]])


def test_intake_audit_validates_every_fetch_and_quarantines_once(
    spark, data_dir, fetches, warehouse
):
    parse_results = [(row, *slow.read_document(row)) for row in fetches]
    expected = [
        (row["fetch_id"], row["insurer"], status, None if items is None else len(items))
        for row, status, items in parse_results
    ]
    for _ in range(2):
        assert_same_rows(
            documents.document_intake_audit(spark, data_dir, warehouse.root), expected
        )
    assert_same_rows(
        quarantine(warehouse).read().select("fetch_id", "payload", "status"),
        [
            (row["fetch_id"], row["payload"], status)
            for row, status, _ in parse_results
            if status != "ok"
        ],
    )


def test_documents_round_trip_through_landed_files(spark, data_dir, fetches, warehouse):
    expected_chunks, expected_objects = [], []
    for row, month, items in iter_ingestible_documents(fetches):
        expected_objects += [
            (row["fetch_id"], n, *obj.values()) for n, obj in enumerate(items, 1)
        ]
        for start in range(0, len(items) + 1, 10):
            size = len(items[start : start + 10])
            suffix = start + 10 if size == 10 else "leftover" if start else 0
            name = f"{slow.document_name(row)}-{suffix}.json"
            first_object_no = start + 1 if size else None
            expected_chunks.append(
                (row["fetch_id"], name, row["insurer"], month, first_object_no, size)
            )

    assert_same_rows(
        documents.land_index_documents(spark, data_dir, warehouse.root), expected_chunks
    )
    files_df = read_chunk_files(warehouse)
    assert_same_rows(
        files_df.select("write_id", "chunk_name", "insurer"),
        [c[:3] for c in expected_chunks],
    )
    assert_same_rows(
        read_landed_objects(warehouse).select("fetch_id", "object_no", *OBJECT_FIELDS),
        expected_objects,
    )
    assert chunk_gaps(files_df).where("NOT is_complete").isEmpty()
    status_counts = Counter(slow.read_document(row)[0] for row in fetches)
    log_df = landing_log(warehouse).read().select("fetch_id", "status").distinct()
    assert Counter(row.status for row in log_df.collect()) == status_counts


def test_landing_writes_unmodified_objects_to_named_chunk_files(
    spark, warehouse, tmp_path
):
    items = [{**item([str(n)], ["a"]), "unknown": [n]} for n in range(20)]
    inbox = tmp_path / "in box" / "acme"
    inbox.mkdir(parents=True)
    (inbox / f"{JANUARY}.json.gz").write_bytes(
        gzip.compress(make_document(items, indent=1))
    )
    # Deliberately truncated after its first full chunk.
    (inbox / f"{FEBRUARY}.json").write_bytes(make_document(items)[:-1])
    (inbox / f"{FEBRUARY}_empty.json").touch()

    source_df = list_document_files(spark, str(inbox.parent))
    assert land_documents(source_df, warehouse) == {"broken": 1, "empty": 1}

    landing_dir = local_path(warehouse.landing)
    chunk_paths = [path for path in landing_dir.rglob("*") if path.is_file()]
    assert {path.parent for path in chunk_paths} == {
        landing_dir / "acme" / "01-2025" / "report_objs"
    }
    assert {
        path.name.split("~")[1]: json.loads(path.read_text()) for path in chunk_paths
    } == {
        f"{JANUARY}-10.json": items[:10],
        f"{JANUARY}-20.json": items[10:],
        f"{JANUARY}-leftover.json": [],
    }
    assert (
        spark.read.json(
            str(chunk_paths[0].parent), TOC_OBJECT_SCHEMA, mode="FAILFAST"
        ).count()
        == 20
    )
    audit_df = audit_intake(source_df, warehouse)
    assert_same_rows(audit_df.select("status"), [["ok"], ["broken"], ["empty"]])
    quarantined_df = quarantine(warehouse).read().where("status = 'broken'")
    assert quarantined_df.first().path.endswith(f"{FEBRUARY}.json")


def test_end_to_end_dataset_row_counts(spark, data_dir, fetches):
    items_by_insurer_month = defaultdict(list)
    for row, month, items in iter_ingestible_documents(fetches):
        items_by_insurer_month[row["insurer"], month] += items
    expected = []
    for month, items in items_by_insurer_month.items():
        links = slow.get_links(items)
        urls = {url for _, url in links}
        ppo_counts = Counter(
            slow.url_file_name(url)
            for p, url in links
            if "PPO" in (p["plan_name"] or "")
        )
        result_count = sum(
            ppo_counts[slow.url_file_name(url)]
            for url in urls
            if "NY" in slow.state_pieces(url)
        )
        expected.append((*month, len(items), len(links), len(urls), result_count))
    assert_same_rows(documents.documents_to_datasets(spark, data_dir), expected)


def test_refetch_differences(spark, data_dir, fetches):
    histories = defaultdict(list)
    for row, items in slow.readable(fetches):
        mappings = {
            (p["plan_id"], p["plan_name"], url) for p, url in slow.get_links(items)
        }
        histories[row["insurer"], slow.document_name(row)].append(
            (row["fetch_id"], mappings)
        )
    expected = [
        (
            fetch_id,
            *document_key,
            previous_id,
            len(new - old),
            len(old - new),
            len(old & new),
        )
        for document_key, history in histories.items()
        for (previous_id, old), (fetch_id, new) in pairwise(history)
    ]
    assert_same_rows(documents.refetch_differences(spark, data_dir), expected)


def test_listed_insurers_are_loaded_from_latest_fetches(
    spark, data_dir, fetches, warehouse
):
    active_insurers = {
        row["insurer"]
        for row in read_table_rows(data_dir, "insurers")
        if row["is_active"]
    }
    latest_fetches = {
        (row["insurer"], slow.document_name(row)): (row["fetch_id"], items)
        for row, items in slow.readable(fetches)
    }
    plan_rows, index_rows = [], set()
    for (insurer, name), (fetch_id, items) in latest_fetches.items():
        if insurer in active_insurers and (month := slow.parse_month(name)):
            for plan, url in slow.get_links(items):
                fields = plan["plan_id"], plan["plan_id_type"], plan["plan_name"]
                plan_rows.append(
                    (insurer, month, name, fetch_id, *fields, slow.url_file_name(url))
                )
                index_rows.add((insurer, month, url))

    assert_same_rows(
        documents.load_listed_insurers(spark, data_dir, warehouse.root), plan_rows
    )
    index_df = listed(warehouse).index().read()
    assert_same_rows(index_df.select("insurer", "reporting_month", "url"), index_rows)


def test_incremental_load_replaces_only_documents_with_newer_readable_fetch(
    spark, warehouse
):
    insurers_df = create_df(spark, "insurers", [{"insurer": "acme", "is_active": True}])

    def load_and_get_file_names(*rows):
        load_insurers(
            create_df(spark, "index_documents", list(rows)),
            insurers_df,
            warehouse,
            BASE_TIMESTAMP,
        )
        names = to_multiset(
            plans_with_lineage(warehouse).read().select("network_file_name")
        )
        assert to_multiset(listed(warehouse).index().read().select("url")) == names
        return "".join(sorted(name for (name,) in names.elements()))

    def make_url_fetch(url, name=JANUARY, minute=0):
        return make_fetch_row([item(["1"], [url])], f"{name}.json", minute=minute)

    initial_fetches = [
        make_url_fetch("a"),
        make_url_fetch("b", f"{JANUARY}_other"),
        make_url_fetch("c", FEBRUARY),
    ]
    assert load_and_get_file_names(*initial_fetches) == "abc"
    assert (
        load_and_get_file_names(
            make_url_fetch("d", minute=2),
            make_fetch_row([], f"{FEBRUARY}.json", minute=2),
        )
        == "bd"
    )
    assert (
        load_and_get_file_names(
            *initial_fetches,
            make_url_fetch("e", minute=1),
            make_fetch_row(b"{", minute=3),
        )
        == "bd"
    )
    assert len(listed(warehouse).index().retired_paths()) == 1


def test_export_round_trips_file_and_plan_lists(spark, odd_dir, tmp_path):
    objects_df = read_objects(spark, odd_dir)
    exported_df = export_documents(objects_df, str(tmp_path), "NY", "PPO")
    expected = defaultdict(list)
    for row in exported_df.orderBy("export_no").toArrow().to_pylist():
        files_and_plans = row["in_network_files"], row["reporting_plans"]
        expected[row["insurer"], row["index_file_name"]].append(files_and_plans)

    export_dir = local_path(find_latest_export(spark, str(tmp_path)))
    exported_docs = [
        json.loads(path.read_text()) for path in export_dir.rglob("*.json")
    ]
    assert_same_rows(
        [doc["reporting_structure"] for doc in exported_docs], expected.values()
    )
    assert (export_dir / "acme").is_dir()


def test_interrupted_export_can_be_retried(spark, tmp_path):
    def export(plan_id):
        objects_df = create_objects_df(spark, [landed([plan_id], ["x/NY_1"])])
        export_documents(objects_df, str(tmp_path), "NY", "PPO")

    def read_exported_plan_id():
        [path] = local_path(find_latest_export(spark, str(tmp_path))).rglob("*.json")
        [obj] = json.loads(path.read_text())["reporting_structure"]
        return obj["reporting_plans"][0]["plan_id"]

    export("1")
    with crash_on_move(tmp_path.name, ".*_SUCCESS"), pytest.raises(Crash):
        export("2")
    assert read_exported_plan_id() == "1"
    export("3")
    assert read_exported_plan_id() == "3"


def test_loaders_sharing_a_warehouse_root_are_isolated(spark, odd_dir, warehouse):
    listed_insurer_rows = to_multiset(
        documents.load_listed_insurers(spark, odd_dir, warehouse.root)
    )
    shared_root_df = documents.documents_to_datasets(spark, odd_dir, warehouse.root)
    assert_same_rows(shared_root_df, documents.documents_to_datasets(spark, odd_dir))
    assert to_multiset(plans_with_lineage(warehouse).read()) == listed_insurer_rows


@pytest.mark.parametrize("part_bytes", [9, 60, 10_000])
def test_reads_only_first_object_array_regardless_of_part_size(spark, part_bytes):
    arrays = (json.dumps([item([name])] * 3) for name in ("first", "second", "third"))
    members = (f'"reporting_structure": {value}' for value in ["null", *arrays, "{}"])
    source_df = create_df(
        spark,
        "index_documents",
        [make_fetch_row(("{%s}" % ",".join(members)).encode())],
    )
    objects_df = read_documents(source_df, part_bytes=part_bytes).objects()
    actual_df = objects_df.select("object_no", "reporting_plans.plan_id")
    assert_same_rows(actual_df, [(object_no, ["first"]) for object_no in (1, 2, 3)])


def test_compaction_reports_chunks_without_a_valid_write(spark, warehouse):
    # The payloads "[{" and "" are deliberately malformed.
    writes = [
        make_chunk_row(10, [item()]),
        make_chunk_row(10, "[{", minute=1),
        make_chunk_row(20, "[{"),
        make_chunk_row(20, ""),
    ]
    objects, unusable = compact_chunks(
        create_df(spark, "landed_chunks", writes), warehouse
    )
    assert_same_rows(objects.read().select("write_id"), [[writes[0]["write_id"]]])
    assert_same_rows(unusable.read().select("chunk_name"), [[f"{JANUARY}-20.json"]])


@pytest.mark.parametrize("job", [land_documents, audit_intake])
def test_document_arrow_batch_size_is_bounded(spark, warehouse, monkeypatch, job):
    def map_batches_with_size_limit(df, transform, schema):
        def transform_with_size_check(batch):
            if batch.nbytes > 4 * 2**20:
                raise MemoryError(batch.nbytes)
            return transform(batch)

        return map_batches(df, transform_with_size_check, schema)

    monkeypatch.setattr(
        "rateatlas.sources.parts.map_batches", map_batches_with_size_limit
    )
    padded_fetches = [
        make_fetch_row(make_document([item(["1"], ["a"])]) + b" " * 2**19)
        for _ in range(20)
    ]
    job(create_df(spark, "index_documents", padded_fetches).coalesce(1), warehouse)
    assert landing_log(warehouse).read().count() == (20 if job is land_documents else 0)
    assert quarantine(warehouse).read().isEmpty()
