"""Test the CLI end to end, from argument parsing to written files and printed output."""

import time

import pyarrow.parquet as pq
import pytest

from rateatlas import cli
from tests.builders import (
    JANUARY,
    BASE_TIMESTAMP,
    append_table_file,
    make_document,
    make_fetch_row,
    item,
    landed,
    plan,
)
from tests.support import assert_same_rows


@pytest.fixture
def run(spark):
    return lambda *args: cli.run(spark, cli.parse_args(list(map(str, args))))


def test_ingest_lookup_and_compact(spark, run, tmp_path, capsys):
    inbox = tmp_path / "inbox"
    root = tmp_path / "root"
    (inbox / "acme").mkdir(parents=True)
    for part in ("a", "b"):
        content = make_document([item([plan("1", "Acme HMO")], [f"x/CA_{part}"])])
        (inbox / "acme" / f"{JANUARY}_{part}.json").write_bytes(content)
        run("ingest", inbox, "--root", root)
    assert "01-2025" in capsys.readouterr().out

    run("compact", "--root", root)
    assert len(capsys.readouterr().out.splitlines()) == 3
    run("watch", "--once", "--root", root, "--landing", root / "landing")
    run("paths", "--root", root)
    index_path, plans_path, _ = capsys.readouterr().out.splitlines()
    assert (
        spark.read.parquet(index_path).count()
        == spark.read.parquet(plans_path).count()
        == 2
    )
    lookup_args = ["--state", "CA", "--plan-text", "HMO", "--only", "acme", "01-2025"]
    run("lookup", "--root", root, *lookup_args, "--output", tmp_path / "out")
    result_df = spark.read.parquet(str(tmp_path / "out"))
    assert_same_rows(result_df.select("file_url"), [["x/CA_a"], ["x/CA_b"]])


def test_land_respects_chunk_size(run, tmp_path):
    append_table_file(tmp_path, "index_documents", [make_fetch_row([item()] * 7)])
    run(
        "land",
        tmp_path / "index_documents.parquet",
        "--root",
        tmp_path,
        "--chunk-size",
        3,
    )
    labels = {
        path.stem.rpartition("-")[2] for path in (tmp_path / "landing").rglob("*.json")
    }
    assert labels == {"3", "6", "leftover"}


def test_listed_document_is_landed_exactly_once_when_available(run, tmp_path):
    document_path = tmp_path / f"{JANUARY}.json"
    manifest_path = tmp_path / "documents.csv"
    manifest_path.write_text(
        "insurer,source_url\n" + f"acme,file:{document_path}\n" * 2
    )
    document_path.touch()
    run("land", manifest_path, "--root", tmp_path)

    document_path.write_bytes(make_document([item()]))
    for attempt in ("first", "second"):
        run("land", manifest_path, "--root", tmp_path, "--output", tmp_path / attempt)
        log = pq.read_table(
            tmp_path / attempt, columns=["status", "chunk_name", "objects"]
        )
        assert_same_rows(log, [("empty", None, None), ("ok", f"{JANUARY}-0.json", 1)])


@pytest.mark.parametrize("command", ["ingest", "sync"])
def test_accepts_single_url_with_insurer(run, tmp_path, command):
    document_path = tmp_path / f"{JANUARY}.json"
    document_path.write_bytes(make_document([item(["1", "2"], ["a"])]))
    path_args = "--root", tmp_path / "root", "--output", tmp_path / "out"
    run(command, f"file:{document_path}", "--insurer", "acme", *path_args)
    report = pq.read_table(tmp_path / "out", columns=["insurer", "plan_rows"])
    assert_same_rows(report, [("acme", 2)])


def test_persisted_rows_use_current_time_unless_processed_at_is_set(
    run, warehouse, tmp_path
):
    append_table_file(tmp_path, "toc_objects", [landed(["1"], ["a"])])

    def backfill_and_get_timestamp(*options):
        run(
            "query",
            "backfill_monthly_index",
            tmp_path,
            "--root",
            warehouse.root,
            *options,
        )
        return warehouse.index().read().first().date_index_processed.timestamp()

    assert backfill_and_get_timestamp() == pytest.approx(time.time(), abs=600)
    assert (
        backfill_and_get_timestamp("--processed-at", BASE_TIMESTAMP.isoformat())
        == BASE_TIMESTAMP.timestamp()
    )


def test_backfill(run, warehouse, tmp_path):
    append_table_file(tmp_path, "toc_objects", [landed(["1", "2"], ["a"])])
    run("backfill", tmp_path / "toc_objects.parquet", "--root", warehouse.root)
    assert (warehouse.index().read().count(), warehouse.plan().read().count()) == (1, 2)


def test_query_receives_supported_options(run, odd_dir, capsys):
    run("query", "download_manifest", odd_dir, "--state", "TX", "--plan-text", "")
    stdout = capsys.readouterr().out
    assert "net_TX_rates" in stdout and "NY_one" not in stdout


def test_rejects_unknown_query():
    with pytest.raises(SystemExit):
        cli.parse_args(["query", "read_table", "somewhere"])
