"""Tests for loading documents by URL, using local files and mocked HTTP responses."""

import io
from hashlib import sha256
from http.client import HTTPResponse
from pathlib import Path
from unittest import mock
from urllib.error import HTTPError, URLError

import pytest
from pyspark import cloudpickle

from rateatlas.jobs.insurers import load_insurers, plans_with_lineage
from rateatlas.jobs.landing import land_documents, landed_chunks
from rateatlas.jobs.sync import (
    sync_documents,
    build_sync_report,
    synced,
    synced_plans,
    get_urls_to_retry,
)
from rateatlas.plans import documents
from rateatlas.sources.documents import download_documents
from rateatlas.sources.web import download
from tests import brute_force as slow
from tests.builders import JANUARY, BASE_TIMESTAMP, make_document, create_df, item
from tests.support import (
    Crash,
    assert_same_rows,
    crash_before_commit,
    read_published_parquet,
    read_table_rows,
)

URL = "https://toc.example/2025-01-01_index.json"
CONTENT = make_document([item(["1"], ["a"])] * 500)
# Intentionally malformed JSON.
TRUNCATED_JSON = b'{"reporting_structure": ['


def make_http_response(body: bytes) -> HTTPResponse:
    raw_response = io.BytesIO(
        b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n%s" % (len(CONTENT), body)
    )
    response = HTTPResponse(mock.Mock(makefile=lambda _: raw_response))
    response.begin()
    return response


def make_http_error(code: int) -> HTTPError:
    return HTTPError(URL, code, "", None, None)


@pytest.fixture
def download_with(tmp_path):
    def download_with_responses(*responses):
        deserialized_download = cloudpickle.loads(cloudpickle.dumps(download))
        with mock.patch("urllib.request.urlopen", side_effect=responses):
            return deserialized_download(URL, str(tmp_path), pauses=[0, 0])

    return download_with_responses


def test_download_retries_on_503_and_truncated_response(download_with):
    path, digest, error = download_with(
        make_http_error(503),
        make_http_response(CONTENT[:-20]),
        make_http_response(CONTENT),
    )
    assert Path(path).read_bytes() == CONTENT
    assert (digest, error) == (sha256(CONTENT).hexdigest(), None)


def test_download_writes_empty_file_on_404(download_with):
    assert Path(download_with(make_http_error(404))[0]).read_bytes() == b""


@pytest.mark.parametrize(
    "failure",
    [make_http_error(403), make_http_error(500), URLError("no such host")],
    ids=str,
)
def test_download_reports_persistent_failure_without_raising(download_with, failure):
    path, digest, error = download_with(*[failure] * 3)
    assert path is digest is None and str(failure) in error


@pytest.fixture
def publish(spark, tmp_path):
    """Return a helper that writes documents to local files and downloads them by URL.

    Each value is raw bytes, a list of URLs for a single-object document, or None to skip
    writing the file.
    """

    def write_and_download(**contents):
        for name, content in contents.items():
            if content is not None:
                payload = (
                    make_document([item(["1"], content)])
                    if isinstance(content, list)
                    else content
                )
                (tmp_path / f"{JANUARY}_{name}.json").write_bytes(payload)
        urls = [("acme", f"file:{tmp_path}/{JANUARY}_{name}.json") for name in contents]
        return download_documents(
            spark.createDataFrame(urls, ["insurer", "source_url"]), pauses=[]
        )

    return write_and_download


def test_landing_isolates_failures_and_loads_repaired_documents(publish, warehouse):
    reject_counts = land_documents(
        publish(one=["a"], two=TRUNCATED_JSON, three=None), warehouse
    )
    assert reject_counts == {"broken": 1, "unreachable": 1}
    assert landed_chunks(warehouse).count() == 1
    assert land_documents(publish(one=["a"], two=["b"], three=["c"]), warehouse) == {}
    assert landed_chunks(warehouse).count() == 3


def test_load_keeps_only_latest_valid_version_per_url(spark, publish, warehouse):
    insurers_df = create_df(spark, "insurers", [{"insurer": "acme", "is_active": True}])

    def load_and_list_files(**contents):
        load_insurers(publish(**contents), insurers_df, warehouse, BASE_TIMESTAMP)
        return sorted(
            row.network_file_name
            for row in plans_with_lineage(warehouse).read().collect()
        )

    assert load_and_list_files(one=["old"]) == ["old"]
    assert (
        load_and_list_files(one=["new"])
        == load_and_list_files(one=TRUNCATED_JSON)
        == ["new"]
    )
    assert load_and_list_files(one=["old"]) == ["old"]
    assert load_and_list_files(two=["other"]) == ["old", "other"]


def test_sync_loads_changed_documents_and_tracks_failures_for_retry(publish, warehouse):
    index = synced(warehouse).index()

    def sync_and_get_state(**contents):
        sync_documents(publish(**contents), warehouse, BASE_TIMESTAMP)
        urls = sorted(row.url for row in read_published_parquet(index).collect())
        assert {
            row.network_file_name for row in read_published_parquet(plans).collect()
        } == set(urls)
        return "".join(urls), get_urls_to_retry(warehouse).count()

    plans = synced_plans(warehouse)
    assert sync_and_get_state(one=["a", "s"], two=["b", "s"], three=None) == ("abs", 1)
    published_paths = index.path, plans.path
    assert sync_and_get_state(one=["a", "s"], two=TRUNCATED_JSON) == ("abs", 2)
    assert (index.path, plans.path) == published_paths
    assert sync_and_get_state(one=["c"], three=["d"]) == ("bcds", 1)


def expected_report(fetches):
    reports = {}
    last_content = {}
    last_fetch_id = {}
    current_versions = {}
    for row in sorted(fetches, key=lambda row: (row["fetched_at"], row["fetch_id"])):
        source_key = (row["insurer"], row["source_url"])
        items = slow.read_document(row)[1]
        if not slow.parse_month(slow.document_name(row)):
            outcome = "undated"
        elif items is None:
            outcome = "failed"
        elif last_content.get(source_key) == (content := slow.decompress_payload(row)):
            outcome = "unchanged"
        else:
            outcome, last_content[source_key] = (
                "changed" if source_key in current_versions else "new"
            ), content
            current_versions[source_key] = row["fetch_id"], len(slow.get_links(items))
        reports[row["fetch_id"]], last_fetch_id[source_key] = (
            *source_key,
            outcome,
        ), row["fetch_id"]
    plan_row_counts = dict(current_versions.values())
    latest_ids = set(last_fetch_id.values())
    return [
        (
            fetch_id,
            *report,
            plan_row_counts.get(fetch_id, 0),
            fetch_id in latest_ids and report[-1] == "failed",
        )
        for fetch_id, report in reports.items()
    ]


def test_sync_reports_outcome_of_every_fetch(spark, data_dir):
    expected = expected_report(read_table_rows(data_dir, "index_documents"))
    assert_same_rows(documents.sync_document_urls(spark, data_dir), expected)


def test_sync_outcomes_are_unaffected_by_ingestion_order_or_crash_recovery(
    spark, odd_dir, warehouse
):
    fetches = read_table_rows(odd_dir, "index_documents")
    sync_documents(
        create_df(spark, "index_documents", fetches[1::2]), warehouse, BASE_TIMESTAMP
    )
    with crash_before_commit("ledger"), pytest.raises(Crash):
        documents.sync_document_urls(spark, odd_dir, warehouse.root)
    documents.sync_document_urls(spark, odd_dir, warehouse.root)
    assert_same_rows(build_sync_report(warehouse), expected_report(fetches))
