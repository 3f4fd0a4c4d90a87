"""Valid JSON loads regardless of size. These inputs exceed Spark's 128 MiB variant limit."""

import json

import pytest
from pyspark.errors import SparkRuntimeException

from rateatlas.jobs.ingest import ingest
from rateatlas.sources.documents import (
    validate_documents,
    list_document_files,
    read_documents,
)
from tests.builders import JANUARY, make_document, item
from tests.support import assert_same_rows

OVERSIZED_VARIANT_BYTES = 130 * 2**20


@pytest.fixture
def published(spark, tmp_path):
    def create_source_df(items):
        (tmp_path / "inbox" / "acme").mkdir(parents=True)
        (tmp_path / "inbox" / "acme" / f"{JANUARY}.json").write_bytes(
            make_document(items)
        )
        return list_document_files(spark, str(tmp_path / "inbox"))

    return create_source_df


@pytest.mark.parametrize("chunk_size", [10, 5_000])
def test_chunk_size_does_not_affect_row_count(published, warehouse, chunk_size):
    obj = item(
        ["1"], [f"https://files.example/{'s' * 940}/NY_{n}.json" for n in range(28)]
    )
    assert 5_000 * len(json.dumps(obj)) > OVERSIZED_VARIANT_BYTES
    assert ingest(published([obj] * 5_003), warehouse, chunk_size=chunk_size) == {}
    assert warehouse.plan().read().count() == 5_003 * 28


def test_reads_oversized_object(published):
    source_df = published(
        [item(["1"]), item(["2"]) | {"notes": "n" * OVERSIZED_VARIANT_BYTES}]
    )
    assert_same_rows(
        validate_documents(source_df).select("status", "objects"), [("ok", 2)]
    )
    objects_df = (
        read_documents(source_df)
        .objects()
        .select("object_no", "reporting_plans.plan_id")
    )
    assert_same_rows(objects_df, [(1, ["1"]), (2, ["2"])])


def test_unreadable_oversized_object_raises_with_document_name(published):
    source_df = published(
        [{"reporting_plans": "none", "notes": "n" * OVERSIZED_VARIANT_BYTES}]
    )
    with pytest.raises(
        SparkRuntimeException, match=f"too large for Spark in {JANUARY}"
    ):
        read_documents(source_df)
