"""Landing lists its chunks and rejected documents without rescanning the objects."""

import pytest

from rateatlas.jobs.landing import land_documents, landed_chunks
from rateatlas.runtime import materialize
from rateatlas.sources.documents import chunk_documents
from tests.builders import JANUARY, make_document, make_fetch_row, create_df, item
from tests.support import assert_same_rows, with_row_counter


def test_objects_are_read_once_to_count_and_once_to_write(
    spark, warehouse, monkeypatch
):
    row_counter = spark.sparkContext.accumulator(0)

    def materialize_with_counter(df):
        stored_df = materialize(df)
        return (
            with_row_counter(stored_df, row_counter)
            if "item" in stored_df.columns
            else stored_df
        )

    monkeypatch.setattr(
        "rateatlas.sources.documents.materialize", materialize_with_counter
    )
    land_documents(
        create_df(
            spark, "index_documents", [make_fetch_row([item(["1"], ["a"])] * 25)]
        ),
        warehouse,
    )

    assert landed_chunks(warehouse).count() == warehouse.manifest().read().count() == 3
    assert row_counter.value == 2 * 25


@pytest.mark.parametrize("chunk_size, part_bytes", [(1, 300), (4, 300), (4, 100_000)])
def test_chunk_listing_matches_generated_chunks(spark, chunk_size, part_bytes):
    valid_fetches = [
        make_fetch_row([item(["1"], ["a"])] * size) for size in (0, 1, 4, 8, 9)
    ]
    edge_cases = [
        make_fetch_row(
            [None, {}, 7, item(None, [None]), *[None] * 200, item([], None)]
        ),
        make_fetch_row([item()], "undated.json"),
        make_fetch_row(None),
        # Deliberately truncated.
        make_fetch_row(make_document([item(["1"], ["a"])] * 9)[:-1]),
    ]
    source_df = create_df(
        spark, "index_documents", [*valid_fetches, *edge_cases, valid_fetches[2]]
    )
    pieces_df, chunks_df, _ = chunk_documents(source_df, chunk_size, part_bytes)
    assert_same_rows(
        chunks_df, pieces_df.where("piece_no = 0").drop("piece_no", "json_text")
    )


def test_skips_null_elements_and_writes_empty_leftover_after_full_chunk(
    spark, warehouse
):
    rows = [
        make_fetch_row([None, {}, item(None, [None])]),
        make_fetch_row([None]),
        make_fetch_row(None),
    ]
    reject_counts = land_documents(
        create_df(spark, "index_documents", rows), warehouse, chunk_size=2
    )

    assert reject_counts == {"no_objects": 1, "empty": 1}
    assert_same_rows(
        landed_chunks(warehouse).select(
            "chunk_name", "chunk_no", "first_object_no", "objects"
        ),
        [(f"{JANUARY}-2.json", 1, 1, 2), (f"{JANUARY}-leftover.json", 2, None, 0)],
    )
