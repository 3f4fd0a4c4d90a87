"""Test that Python workers hold only a few megabytes of text at a time, regardless of input size."""

import tracemalloc
from unittest import mock

import pyarrow as pa
import pytest

from rateatlas.llm import frames, phrase_index
from rateatlas.llm.decontamination import drop_contaminated
from rateatlas.llm.jaccard_join import drop_near_duplicates
from rateatlas.llm.texts import group_batches_by_size
from tests.llm.corpora import create_docs_df, generate_text
from tests.support import assert_same_rows


def test_groups_span_batches_and_respect_size_limit():
    batches = [["aaa"], ["bbb", None], ["ccc", "d" * 20, "e"]]
    groups = group_batches_by_size(
        (pa.record_batch({"text": texts}) for texts in batches), 10
    )
    actual = [
        [text for batch in group for text in batch["text"].to_pylist()]
        for group in groups
    ]
    assert actual == [["aaa", "bbb", None], ["ccc"], ["d" * 20], ["e"]]


def test_segment_indexing_uses_bounded_memory_per_word(monkeypatch):
    monkeypatch.setattr(phrase_index, "keyed", iter)
    monkeypatch.setattr(
        phrase_index, "map_columns", lambda batches, invert, _: list(invert(batches))
    )
    monkeypatch.setattr(
        phrase_index.TaskContext, "get", lambda: mock.Mock(partitionId=lambda: 0)
    )
    ids = list(range(1_000))
    text = " ".join(f"w{n}" for n in range(1_000))
    batch = pa.record_batch({"doc_id": ids, "text": [text] * len(ids), "doc": ids})

    tracemalloc.start()
    try:
        terms, documents = phrase_index.index_rows([batch])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(terms[0]) == len(documents[0]) == 1_000
    assert peak_bytes < 20 * 1_000_000


@pytest.fixture
def long_docs(spark, monkeypatch):
    """Return 8 MB of text in one partition and fail any task that receives a batch over 4 MiB."""
    original_map_partitions = frames.map_partitions

    def check_batch_size(batch):
        if batch.nbytes > 4 * 2**20:
            raise MemoryError(f"A batch has {batch.nbytes} bytes.")
        return batch

    def map_with_size_check(df, transform, schema):
        return original_map_partitions(
            df, lambda batches: transform(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(frames, "map_partitions", map_with_size_check)
    texts = [
        f"{generate_text(n % 30, 200)} {'x' * 200_000} end{n % 35}" for n in range(40)
    ]
    return frames.materialize(create_docs_df(spark, list(enumerate(texts))).coalesce(1))


def test_decontamination_reads_texts_in_small_batches(spark, long_docs):
    benchmark_df = create_docs_df(
        spark, [(1, "end3"), (2, "end20")], "item_id long, text string"
    )
    clean_df = drop_contaminated(long_docs, benchmark_df).select("doc_id")
    assert_same_rows(clean_df, zip(set(range(40)) - {3, 20, 38}))


def test_near_duplicates_are_found_across_small_batches(long_docs):
    assert_same_rows(drop_near_duplicates(long_docs).select("doc_id"), zip(range(30)))
