"""Test the pipeline end to end and run every query on empty tables."""

import textwrap

import pytest

import corpus_pipeline
from rateatlas.llm.__main__ import QUERIES, main
from rateatlas.llm.frames import materialize
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(docs_df, benchmark_items, data_dir) -> str:
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = create_docs_df(
        docs_df.sparkSession, benchmark_items, "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    clean_texts = {
        doc_id: generate_text(doc_id, 120) for doc_id in [*range(1, 9), None]
    }
    footer = generate_text("footer", 12)
    question = generate_text("question", 15)
    texts = clean_texts | {
        1: f"{clean_texts[1]}\n{footer}",
        2: f"{footer}\n{clean_texts[2]}",
        10: None,
        11: "spam " * 100,
        12: clean_texts[3],
        # Rewrapped so that it shares no lines with the original.
        13: textwrap.fill(clean_texts[4], 150),
        14: f"{generate_text(14, 50)} {question.upper().replace('É', 'é')}",
    }
    rows = [
        (doc_id, text, None, None, text and len(text)) for doc_id, text in texts.items()
    ]
    docs_df = with_conflicting_columns(
        create_docs_df(spark, [*rows, rows[5]], DOCUMENTS_SCHEMA)
    )
    data_dir = write_tables(docs_df, [(1, question)], tmp_path)
    columns = docs_df.columns
    dropped_ids = []

    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.columns == columns
        dropped_df = input_df.select("doc_id").exceptAll(docs_df.select("doc_id"))
        dropped_ids.append({row.doc_id for row in dropped_df.collect()})
    assert dropped_ids == [{10, 11}, {12}, {6, 13}, {14}]

    mixed_df = corpus_pipeline.run(spark, data_dir)
    assert mixed_df.columns == [*columns, "position_", "epoch_"]
    mixed_rows = mixed_df.collect()
    assert {row.doc_id: row.text for row in mixed_rows} == clean_texts | {1: texts[1]}
    assert len(mixed_rows) in (13, 14)
    assert all(row.n_chars == len(row.text) for row in mixed_rows)
    assert all(
        row[name] == f"own {name}" for row in mixed_rows for name in CONFLICTING_COLUMNS
    )


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    docs_df = with_conflicting_columns(create_docs_df(spark, [], DOCUMENTS_SCHEMA))
    return write_tables(docs_df, [], tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", QUERIES)
def test_queries_write_no_rows_for_empty_tables(spark, empty_tables, tmp_path, name):
    main([name, empty_tables, f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out").isEmpty()


def test_pipeline_returns_no_rows_for_empty_tables(spark, empty_tables):
    assert corpus_pipeline.run(spark, empty_tables).isEmpty()
