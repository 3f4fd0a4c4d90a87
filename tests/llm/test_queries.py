"""Test the queries against brute-force and SQL references on sample documents plus edge cases."""

import zlib
from collections import Counter, defaultdict
from math import log10

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rateatlas.llm import queries, sql
from tests.llm import brute_force as brute
from tests.llm.corpora import index_by_doc_id, make_edge_case_texts
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def tables(sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    edge_case_docs = [
        {"doc_id": 10_000 + n, "text": text}
        for n, text in enumerate(make_edge_case_texts())
    ]
    edge_case_items = [
        {"item_id": 900, "text": None},
        {"item_id": 1000, "text": "Two, words!"},
    ]
    for name, extra_rows in ("documents", edge_case_docs), (
        "benchmark",
        edge_case_items,
    ):
        table = pq.read_table(f"{sample_dir}/{name}.parquet")
        combined = pa.concat_tables(
            [table, pa.Table.from_pylist(extra_rows, table.schema)]
        )
        pq.write_table(combined, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def rows(tables):
    return pq.read_table(f"{tables}/documents.parquet").to_pylist()


@pytest.fixture(scope="module")
def docs(rows):
    return [(row["doc_id"], row["text"]) for row in rows]


def assert_matches_sql(result_df, statement, tables):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{tables}/documents.parquet'"
        )
        expected = connection.sql(statement).to_arrow_table()
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


def is_held_out(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds == 2


def total_span_length(spans):
    return sum(end - start for start, end in spans)


def test_suffix_array_dedup(spark, tables, docs):
    result_df = queries.suffix_array_dedup(spark, tables)
    assert_matches_sql(result_df, sql.BYTES_WITHOUT_REPEATS_SQL, tables)
    assert index_by_doc_id(
        result_df, "n_bytes", "n_removed", "n_spans", "kept_sha256"
    ) == {
        doc_id: (
            len(kept_bytes) + total_span_length(spans),
            total_span_length(spans),
            len(spans),
            brute.digest(kept_bytes),
        )
        for doc_id, (spans, kept_bytes) in brute.without_repeated_bytes(
            docs, 100
        ).items()
    }


def test_line_dedup(spark, tables, docs):
    result_df = queries.line_dedup(spark, tables)
    assert index_by_doc_id(result_df, "n_removed", "removed_lines", "kept_sha256") == {
        doc_id: (len(removed_lines), removed_lines, brute.digest(kept_text or ""))
        for doc_id, (removed_lines, kept_text) in brute.without_similar_lines(
            docs, 0.8
        ).items()
    }


def test_substring_dedup(spark, tables, docs):
    result_df = queries.substring_dedup(spark, tables)
    assert_matches_sql(result_df, sql.WORDS_WITHOUT_REPEATS_SQL, tables)
    assert index_by_doc_id(result_df, "n_words", "n_removed", "kept_sha256") == {
        doc_id: (
            len(brute.words(kept_text)) + total_span_length(spans),
            total_span_length(spans),
            brute.digest(kept_text),
        )
        for doc_id, (spans, kept_text) in brute.without_repeated_passages(
            docs, 35
        ).items()
    }


def test_language_id(spark, tables, rows):
    predictions = index_by_doc_id(
        queries.language_id(spark, tables), "held_out", "lang_pred", "score"
    )
    assert {doc_id: held_out for doc_id, (held_out, _, _) in predictions.items()} == {
        row["doc_id"]: is_held_out(row["doc_id"], 4) for row in rows
    }
    holdout = [row for row in rows if row["lang"] and is_held_out(row["doc_id"], 4)]
    accuracy = sum(
        predictions[row["doc_id"]][1] == row["lang"] for row in holdout
    ) / len(holdout)
    confidence = sum(predictions[row["doc_id"]][2] for row in holdout) / len(holdout)
    assert accuracy >= 0.98
    assert confidence == pytest.approx(accuracy, abs=0.03)


def test_benchmark_decontamination(spark, tables, docs):
    items = queries.read_benchmark(spark, tables).collect()
    result_df = queries.benchmark_decontamination(spark, tables)
    assert index_by_doc_id(
        result_df, "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
    ) == {
        doc_id: (
            n_words,
            len(hits),
            len(item_ids),
            brute.digest(",".join(sorted(item_ids))),
            bool(hits),
        )
        for doc_id, (n_words, hits, item_ids) in brute.find_contamination(
            docs, items, 10
        ).items()
    }


def test_secret_scan(spark, tables, docs):
    columns = "n_assign", "n_access", "n_hex", "base_sha256", "spans"
    actual = index_by_doc_id(queries.secret_scan(spark, tables), *columns)
    for doc_id, text in docs:
        secrets = brute.find_secrets_by_pattern(text)
        counts, base_spans = Counter(kind for kind, _, _ in secrets), [
            "%s:%d:%d" % s for s in secrets
        ]
        expected = (
            counts["assign"],
            counts["access"],
            counts["hex"],
            brute.digest(",".join(base_spans)),
        )
        assert actual[doc_id][:4] == expected
        assert [
            span for span in actual[doc_id][4].split(",") if span in base_spans
        ] == base_spans


def test_source_mixing(spark, tables, rows):
    actual = index_by_doc_id(
        queries.source_mixing(spark, tables), "size", "source_size", "target", "taken"
    )
    sizes = defaultdict(dict)
    for row in rows:
        sizes[row["source"]][row["doc_id"]] = len(brute.words(row["text"]))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    totals = {source: sum(sizes[source].values()) for source in sorted_sources}
    weights = {
        source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    for source, target in brute.allocate_capped_budget(totals, weights, 1.5, 2).items():
        for doc_id, size in sizes[source].items():
            assert actual[doc_id][:3] == (size, totals[source], pytest.approx(target))
            assert actual[doc_id][3] in (0, size, 2 * size)
        sampled_size = sum(actual[doc_id][3] for doc_id in sizes[source])
        assert abs(sampled_size - target) <= max(sizes[source].values()) / 2


def test_lm_scoring(spark, tables, docs):
    tokens_by_doc = {
        doc_id: [*brute.words(brute.lower(text)), None] for doc_id, text in docs
    }
    counts = Counter(
        t
        for doc_id, tokens in tokens_by_doc.items()
        if not is_held_out(doc_id, 7)
        for t in tokens
    )
    total = counts.total()
    result_df = queries.lm_scoring(spark, tables)
    assert index_by_doc_id(
        result_df, "held_out", "n_tokens", "n_known", "train_tokens", "base_score"
    ) == {
        doc_id: (
            is_held_out(doc_id, 7),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            pytest.approx(
                sum(log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens)
            ),
        )
        for doc_id, tokens in tokens_by_doc.items()
    }
    assert result_df.where("not score < 0").isEmpty()
    assert (
        2
        < result_df.where("held_out").approxQuantile("bits_per_byte", [0.5], 0)[0]
        < 3.5
    )


def test_quality_rules(spark, tables, docs, sample_dir):
    result_df = queries.quality_rules(spark, tables)
    base_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert index_by_doc_id(result_df, *base_columns) == {
        doc_id: brute.compute_base_quality(text) for doc_id, text in docs
    }
    assert result_df.where("base_failed and kept").isEmpty()
    labelled_df = result_df.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    assert labelled_df.where("quality = 1 and not base_failed and not kept").isEmpty()


def test_ngram_jaccard_join(spark, tables, docs):
    result_df = queries.ngram_jaccard_join(spark, tables)
    assert_matches_sql(result_df, sql.SHINGLE_CLASSES_SQL, tables)
    assert index_by_doc_id(
        result_df, "n_shingles", "component_id"
    ) == brute.cluster_by_similarity(docs, 3, 0.9)
