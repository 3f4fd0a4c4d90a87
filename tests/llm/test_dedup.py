"""Test the four deduplication methods against brute force and on skewed and edge-case input."""

import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import assert_true, col, expr

from rateatlas.llm import jaccard_join, line_dedup
from rateatlas.llm.jaccard_join import (
    drop_near_duplicates,
    similar_pairs,
    similarity_classes,
)
from rateatlas.llm.line_dedup import drop_similar_lines, remove_similar_lines
from rateatlas.llm.substring_dedup import remove_repeated_passages
from rateatlas.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import brute_force as brute
from tests.llm.corpora import (
    index_by_doc_id,
    apply_random_edits,
    create_docs_df,
    assign_doc_ids,
    generate_text,
    make_edge_case_texts,
)
from tests.support import assert_same_rows

TEXT = generate_text("text", 60)
OTHER = generate_text("other", 60)
# A duplicate row, a different text with the same ID, a copy with a higher ID, and null IDs.
DUPLICATE_ID_DOCS = [
    (1, TEXT),
    (1, TEXT),
    (1, OTHER),
    (2, TEXT),
    (None, TEXT),
    (None, None),
]


def random_texts(alphabet, separator=""):
    rng = random.Random(1)
    return [
        separator.join(rng.choices(alphabet, k=rng.randrange(90))) for _ in range(60)
    ]


@pytest.mark.parametrize(
    "texts, width, block_bytes",
    [
        (make_edge_case_texts(), 100, 700),
        (random_texts("ab"), 9, 60),
        (random_texts("a\x00é"), 7, 2**20),
    ],
    ids=["anchors across blocks", "dense repeats", "zero bytes"],
)
def test_remove_repeated_bytes_matches_brute_force(spark, texts, width, block_bytes):
    docs = assign_doc_ids(texts)
    result_df = remove_repeated_bytes(create_docs_df(spark, docs), width, block_bytes)
    assert index_by_doc_id(result_df, "spans", "kept") == brute.without_repeated_bytes(
        docs, width
    )


def test_remove_repeated_bytes_handles_duplicate_ids(spark):
    result_df = remove_repeated_bytes(
        create_docs_df(spark, DUPLICATE_ID_DOCS)
    ).selectExpr("doc_id", "string(kept)")
    assert_same_rows(
        result_df, [*DUPLICATE_ID_DOCS[:3], (2, ""), (None, ""), (None, "")]
    )


@pytest.mark.parametrize(
    "texts, width",
    [
        (make_edge_case_texts(), 35),
        (random_texts("ab", " "), 9),
        (make_edge_case_texts(), 1),
    ],
    ids=["passages", "branching paths", "single words"],
)
def test_remove_repeated_passages_matches_brute_force(spark, texts, width):
    docs = assign_doc_ids(texts)
    result_df = remove_repeated_passages(create_docs_df(spark, docs), width)
    assert index_by_doc_id(
        result_df, "spans", "kept"
    ) == brute.without_repeated_passages(docs, width)


def test_remove_repeated_passages_handles_duplicate_ids(spark):
    result_df = remove_repeated_passages(
        create_docs_df(spark, [*DUPLICATE_ID_DOCS[:3], (None, None)])
    )
    assert_same_rows(
        result_df.select("doc_id", "kept"), [(1, ""), (1, ""), (1, OTHER), (None, "")]
    )


def make_lines_near_threshold():
    """Build texts from lines of varying length and edit count, plus many that differ by one word."""
    originals = [
        generate_text(size, size, 10**6) for size in (4, 5, 9, 20, 63, 66, 70, 130, 400)
    ]
    lines = [
        apply_random_edits(line, n, n * line.count(" ") // 70)
        for line in originals
        for n in range(25)
    ]
    lines += [f"{originals[3]} visitor{n}" for n in range(100)]
    random.Random(2).shuffle(lines)
    return ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]


@pytest.mark.parametrize("threshold, crowd", [(0.5, 10), (0.8, 30)])
def test_remove_similar_lines_matches_brute_force(spark, monkeypatch, threshold, crowd):
    monkeypatch.setattr(line_dedup, "CROWD", crowd)
    docs = assign_doc_ids(make_edge_case_texts() + make_lines_near_threshold())
    result_df = remove_similar_lines(create_docs_df(spark, docs), threshold)
    assert index_by_doc_id(
        result_df, "removed_lines", "text"
    ) == brute.without_similar_lines(docs, threshold)


def test_large_cluster_avoids_quadratic_pairs_when_dissimilar_lines_come_first(
    spark, monkeypatch
):
    original_verify = line_dedup._verified
    pair_counts = []

    def count_and_verify(texts, pairs, threshold):
        pair_counts.append(pairs.count())
        return original_verify(texts, pairs, threshold)

    monkeypatch.setattr(line_dedup, "_verified", count_and_verify)
    footer = [f"word{n}" for n in range(20)]
    lines = footer + [" ".join([*footer, f"visitor{n}"]) for n in range(1_000)]
    deduped_df = drop_similar_lines(create_docs_df(spark, list(enumerate(lines))))
    assert_same_rows(deduped_df, enumerate(lines[: len(footer) + 1]))
    assert sum(pair_counts) < 3 * len(lines)


def test_lines_are_split_once_and_frequencies_are_not_inlined_in_query_plan(
    spark, monkeypatch, capsys
):
    original_describe = line_dedup._describe_lines

    def describe_and_explain(df, threshold):
        lines_df = original_describe(df, threshold)
        lines_df.explain("formatted")
        return lines_df

    monkeypatch.setattr(line_dedup, "_describe_lines", describe_and_explain)
    deduped_df = drop_similar_lines(
        create_docs_df(spark, [(1, "a b c d e"), (2, "e\td\x0bc\x0cb  a\r\nf")])
    )
    assert_same_rows(deduped_df, [(1, "a b c d e"), (2, "f")])
    main_plan, _, subquery_plan = capsys.readouterr().out.partition("Subqueries")
    assert "InMemoryRelation" in subquery_plan and "InMemoryRelation" in main_plan
    assert (
        main_plan.count(",") < 2**line_dedup.BUCKET_BITS
        and "frequencies#" not in main_plan
    )


def test_token_join_does_not_compare_lines_of_very_different_lengths(
    spark, monkeypatch
):
    def assert_similar_lengths(threshold):
        return assert_true(col("x.size") * 2 > col("y.size")).isNull()

    monkeypatch.setattr(line_dedup, "_bitmaps_fit", assert_similar_lengths)
    rows = [(n, size, [7], False) for n, size in enumerate([7, 8, 31, 33])]
    lines_df = create_docs_df(
        spark, rows, "id long, size int, prefix array<long>, settled boolean"
    )
    hot_tokens_df = create_docs_df(spark, [], "token long, count long")
    pairs_df = line_dedup._generate_candidate_pairs(
        lines_df, hot_tokens_df, Fraction(4, 5)
    )
    assert_same_rows(pairs_df.select("x", "y"), [(0, 1), (2, 3)])


@pytest.mark.parametrize("threshold", [0.2, 0.8])
def test_finds_longest_similar_line_for_every_length(spark, threshold):
    def make_line(size, n_words):
        return " ".join(f"{size}-{n}" for n in range(n_words))

    max_sizes = {size: int(size / Fraction(str(threshold))) for size in range(1, 140)}
    docs = [
        (size, f"{make_line(size, size)}\n{make_line(size, max_size)}")
        for size, max_size in max_sizes.items()
    ]
    deduped_df = drop_similar_lines(create_docs_df(spark, docs), threshold)
    assert_same_rows(deduped_df, [(size, make_line(size, size)) for size in max_sizes])


def test_drop_similar_lines_handles_duplicate_ids(spark):
    at_threshold = (3, f"a b c d\n\n{OTHER}\na b c d e\na b c")
    deduped_df = drop_similar_lines(
        create_docs_df(spark, [*DUPLICATE_ID_DOCS, at_threshold])
    )
    assert_same_rows(
        deduped_df, [*DUPLICATE_ID_DOCS[:3], (None, None), (3, "a b c d\n\na b c")]
    )


def make_near_duplicates():
    """Build a chain of small edits and a group of variants in which only some pairs are similar."""
    chain = [generate_text("chain", 150)]
    for seed in range(25):
        chain.append(apply_random_edits(chain[-1], seed, 2))
    return chain + [
        apply_random_edits(generate_text("group", 200), seed, 1 + seed % 5)
        for seed in range(120)
    ]


@pytest.mark.parametrize("width, threshold, tile", [(3, 0.9, 8), (5, 0.8, 256)])
def test_similarity_classes_and_pairs_match_brute_force(
    spark, monkeypatch, width, threshold, tile
):
    monkeypatch.setattr(jaccard_join, "TILE_DOCUMENTS", tile)
    docs = assign_doc_ids(make_edge_case_texts() + make_near_duplicates())
    result_df = similarity_classes(create_docs_df(spark, docs), width, threshold)
    expected = brute.cluster_by_similarity(docs, width, threshold)
    assert index_by_doc_id(result_df, "n_shingles", "component_id") == expected

    distinct_docs = {
        text: (doc_id, text) for doc_id, text in sorted(docs, reverse=True)
    }.values()
    pairs_df = similar_pairs(create_docs_df(spark, docs), width, threshold).drop(
        "jaccard"
    )
    assert_same_rows(
        pairs_df, brute.find_similar_pairs(distinct_docs, width, threshold)
    )


def test_similarity_classes_handles_duplicate_ids(spark):
    docs_df = create_docs_df(
        spark, [*DUPLICATE_ID_DOCS, (3, ""), (4, ""), (None, "alone")]
    )
    expected_classes = [
        (1, 1),
        (1, 1),
        (1, 1),
        (2, 1),
        (None, 1),
        (3, 3),
        (4, 4),
        *[(None, None)] * 2,
    ]
    assert_same_rows(similarity_classes(docs_df).drop("n_shingles"), expected_classes)
    expected_docs = [
        (1, TEXT),
        (1, OTHER),
        (None, None),
        (3, ""),
        (4, ""),
        (None, "alone"),
    ]
    assert_same_rows(drop_near_duplicates(docs_df), expected_docs)


def test_very_long_text_is_scanned_in_full(spark):
    long_text = " ".join(map(str, range(300_000)))
    docs_df = create_docs_df(
        spark, [(1, f"{long_text}\n{TEXT}"), (2, TEXT), (3, f"{long_text} more")]
    )
    expected_lengths = len(long_text) + 1 + len(TEXT), 0, len(" more")
    assert_same_rows(
        remove_repeated_bytes(docs_df).select("doc_id", expr("length(string(kept))")),
        enumerate(expected_lengths, 1),
    )
    deduped_df = remove_repeated_passages(docs_df).select("doc_id", "kept")
    assert_same_rows(deduped_df, [(1, ""), (2, ""), (3, "more")])
    assert_same_rows(drop_similar_lines(docs_df).select("doc_id"), [[1]])
    assert_same_rows(drop_near_duplicates(docs_df).select("doc_id"), [[1], [2]])


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        similarity_classes(create_docs_df(spark, []), threshold=80)
