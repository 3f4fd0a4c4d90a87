"""Detect benchmark contamination in training documents using a positional index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
)

from rateatlas.llm.frames import materialize, stored_for_now, anti_join_documents
from rateatlas.llm.phrase_index import (
    index_rows,
    indexed_documents,
    search_phrases,
    extract_terms,
)
from rateatlas.settings import SMALL_PYTHON_BATCHES, filled_in

WINDOW_WORDS = 10
MATCH_TYPE = "struct<start: long, end: long, item_id: string, exact: boolean>"


def _build_windows(benchmark: DataFrame, width: int) -> DataFrame:
    label = col("item_id").cast("string").alias("label")
    terms = extract_terms("text").alias("terms")
    starts = sequence(lit(1), greatest(size("terms") - width + 1, lit(1)))
    return (
        benchmark.select(label, terms)
        .withColumn("start", explode(starts))
        .select("label", F.slice("terms", col("start"), width).alias("terms"))
    )


def match_benchmark(
    index: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Like ``find_contamination``, but search a stored index that can be reused across benchmarks."""
    join_key = ["segment", "first_position"]
    match = struct("start", "end", col("label").alias("item_id"), "exact")
    hits = search_phrases(index, _build_windows(benchmark, window), slop)
    matches_by_doc = hits.groupBy(*join_key).agg(
        sort_array(collect_list(match)).alias("matches")
    )
    matches = coalesce("matches", array().cast(f"array<{MATCH_TYPE}>")).alias("matches")
    documents = indexed_documents(index).join(matches_by_doc, join_key, "left")
    return documents.select("doc_id", "doc", "n_words", matches)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return ``doc_id``, the key ``doc``, ``n_words`` and ``matches`` for each row of ``docs``.

    ``benchmark`` has ``item_id`` and ``text`` columns. Every n-gram of ``window`` words in an item
    is searched for, or the whole item if it is shorter. Each match has the ``start`` and exclusive
    ``end`` of the word span covered by matching n-grams, the ``item_id`` as a string, and an
    ``exact`` flag. Inexact matches contain up to ``slop`` inserted words.

    Null text in either table is treated as empty. Duplicate documents each get an output row.
    Benchmark rows with the same ``item_id`` form one item, and items without an ID are reported
    with a null ``item_id``.
    """
    with (
        filled_in(docs.sparkSession, SMALL_PYTHON_BATCHES),
        stored_for_now(index_rows(docs)) as index,
    ):
        return materialize(match_benchmark(index, benchmark, window, slop))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop the rows of ``docs`` with any ``find_contamination`` match, preserving all columns."""
    contamination = find_contamination(docs, benchmark, window, slop)
    return anti_join_documents(docs, contamination.where(size("matches") > 0))
