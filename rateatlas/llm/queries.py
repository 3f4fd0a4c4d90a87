"""Run each corpus operator on a directory's full ``documents`` table, one output row per document.

For operators that rewrite text, the query returns a SHA-256 digest of the output, so that two
runs can be compared without storing a second corpus.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    flatten,
    lit,
    log10,
    sequence,
    sha2,
    size,
    sort_array,
    transform,
)

from rateatlas.llm.curriculum import apply_curriculum
from rateatlas.llm.decontamination import find_contamination
from rateatlas.llm.frames import total
from rateatlas.llm.jaccard_join import similarity_classes
from rateatlas.llm.language import fit_language_model, identify_languages
from rateatlas.llm.line_dedup import remove_similar_lines
from rateatlas.llm.ppm import fit_ppm
from rateatlas.llm.quality import evaluate_quality
from rateatlas.llm.scoring import fit_unigram, score_documents
from rateatlas.llm.secrets import PATTERN_KINDS, find_secrets
from rateatlas.llm.substring_dedup import remove_repeated_passages
from rateatlas.llm.suffix_dedup import remove_repeated_bytes

# The mix samples 1.5 times the corpus size, with at most two epochs per source.
MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MIX_EPOCHS = 2.0
# Maximum number of inserted words for a benchmark passage to count as a near match.
NEAR_MATCH_SLOP = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark table, with one row per evaluation item: ``item_id`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def mix_schedule() -> Column:
    """Return a schedule of source weights that start equal and average to ``MIX_WEIGHTS``."""
    mean_weight = lit(list(MIX_WEIGHTS))[
        (col("source_rank") % len(MIX_WEIGHTS)).cast("int")
    ]
    initial_weight = 2 * min(MIX_WEIGHTS)
    return array(lit(initial_weight), 2 * mean_weight - initial_weight)


def _is_held_out(n_folds: int) -> Column:
    fold = crc32(col("doc_id").cast("string").cast("binary")) % n_folds
    return fold.eqNullSafe(2).alias("held_out")


def _total_span_length(spans_col: str) -> Column:
    zero = lit(0).cast("long")
    return aggregate(
        spans_col, zero, lambda acc, span: acc + span["end"] - span["start"]
    )


def _array_size(array_col: Column | str) -> Column:
    return size(array_col).cast("long")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings that also occur earlier and summarize the result per document."""
    return remove_repeated_bytes(read_documents(spark, data_dir), min_bytes=100).select(
        "doc_id",
        "n_bytes",
        _total_span_length("spans").alias("n_removed"),
        _array_size("spans").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines sharing 80% of their words with an earlier line and summarize the result."""
    return remove_similar_lines(read_documents(spark, data_dir), threshold=0.8).select(
        "doc_id",
        _array_size("removed_lines").alias("n_removed"),
        "removed_lines",
        sha2(coalesce("text", lit("")), 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 35-word passages that occur more than once and summarize the result per document."""
    return remove_repeated_passages(
        read_documents(spark, data_dir), min_words=35
    ).select(
        "doc_id",
        "n_words",
        _total_span_length("spans").alias("n_removed"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` quarter from training."""
    docs = read_documents(spark, data_dir)
    model = fit_language_model(docs.where(~_is_held_out(4)))
    return identify_languages(docs, model).select(
        "doc_id", _is_held_out(4), "lang_pred", "score"
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in ten-word benchmark matches and summarize the matched items.

    ``n_near`` counts the additional words covered by near matches with one or two inserted words.
    """

    def count_covered_words(matches: Column) -> Column:
        positions = transform(
            matches, lambda match: sequence(match["start"], match["end"] - 1)
        )
        return _array_size(array_distinct(flatten(positions)))

    docs = read_documents(spark, data_dir)
    benchmark = read_benchmark(spark, data_dir)
    exact_matches = F.filter("matches", lambda match: match["exact"])
    item_ids = sort_array(array_distinct(array_compact(exact_matches["item_id"])))
    return find_contamination(docs, benchmark, window=10, slop=NEAR_MATCH_SLOP).select(
        "doc_id",
        "n_words",
        count_covered_words(exact_matches).alias("n_hit"),
        _array_size(item_ids).alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (size(exact_matches) > 0).alias("contaminated"),
        (
            count_covered_words(col("matches")) - count_covered_words(exact_matches)
        ).alias("n_near"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the
    pattern-based detections."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_secrets(secrets: Column | str) -> Column:
        formatted = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            _array_size(filter_by_kind(kind)).alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_secrets(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_secrets("secrets").alias("spans"),
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words the ``mix_schedule`` curriculum samples from each document, and when."""
    plan = apply_curriculum(
        read_documents(spark, data_dir), mix_schedule(), MIX_BUDGET, MIX_EPOCHS
    )
    schedule_cols = "positions", "steps", "offsets"
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", *schedule_cols
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's PPM (``score``) and unigram (``base_score``) log probability.

    The ``held_out`` seventh of the documents is excluded from training for both models.
    """
    docs = read_documents(spark, data_dir)
    train_docs = docs.where(~_is_held_out(7))
    unigram = fit_unigram(train_docs)
    return score_documents(
        docs, {"unigram": unigram, "ppm": fit_ppm(train_docs)}
    ).select(
        "doc_id",
        _is_held_out(7),
        col("unigram.n_events").alias("n_tokens"),
        "unigram.n_known",
        lit(total(unigram.counts, "n")).cast("long").alias("train_tokens"),
        col("unigram.log_prob").alias("base_score"),
        col("ppm.log_prob").alias("score"),
        (-col("ppm.log_prob") / log10(lit(2)) / col("ppm.n_events")).alias(
            "bits_per_byte"
        ),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and ``kept`` flag."""
    return evaluate_quality(read_documents(spark, data_dir))


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking pairs with a word-trigram Jaccard similarity of at least 0.9."""
    return similarity_classes(
        read_documents(spark, data_dir), shingle_words=3, threshold=0.9
    )
