"""Remove near-duplicates of earlier lines using an exact set-similarity join.

Implements prefix filtering (Xiao et al., 2008) with built-in Spark functions. When each line's
words are sorted by ascending frequency, two similar lines must share a word in their prefixes, so
only prefixes are joined, and only within a length class. Length, position and bitmap filters
(Sandes et al., 2020) prune nearly all pairs inside that join, and the remaining candidates are
verified against their full word sets.

Large groups are never compared pairwise. Lines with identical word sets are deduplicated to their
first occurrence, and near-duplicates that share a hot token are resolved before the join by
comparing each with a few representative lines.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_position,
    array_remove,
    bit_count,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from rateatlas.functions.objects import evaluate_once
from rateatlas.llm.frames import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    doc_key,
    exact_threshold,
    keyed,
    let,
    materialize,
    stored_for_now,
    total,
    unique_column_name,
)
from rateatlas.llm.texts import WHITESPACE_CLASS
from rateatlas.operators.skew import join_skewed
from rateatlas.runtime import cached, scratch_folder
from rateatlas.settings import filled_in

THRESHOLD = 0.8
# Hash bits used to bucket word counts. This bounds the size of the table sent to every task.
BUCKET_BITS = 18
# By default, only a quarter of the buckets fit in Spark's fast aggregation hash map.
AGG_HASH_MAP_CONF = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": str(BUCKET_BITS + 1),
    "spark.sql.codegen.aggregate.map.vectorized.enable": "true",
}
# A token is a word's quantized frequency followed by this many bits of its hash.
HASH_BITS = 56
# For every N words in a line, its prefix length and required prefix overlap both grow by one.
WORDS_PER_EXTRA_MATCH = 64
# Lines with more words than this would saturate a 64-bit bitmap, so they get a second one.
WORDS_PER_BITMAP = 48
# A token is hot if it appears in the prefixes of at least this many lines.
CROWD = 256
BIT_MASKS = [1 << bit for bit in range(63)] + [-(1 << 63)]


def _explode_lines(texts: DataFrame) -> DataFrame:
    numbered = texts.select(
        "doc", posexplode(split("text", "\n")).alias("number", "line")
    )
    return numbered.select(struct("doc", "number").alias("place"), "line")


def _split_words() -> Column:
    """Split a line into words. Leading, trailing or repeated whitespace yields empty strings."""
    # Splitting on a literal space is much faster than splitting on a regex.
    needs_regex = reduce(or_, map(col("line").contains, "\t\x0b\x0c\r"))
    regex_split = split("line", f"[{WHITESPACE_CLASS}]")
    return when(needs_regex, regex_split).otherwise(split("line", " "))


def _word_set() -> Column:
    """Return the distinct 64-bit hashes of a line's words."""
    hashes = transform(_split_words(), lambda word: xxhash64(word))
    # Spark codegen only applies to the expressions after the last lambda.
    return array_remove(array_distinct(hashes), xxhash64(lit("")))


def _quantize_count(count: Column) -> Column:
    """Quantize a count to a logarithmic scale from 0 to 127."""
    return (2 * log2(count + 1)).cast("byte")


def _bucket(word: Column) -> Column:
    return shiftrightunsigned(word, 64 - BUCKET_BITS)


def _build_frequency_table(sets: DataFrame) -> Column:
    """Build per-bucket XOR masks that set a hash's top byte to its bucket's quantized count."""
    bucket = _bucket(col("word")).alias("id")
    counts = sets.select(explode("words").alias("word")).groupBy(bucket).count()
    top_byte = shiftright(shiftleft("id", 64 - BUCKET_BITS), HASH_BITS).cast("byte")
    xor_mask = coalesce(
        _quantize_count(col("count")).bitwiseXOR(top_byte), top_byte
    ).alias("flips")
    buckets = sets.sparkSession.range(2**BUCKET_BITS).join(counts, "id", "left")
    # A subquery's array is sent to tasks as one binary block; a literal's as individual objects.
    return buckets.agg(
        sort_array(collect_list(struct("id", xor_mask)))["flips"]
    ).scalar()


def _tokens_by_frequency() -> Column:
    """Convert a line's ``words`` to tokens, sorted rarest first using the ``frequencies`` table."""

    def encode_words(xor_masks: Column) -> Column:
        def to_token(word: Column) -> Column:
            return shiftleft(
                xor_masks[_bucket(word)].cast("long"), HASH_BITS
            ).bitwiseXOR(word)

        return transform("words", to_token)

    # Spark sorts an array several times faster if its elements are non-nullable.
    return sort_array(let(coalesce("frequencies", array()), encode_words))


def _ceil_fraction(size: Column, ratio: Fraction) -> Column:
    """Compute ``ceil(size * ratio)`` using integer arithmetic."""
    scaled = size.cast("long") * ratio.numerator + (ratio.denominator - 1)
    return call_function("div", scaled, lit(ratio.denominator)).cast("int")


def _min_overlap(size: Column, other_size: Column, threshold: Fraction) -> Column:
    return _ceil_fraction(size + other_size, threshold / (1 + threshold))


def _extra_matches(size: Column) -> Column:
    return (size / WORDS_PER_EXTRA_MATCH).cast("int")


def _prefix_length(overlap_ratio: Fraction) -> Column:
    """Return the prefix length needed to find lines sharing ``overlap_ratio`` of a line's words."""
    size = col("size")
    return least(
        size - _ceil_fraction(size, overlap_ratio) + 1 + _extra_matches(size), size
    )


def _bitmap(words: Column, initial: Column) -> Column:
    """Build a 64-bit bitmap by flipping one bit of ``initial`` for each word."""
    # Shifting is cheaper than masking inside a lambda, so the table is repeated for each sign.
    masks = lit(BIT_MASKS + BIT_MASKS).cast("array<long>")
    return aggregate(
        words,
        initial,
        lambda acc, word: acc.bitwiseXOR(masks[shiftrightunsigned(word, 64 - 7)]),
    )


def _describe_lines(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each non-blank line's ``id``, ``place``, and word set digest, size and prefix.

    Each word flips one bit in ``bits``. For long lines, negative hashes are applied first and the
    intermediate result is kept as ``half_bits``, so a single pass builds both bitmaps.
    """
    zero, size = lit(0).cast("long"), col("size")
    is_long = size > WORDS_PER_BITMAP
    zero_pos = array_position("words", zero).cast("int")
    sorted_with_sentinel = when(is_long, sort_array(concat("words", array(zero))))
    negative = when(is_long, F.slice("words", 1, zero_pos - 1))
    remaining = when(is_long, F.slice("words", zero_pos + 1, size)).otherwise(
        col("words")
    )
    halves = array(struct(negative.alias("negative"), remaining.alias("others")))
    return (
        sets.withColumn("size", F.size("words"))
        .where(size > 0)
        # Spark inlines the subquery where this column is used, so it is not copied into each row.
        .withColumn("frequencies", _build_frequency_table(sets))
        .select("place", "size", "words", _tokens_by_frequency().alias("tokens"))
        .withColumn("tokens", evaluate_once(col("tokens")))
        .select(
            "place",
            xxhash64("tokens").alias("digest"),
            "size",
            F.slice("tokens", 1, _prefix_length(threshold)).alias("prefix"),
            sorted_with_sentinel.otherwise(col("words")).alias("words"),
        )
        # Keep the sorting and slicing separate from the lambdas so that they use codegen.
        .select("*", inline(halves))
        .withColumn("half_bits", _bitmap(col("negative"), zero))
        .select(
            monotonically_increasing_id().alias("id"),
            "place",
            "digest",
            "size",
            _bitmap(col("others"), coalesce("half_bits", zero)).alias("bits"),
            "half_bits",
            "prefix",
        )
    )


@contextmanager
def _materialize_line_features(
    texts: DataFrame, threshold: Fraction
) -> Iterator[DataFrame]:
    """Materialize the output of ``_describe_lines`` for the duration of the context.

    Words are split and hashed once, and cached only until they have been counted and sorted.
    """
    sets = _explode_lines(texts).select("place", _word_set().alias("words"))
    with scratch_folder(texts.sparkSession, "lines") as folder:
        with cached(sets), filled_in(texts.sparkSession, AGG_HASH_MAP_CONF):
            lines = materialize(_describe_lines(sets, threshold), f"{folder}/rows")
        yield lines


def _with_line_numbers(
    docs: DataFrame, locations: DataFrame, name: str, how: str
) -> DataFrame:
    """Add an array column ``name`` with each document's line numbers from ``locations``."""
    join_key = unique_column_name(docs, "doc")
    line_numbers = sort_array(collect_set("place.number"))
    lines_by_doc = materialize(
        locations.groupBy(col("place.doc").alias(join_key)).agg(
            line_numbers.alias(name)
        )
    )
    # About 20 line numbers take as much space as the rest of a row.
    if total(lines_by_doc, 1 + F.size(name) / 20) <= MAX_BROADCAST_ROWS:
        lines_by_doc = broadcast(lines_by_doc)
    return docs.join(lines_by_doc, doc_key() == col(join_key), how).drop(join_key)


def _verified(texts: DataFrame, pairs: DataFrame, threshold: Fraction) -> DataFrame:
    """Verify candidate pairs, returning each ``place`` similar to the earlier line at ``first``."""
    pairs = materialize(pairs)
    locations = pairs.select(explode(array("place", "first")).alias("place"))
    sets = (
        _with_line_numbers(texts, locations, "numbers", "inner")
        .select("doc", "numbers", split("text", "\n").alias("lines"))
        .withColumn("number", explode("numbers"))
        .select(
            struct("doc", "number").alias("place"), get("lines", "number").alias("line")
        )
        .dropDuplicates(["place"])
        .select("place", _word_set().alias("words"))
    )
    with stored_for_now(sets) as sets:
        joined = pairs.join(sets, "place").join(sets.toDF("first", "others"), "first")
        min_overlap = _min_overlap(F.size("words"), F.size("others"), threshold)
        is_similar = F.size(array_intersect("words", "others")) >= min_overlap
        return materialize(joined.where(is_similar).select("place").distinct())


def _min_shorter_overlap_ratio(threshold: Fraction) -> Fraction:
    """Return the minimum fraction of its words that the shorter of two similar lines must share."""
    return 2 * threshold / (1 + threshold)


def _build_postings(lines: DataFrame, overlap_ratio: Fraction) -> DataFrame:
    tokens = posexplode(F.slice("prefix", 1, _prefix_length(overlap_ratio))).alias(
        "position", "token"
    )
    return lines.select("*", tokens).drop("prefix", "digest")


def _length_class(size: Column) -> Column:
    return log2(size).cast("int")


def _candidate_length_classes(threshold: Fraction) -> Column:
    """Return the length classes of the equal-length or longer lines that a posting can match.

    A longer line needs a larger overlap, and only words from this position onward can contribute.
    """
    size = col("size").cast("long")
    p = threshold.numerator
    q = threshold.denominator
    max_overlap = least(size - col("position") + _extra_matches(size), size)
    max_size = call_function("div", max_overlap * (p + q), lit(p)) - size
    return sequence(_length_class(size), _length_class(max_size))


def _bitmaps_fit(threshold: Fraction) -> Column:
    """Check that the bitmap Hamming distance of ``x`` and ``y`` is within the similarity bound."""
    full_xor, half_xor = (
        col(f"x.{name}").bitwiseXOR(col(f"y.{name}")) for name in ("bits", "half_bits")
    )
    half_xor = coalesce(half_xor, lit(0))
    max_ratio = (1 - threshold) / (1 + threshold)
    # Doubles represent these integers exactly and avoid overflow checks on every pair.
    distance = bit_count(half_xor).cast("double") + bit_count(
        full_xor.bitwiseXOR(half_xor)
    )
    total_size = col("x.size").cast("double") + col("y.size")
    return distance * max_ratio.denominator <= total_size * max_ratio.numerator


def _find_hot_tokens(lines: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each ``token`` that indexes at least ``CROWD`` lines, along with its ``count``."""
    is_frequent = shiftright("token", HASH_BITS) >= _quantize_count(lit(CROWD))
    counts = (
        _build_postings(lines, _min_shorter_overlap_ratio(threshold))
        .where(is_frequent)
        .groupBy("token")
        .count()
    )
    return broadcast_if_small(materialize(counts.where(col("count") >= CROWD)))


def _find_hot_token_duplicates(
    texts: DataFrame, lines: DataFrame, hot_tokens: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the ``place`` of each line similar to an earlier representative of its hot tokens.

    The representatives for a token are its first line, its first line of the same size, and the
    line with the fewest rarer words. Using several keeps an outlier with the same token from
    blocking the detection of near-duplicates.
    """
    line = struct("place", "size", "bits", "half_bits")
    token_window = Window.partitionBy("token")
    postings = _build_postings(lines, threshold).select(
        "token", "size", "position", line.alias("y")
    )
    with stored_for_now(
        postings.join(hot_tokens, "token", "left_semi")
    ) as hot_postings:
        by_size = hot_postings.groupBy("token", "size").agg(
            F.min("y").alias("first"),
            F.min(struct("position", "size", "y")).alias("plainest"),
        )
        candidates = array(
            F.min("first").over(token_window),
            "first",
            F.min("plainest").over(token_window)["y"],
        )
        representatives = by_size.select(
            "token", "size", array_distinct(candidates).alias("hubs")
        )
        pairs = (
            join_skewed(hot_postings, representatives, ["token", "size"])
            .withColumn("x", explode("hubs"))
            .where((col("x.place") < col("y.place")) & _bitmaps_fit(threshold))
            .select("y.place", col("x.place").alias("first"))
        )
        return _verified(texts, pairs.distinct(), threshold)


def _generate_candidate_pairs(
    lines: DataFrame, hot_tokens: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return candidate pairs of line ids ``x`` and ``y``, where ``y`` is at least as long as ``x``.

    Lines flagged ``settled`` are known duplicates, so they need not be compared with each other.
    For hot tokens they are indexed under a separate join key that only unflagged lines probe, so
    those pairs are never generated.
    """
    is_hot = col("count").isNotNull()
    is_duplicate = col("settled")
    x, y = (
        _build_postings(lines, overlap_ratio).join(hot_tokens, "token", "left")
        for overlap_ratio in (_min_shorter_overlap_ratio(threshold), threshold)
    )
    probe_flags = when(is_hot & ~is_duplicate, lit([False, True])).otherwise(
        lit([False])
    )
    x = x.withColumn("length_class", explode(_candidate_length_classes(threshold)))
    x = x.withColumn("key", F.hash("token", "length_class", is_hot & is_duplicate))
    y = y.withColumn("apart", explode(probe_flags))
    y = y.withColumn("key", F.hash("token", _length_class(col("size")), "apart"))
    x_size, y_size = col("x.size"), col("y.size")
    min_overlap = _min_overlap(x_size, y_size, threshold)
    extra_matches = _extra_matches(x_size)
    remaining_words = least(x_size - col("x.position"), y_size - col("y.position"))
    join_conditions = [
        col("x.key") == col("y.key"),
        _bitmaps_fit(threshold),
        (x_size < y_size) | (x_size == y_size) & (col("x.id") < col("y.id")),
        x_size.cast("long") * threshold.denominator
        >= y_size.cast("long") * threshold.numerator,
        remaining_words + extra_matches >= min_overlap,
        ~(col("x.settled") & col("y.settled")),
    ]
    return (
        y.alias("y")
        .join(x.alias("x"), join_conditions)
        .groupBy(col("x.id").alias("x"), col("y.id").alias("y"))
        .agg(
            (F.count("*") >= F.min(least(extra_matches + 1, min_overlap))).alias(
                "enough"
            )
        )
        .where("enough")
    )


def _find_near_duplicate_lines(
    texts: DataFrame, lines: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the ``place`` of each line similar to an earlier one. Word sets must be distinct."""
    hot_tokens = _find_hot_tokens(lines, threshold)
    known_duplicates = _find_hot_token_duplicates(texts, lines, hot_tokens, threshold)
    flagged = broadcast_if_small(known_duplicates).withColumn("settled", lit(True))
    pairs = materialize(
        _generate_candidate_pairs(
            lines.join(flagged, "place", "left").fillna(False), hot_tokens, threshold
        )
    )
    paired_ids = materialize(
        pairs.select(explode(array("x", "y")).alias("id")).distinct()
    )
    locations = materialize(
        lines.select("id", "place").join(
            broadcast_if_small(paired_ids), "id", "left_semi"
        )
    )
    for side in "xy":
        pairs = pairs.join(locations.toDF(side, f"at_{side}"), side)
    location_cols = "at_x", "at_y"
    ordered = pairs.select(
        greatest(*location_cols).alias("place"), least(*location_cols).alias("first")
    )
    return known_duplicates.union(
        _verified(texts, ordered.join(flagged, "place", "anti"), threshold)
    )


def _find_duplicate_lines(docs: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ``place`` of every line that is similar to an earlier one."""
    texts = keyed(docs)
    dedup_keys = ["digest", "bits"]
    first = F.min(struct("place", "id")).alias("first")
    with _materialize_line_features(texts, threshold) as lines:
        groups = lines.groupBy(*dedup_keys).agg(F.count("*").alias("n"), first)
        first_occurrences = broadcast_if_small(
            materialize(groups.where("n > 1").drop("n"))
        )
        lines = lines.join(first_occurrences, dedup_keys, "left")
        # A duplicate input row has the first line's place but another id, so both filters drop it.
        duplicates = lines.where("place > first.place").select("place")
        distinct = lines.where("first is null or id = first.id").drop("first")
        return materialize(
            duplicates.union(_find_near_duplicate_lines(texts, distinct, threshold))
        )


def _remove_lines(line_numbers: Column) -> Column:
    """Return the text with the lines at ``line_numbers`` removed."""

    def join_remaining(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), F.size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return when(line_numbers.isNull(), col("text")).otherwise(
        let(split("text", "\n"), join_remaining)
    )


def remove_similar_lines(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Remove each line whose word set has a Jaccard similarity of at least ``threshold`` with
    that of an earlier line, whether or not the earlier line is also removed.

    Lines are ordered by document id, then by line number. Text is split into lines on line feeds
    and into words on ASCII whitespace. Words are compared without normalisation.

    Returns one row per input row: ``doc_id``, ``removed_lines`` (zero-based line numbers), and the
    remaining ``text``.

    Null texts stay null, and blank lines are kept. Null ids sort last, and different texts with
    the same id are ordered by hash. Rows with the same id and text are treated as one document
    and get the same result.
    """
    locations = _find_duplicate_lines(docs, exact_threshold(threshold))
    annotated = _with_line_numbers(
        docs.select("doc_id", "text"), locations, "numbers", "left"
    )
    removed = coalesce("numbers", array().cast("array<int>")).alias("removed_lines")
    return annotated.select(
        "doc_id", removed, _remove_lines(col("numbers")).alias("text")
    )


def drop_similar_lines(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Deduplicate lines as in ``remove_similar_lines``, preserving the other columns of ``docs``.

    Documents that lose all their words are dropped.
    """
    locations = _find_duplicate_lines(docs, exact_threshold(threshold))
    numbers_col = unique_column_name(docs, "numbers")
    annotated = _with_line_numbers(docs, locations, numbers_col, "left")
    should_keep = col(numbers_col).isNull() | col("text").rlike(
        f"[^{WHITESPACE_CLASS}]"
    )
    return (
        annotated.withColumn("text", _remove_lines(col(numbers_col)))
        .where(should_keep)
        .drop(numbers_col)
    )
