"""Infer the templates that insurers use to name their rate files.

Each name is tokenized. Dates, numbers, the insurer's name and alphanumeric codes are recognised as
fields by pattern alone. The remaining words are classified using statistics across all names:

* A template position is a state field if nearly all names have a state code there. Lowercase
  codes must also vary, so that the ``in`` of ``in-network`` is not mistaken for Indiana.
* Any other word is a literal if it co-occurs with several codes or appears at its position in most
  names. Otherwise it is treated as a network code.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    array_min,
    array_position,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    format_string,
    get,
    lit,
    nullif,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from rateatlas.functions.objects import URLS, evaluate_once
from rateatlas.functions.text import ascii_upper, is_full_match
from rateatlas.functions.urls import bare_file_name, state_candidates
from rateatlas.operators.skew import join_skewed
from rateatlas.runtime import materialize

MIN_STATE_SHARE = 0.8
FIXED_WORD_SHARE = 0.5
FIXED_WORD_CODES = 3
# Template fields and their regexes, in matching priority order.
FIELD_PATTERNS = {
    "{date}": r"\d{4}-\d{2}-\d{2}",
    "{month}": r"\d{4}-\d{2}",
    "{number}": r"\d{1,4}",
    "{STATE}": r"[A-Z]{2}",
    "{state}": r"[a-z]{2}",
    "{code}": r"[\p{L}\p{M}\p{N}]+",
}
WORD_PATTERN = r"[A-Z]{2}|\p{Ll}+"
PERCENT_ESCAPE_PATTERN = r"%\p{XDigit}{2}"


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"[\\.\[\]{}()*+?^$|]", r"\\$0")


def _tokenize_file_name(name: Column, insurer: Column) -> Column:
    """Split a file name into fields, words, percent escapes and single characters."""
    date_patterns = (lit(FIELD_PATTERNS[field]) for field in ("{date}", "{month}"))
    compound_pattern = concat_ws(
        "|", nullif(_escape_regex(insurer), lit("")), *date_patterns
    )
    pattern_suffix = lit(
        f"(?!{FIELD_PATTERNS['{code}']})|{FIELD_PATTERNS['{code}']}|{PERCENT_ESCAPE_PATTERN}|."
    )
    pattern = concat(lit("(?s)(?:"), compound_pattern, lit(")"), pattern_suffix)
    return regexp_extract_all(name, pattern, 0)


def _mask_token(token: Column) -> Column:
    masked = when(token == col("insurer"), "{insurer}").when(
        is_full_match(token, WORD_PATTERN), token
    )
    for field, pattern in FIELD_PATTERNS.items():
        masked = masked.when(is_full_match(token, pattern), field)
    return masked.otherwise(token)


def _build_draft_templates(objects: DataFrame) -> DataFrame:
    """Group each insurer's distinct file names after masking the pattern-matched fields."""
    name = col("name")
    return (
        objects.select("insurer", explode(URLS).alias("url"))
        .select("insurer", evaluate_once(bare_file_name(trim("url"))).alias("name"))
        .where(name != "")
        .distinct()
        .groupBy(
            "insurer",
            transform(_tokenize_file_name(name, col("insurer")), _mask_token).alias(
                "draft"
            ),
        )
        .agg(
            count("*").alias("files"),
            count_distinct(regexp_replace(name, r"\d+", "")).alias("codes"),
            F.min(name).alias("example"),
        )
    )


def _classify_template_words(drafts: DataFrame, states: DataFrame) -> DataFrame:
    """Build ``parts`` by classifying each word as a state, literal or code across all drafts."""
    token = col("token")
    position_keys = ["outline", "at"]
    outline = transform(
        "draft", lambda part: when(~is_full_match(part, WORD_PATTERN), part)
    )
    tokens = (
        drafts.withColumn("outline", array_join(outline, "", "{word}"))
        .select("*", posexplode("draft").alias("at", "token"))
        .join(
            states.select("state_code"), ascii_upper(token) == col("state_code"), "left"
        )
    )
    is_two_letters = is_full_match(token, "[A-Za-z]{2}")
    state_file_count = F.sum(when(col("state_code").isNotNull(), col("files")))
    is_upper_or_varied = F.max(token == col("state_code")) | (
        F.min("state_code") != F.max("state_code")
    )
    holds_state = is_upper_or_varied & (
        state_file_count >= MIN_STATE_SHARE * F.sum(when(is_two_letters, col("files")))
    )
    position_stats = tokens.groupBy(*position_keys).agg(
        holds_state.alias("holds_state"), F.sum("files").alias("in_place")
    )
    token_counts = tokens.groupBy(*position_keys, "token").agg(
        F.sum("files").alias("with_word")
    )
    code_cooccurrence = tokens.groupBy("token").agg(F.max("codes").alias("most_codes"))
    token_stats = join_skewed(
        join_skewed(tokens, position_stats, position_keys),
        token_counts,
        [*position_keys, "token"],
    )

    is_literal = (
        ~is_full_match(token, WORD_PATTERN)
        | (col("most_codes") >= FIXED_WORD_CODES)
        | (col("with_word") >= FIXED_WORD_SHARE * col("in_place"))
        | get("draft", col("at") - 1).eqNullSafe(".")
    )
    state_field = when(token == ascii_upper(token), "{STATE}").otherwise("{state}")
    is_state = col("holds_state") & is_two_letters
    part = when(is_state, state_field).when(is_literal, token).otherwise("{code}")
    sorted_parts = sort_array(collect_list(struct("at", part.alias("part"))))
    return (
        join_skewed(token_stats, code_cooccurrence, ["token"])
        .groupBy("insurer", "draft", "files", "example")
        .agg(sorted_parts["part"].alias("parts"))
    )


def _part_to_regex(part: Column) -> Column:
    pattern = when(
        part == "{insurer}", format_string("(%s)", _escape_regex(col("insurer")))
    )
    for field, field_pattern in FIELD_PATTERNS.items():
        pattern = pattern.when(part == field, f"({field_pattern})")
    return pattern.otherwise(_escape_regex(part))


def infer_name_templates(objects: DataFrame, states: DataFrame) -> DataFrame:
    """Return one row per insurer and template, such as ``{month}_{code}_{state}_rates.json``.

    ``pattern`` matches the template's file names with one capture group per field. ``state_field``,
    ``date_field`` and ``code_field`` are the group indexes to pass to ``regexp_extract``.
    ``found_by_position`` indicates whether the first-or-third-token rule also finds the state.
    """
    templates = (
        _classify_template_words(materialize(_build_draft_templates(objects)), states)
        .groupBy("insurer", "parts")
        .agg(F.sum("files").alias("files"), F.min("example").alias("example"))
    )
    insurer_totals = templates.groupBy("insurer").agg(F.sum("files").alias("all_files"))
    fields = F.filter("parts", lambda part: part.isin("{insurer}", *FIELD_PATTERNS))

    def find_group_index(*field_names: str) -> Column:
        positions = (
            nullif(array_position(fields, field), lit(0)) for field in field_names
        )
        return array_min(array(*positions)).cast("int")

    pattern_body = array_join(transform("parts", _part_to_regex), "")
    state = ascii_upper(expr("regexp_extract(example, pattern, state_field)"))
    by_position = array_contains(array_compact(state_candidates("example")), state)
    return (
        join_skewed(templates, insurer_totals, ["insurer"])
        .select(
            "insurer",
            array_join("parts", "").alias("template"),
            "files",
            (col("files") / col("all_files")).alias("share"),
            find_group_index("{STATE}", "{state}").alias("state_field"),
            find_group_index("{date}", "{month}").alias("date_field"),
            find_group_index("{code}").alias("code_field"),
            concat(lit("^"), pattern_body, lit("$")).alias("pattern"),
            "example",
        )
        .withColumn("found_by_position", by_position)
    )
