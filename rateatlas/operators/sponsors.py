"""Entity resolution that groups plans by sponsoring employer across insurers.

A plan has two sponsor identifiers, either of which may be missing or malformed: its id, and the
prefix of its name before any product words. Plans that are transitively connected through these
identifiers share a sponsor. Marketplace plans have no employer, so the issuer is used instead.

An employer's id may change, but a plan has only one id at a time. If an insurer reports the same
plan name under two ids in the same month, the sponsor name is therefore shared by different
sponsors and is not used for matching.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    inline,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    overlay,
    posexplode,
    regexp_substr,
    replace,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from rateatlas.functions.months import reporting_month
from rateatlas.functions.objects import select_plan_fields
from rateatlas.functions.plan_fields import PLAN_TYPES, id_key
from rateatlas.functions.text import words
from rateatlas.operators.graph import min_label_components
from rateatlas.operators.links import PLAN_ROW_FIELDS, explode_objects
from rateatlas.operators.networks import MAX_IDS_PER_NAME
from rateatlas.operators.skew import ROWS_PER_TASK, join_skewed
from rateatlas.runtime import materialize, estimate_task_count

# Matches a nine-digit EIN, or the issuer and state prefix of a HIOS id.
SPONSOR_ID_PATTERN = r"\A(?:(?!0{9})\d{9}\z|\d{5}[A-Z]{2})"
# A word is a product word if at least this many sponsors, and this fraction of the sponsors that
# use it, have it in only some of their plan names.
MIN_VARYING_SPONSORS = 3
MIN_VARYING_SHARE = 0.4
# Shorter names are not fuzzy matched, as a one-character difference is significant.
MIN_FUZZY_NAME_LENGTH = 8


def _estimate_explode_tasks(df: DataFrame, fanout: Column) -> int:
    """Estimate the tasks needed once each row of materialized ``df`` explodes to ``fanout`` rows."""
    return estimate_task_count(
        df.sparkSession, df.agg(F.sum(fanout)).first()[0] or 0, ROWS_PER_TASK
    )


def _find_product_words(plans: DataFrame) -> DataFrame:
    """Find the words that tend to appear in some, but not all, of a sponsor's plan names."""
    sponsor_key = ["own_id", "first_word"]
    plan_names = (
        plans.where(col("own_id").isNotNull())
        .select("own_id", get("words", 0).alias("first_word"), "words")
        .distinct()
    )
    multi_name_sponsors = (
        plan_names.groupBy(*sponsor_key)
        .agg(count("*").alias("names"))
        .where("names > 1")
    )
    varying_count = count_if(col("count") < col("names"))
    is_product_word = (varying_count >= MIN_VARYING_SPONSORS) & (
        varying_count >= MIN_VARYING_SHARE * count("*")
    )
    return materialize(
        join_skewed(plan_names, multi_name_sponsors, sponsor_key)
        .select(*sponsor_key, "names", explode(array_distinct("words")).alias("word"))
        .repartition(
            _estimate_explode_tasks(plans, array_size("words")), *sponsor_key, "word"
        )
        .groupBy(*sponsor_key, "word", "names")
        .count()
        .groupBy("word")
        .agg(is_product_word.alias("varies"))
        .where("varies")
    )


def _extract_sponsor_names(plans: DataFrame) -> DataFrame:
    """Extract the ``stated`` sponsor name: the ``words`` before the first product word.

    Exploded words carry a surrogate key instead of the full array to reduce shuffle size.
    """
    word_arrays = plans.select("words").distinct()
    word_arrays = materialize(
        word_arrays.withColumn("list_no", monotonically_increasing_id())
    )
    word_positions = word_arrays.select(
        "list_no", posexplode("words").alias("at", "word")
    )
    is_product_word = col("varies") | col("word").isin(
        [plan_type.lower() for plan_type in PLAN_TYPES]
    )
    end_positions = (
        join_skewed(word_positions, _find_product_words(plans), ["word"], "left")
        .where(is_product_word)
        .groupBy("list_no")
        .agg(F.min("at").alias("end"))
    )
    sponsor_words = F.slice("words", 1, coalesce("end", array_size("words")))
    return word_arrays.join(end_positions, "list_no", "left").select(
        "words", nullif(array_join(sponsor_words, " "), lit("")).alias("stated")
    )


def _fuzzy_match_keys(name: Column, min_length: int) -> Column:
    """Hash the name and its single-character deletions, so names one edit apart share a key.

    Names shorter than ``min_length`` get only their own hash.
    """
    positions = sequence(lit(1), length(name) + 1)
    deletion_hashes = transform(
        positions, lambda pos: xxhash64(overlay(name, lit(""), pos, lit(1)))
    )
    return when(length(name) >= min_length, deletion_hashes).otherwise(
        array(xxhash64(name))
    )


def _resolve_canonical_names(
    plans: DataFrame, min_fuzzy_name_length: int, max_ids_per_name: int
) -> DataFrame:
    """Map each ``stated`` sponsor name to its canonical ``own_name``, excluding generic names.

    A spelling that never appears with an id maps to the most frequent spelling within one edit.
    A spelling with an id may be a different sponsor, so it is left to be matched by id. Spellings
    are compared only with the best candidate per match key, which avoids pairwise comparison.
    """
    spellings = materialize(
        plans.where(col("stated").isNotNull())
        .groupBy("stated")
        .agg(count("*").alias("uses"), count_distinct("own_id").alias("ids"))
    )
    candidate = struct("uses", "stated", "ids")
    match_keys = _fuzzy_match_keys(col("letters"), min_fuzzy_name_length)
    best_matches = (
        spellings.withColumn("letters", replace("stated", lit(" ")))
        .select(*spellings.columns, explode(match_keys).alias("key"))
        .repartition(_estimate_explode_tasks(spellings, length("stated") + 1), "key")
        .withColumn("best", F.max(candidate).over(Window.partitionBy("key")))
        .where(col("best.stated") != col("stated"))
        .groupBy("stated")
        .agg(F.max("best").alias("best"))
    )
    canonical_name = when(col("ids") > 0, col("stated")).otherwise(col("best.stated"))
    return (
        spellings.join(best_matches, "stated", "left")
        .withColumn("best", coalesce("best", candidate))
        .where(col("best.ids") <= max_ids_per_name)
        .select("stated", canonical_name.alias("own_name"))
    )


def _find_ambiguous_names(plans: DataFrame) -> DataFrame:
    """Find the ``own_name`` values shared by multiple sponsors."""
    return (
        plans.dropna(subset=["own_id", "own_name"])
        .withColumn("month", explode("months"))
        .groupBy("own_name", "insurer", "plan_name", "month")
        .agg((F.min("own_id") < F.max("own_id")).alias("is_shared"))
        .where("is_shared")
        .select("own_name", "is_shared")
        .distinct()
    )


def resolve_plan_sponsors(
    objects: DataFrame,
    min_fuzzy_name_length: int = MIN_FUZZY_NAME_LENGTH,
    max_ids_per_name: int = MAX_IDS_PER_NAME,
) -> DataFrame:
    """Return each insurer's distinct plans with their sponsor, which is null if unresolved.

    ``sponsor_id`` is the sponsor's smallest id, or its name if it has no id. ``sponsor_name`` is
    its most frequent name. ``matched_by`` records whether the plan matched by id, name or both.

    Names with at least ``min_fuzzy_name_length`` characters may differ by one edit. A name with
    more than ``max_ids_per_name`` ids is treated as generic, and its plans are matched by id only.
    """
    plan_key = ["insurer", *PLAN_ROW_FIELDS]
    month = reporting_month("index_file_name").alias("month")
    plan_arrays = objects.select(
        "insurer", month, select_plan_fields(*PLAN_ROW_FIELDS).alias("plans")
    )
    plans = materialize(
        explode_objects(plan_arrays, inline("plans"))
        .dropna(how="all", subset=["plan_id", "plan_name"])
        .groupBy(*plan_key)
        .agg(collect_set("month").alias("months"))
        .withColumn("own_id", regexp_substr(id_key("plan_id"), lit(SPONSOR_ID_PATTERN)))
        .withColumn("words", words("plan_name"))
    )
    plans = materialize(
        join_skewed(plans, _extract_sponsor_names(plans), ["words"], "left").drop(
            "words"
        )
    )
    canonical_names = _resolve_canonical_names(
        plans, min_fuzzy_name_length, max_ids_per_name
    )
    plans = materialize(join_skewed(plans, canonical_names, ["stated"], "left"))
    id_node = concat(lit("id:"), "own_id")
    name_node = when(isnull("is_shared"), concat(lit("name:"), "own_name"))
    plans = materialize(
        join_skewed(
            plans, _find_ambiguous_names(plans), ["own_name"], "left"
        ).withColumns(
            {
                "source": coalesce(id_node, name_node),
                "target": coalesce(name_node, id_node),
            }
        )
    )

    edges = materialize(plans.select("source", "target").dropna().distinct())
    components = min_label_components(edges).withColumnRenamed("node", "source")
    clustered_plans = materialize(join_skewed(plans, components, ["source"], "left"))
    most_frequent_name = F.min(
        when(col("own_name").isNotNull(), struct(-col("uses"), "own_name"))
    )
    sponsors = (
        clustered_plans.where(col("component").isNotNull())
        .groupBy("component", "own_name")
        .agg(count("*").alias("uses"), F.min("own_id").alias("own_id"))
        .groupBy("component")
        .agg(
            F.min("own_id").alias("first_id"),
            most_frequent_name["own_name"].alias("sponsor_name"),
            F.sum("uses").alias("sponsor_plans"),
        )
    )
    sponsor_kind = when(length("first_id") == 9, "employer").when(
        length("first_id") > 0, "issuer"
    )
    match_methods = when(id_node.isNotNull(), "id"), when(name_node.isNotNull(), "name")
    return join_skewed(clustered_plans, sponsors, ["component"], "left").select(
        *plan_key,
        coalesce("first_id", "sponsor_name").alias("sponsor_id"),
        "sponsor_name",
        sponsor_kind.alias("sponsor_kind"),
        "sponsor_plans",
        nullif(concat_ws(" and ", *match_methods), lit("")).alias("matched_by"),
    )
