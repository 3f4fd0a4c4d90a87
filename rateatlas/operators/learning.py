"""Classifiers that impute values missing from documents: plan type, market and a file's state."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    inline,
    lit,
    pmod,
    regexp_replace,
    regexp_substr,
    sort_array,
    struct,
    trim,
    when,
    xxhash64,
)

from rateatlas.functions.objects import PLAN_NAMES
from rateatlas.functions.plan_fields import MARKETS, id_key
from rateatlas.functions.text import ascii_lower, words
from rateatlas.operators.bayes import PredictionResult, predict_held_out, single_vote
from rateatlas.operators.skew import union_all
from rateatlas.operators.states import with_named_state

# Number of feature hashing buckets. Bounds the row size of a file that has many distinct
# descriptions.
DESCRIPTION_FEATURES = 2**18


def _tokenize_plan_name(name_col: str) -> Column:
    """Tokenize a plan name, dropping numeric amounts, which carry no signal about its type."""
    return words(regexp_replace(name_col, r"\b\d+\b", ""))


def predict_plan_types(labels: DataFrame, objects: DataFrame) -> PredictionResult:
    """Predict a type for every plan name, training on the tokens of the labelled names."""
    is_labelled = col("plan_type").isNotNull()
    vote = when(is_labelled, struct(col("plan_type").alias("label"), "count"))
    votes = sort_array(collect_list(vote))
    reported_names = objects.select(explode(PLAN_NAMES).alias("plan_name"))
    names = (
        union_all([labels.select("plan_name", "plan_type"), reported_names])
        .where(col("plan_name").isNotNull())
        .groupBy("plan_name", "plan_type")
        .count()
        .groupBy("plan_name")
        .agg(F.max(is_labelled).alias("is_labelled"), votes.alias("votes"))
        .withColumn("tokens", _tokenize_plan_name("plan_name"))
    )
    return predict_held_out(names, "predicted_type", smoothing=8.0)


def predict_market_types(objects: DataFrame) -> PredictionResult:
    """Predict a market for every plan, training on plans whose reported market is unambiguous.

    The features are the name's tokens, the id type, the id's character pattern and its leading
    digits, which identify the issuer in a HIOS id.
    """
    reported_market = ascii_lower("plan_market_type")
    is_group, is_individual = (
        F.max(reported_market.eqNullSafe(market)) for market in MARKETS
    )
    known_market = when(
        is_group != is_individual, when(is_group, MARKETS[0]).otherwise(MARKETS[1])
    )
    plan_id_key = id_key("plan_id")
    id_features = {
        "type": ascii_lower(trim("plan_id_type")),
        "shape": regexp_replace(regexp_replace(plan_id_key, r"\p{L}", "a"), r"\d", "9"),
        "issuer": regexp_substr(plan_id_key, lit(r"\A\d{5}(?=\p{L})")),
    }
    id_tokens = array(
        *(
            concat_ws(":", lit(f"#{tag}"), feature)
            for tag, feature in id_features.items()
        )
    )
    plans = (
        objects.select(explode("reporting_plans").alias("plan"))
        .where(col("plan").isNotNull())
        .select("plan.*")
        .groupBy("plan_id", "plan_id_type", "plan_name")
        .agg(known_market.alias("known_market"))
        .withColumn("votes", single_vote("known_market"))
        .withColumn(
            "tokens",
            concat(id_tokens, coalesce(_tokenize_plan_name("plan_name"), array())),
        )
    )
    return predict_held_out(plans, "predicted_market", balanced=True)


def predict_file_states(objects: DataFrame, states: DataFrame) -> PredictionResult:
    """Predict each file's state from its descriptions and insurers.

    Files that explicitly name a state provide the training labels.
    """
    listings = (
        objects.select("insurer", inline("in_network_files"))
        .withColumnRenamed("location", "url")
        .where(col("url").isNotNull())
        .distinct()
    )
    tokens = array_append(
        coalesce(words("description"), array()), concat(lit("#insurer:"), "insurer")
    )
    hashed_feature = pmod(xxhash64("token"), lit(DESCRIPTION_FEATURES)).cast("string")
    files = (
        listings.select("url", explode(tokens).alias("token"))
        .groupBy("url")
        .agg(collect_set(hashed_feature).alias("tokens"))
    )
    labelled = with_named_state(files, states).withColumn(
        "votes", single_vote("named_state")
    )
    return predict_held_out(labelled, "predicted_state")
