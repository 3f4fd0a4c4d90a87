"""Naive Bayes over tokens, with leave-one-out predictions.

The model is a table of counts per token and label. Subtracting an item's own label counts
gives exactly the model that would have been trained without it, so one pass yields
leave-one-out predictions for all items. The model is joined rather than collected, so the
vocabulary size is not limited by driver memory.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exp,
    explode,
    floor,
    inline,
    isnotnull,
    lit,
    log,
    log1p,
    map_from_entries,
    md5,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
)

from rateatlas.operators.skew import join_skewed
from rateatlas.runtime import materialize

# Sentinel token added to every item, so its counts equal the overall label counts.
PRIOR_TOKEN = ""


@dataclass(frozen=True)
class PredictionResult:
    """Items with their predictions, and the accuracy against the held-out labels.

    ``accuracy`` has one row per label, plus an overall row whose label is null.
    """

    predictions: DataFrame
    accuracy: DataFrame


def single_vote(label: Column | str) -> Column:
    """Build the ``votes`` array for an item with one label, or null if the label is null."""
    vote = struct(concat(label).alias("label"), lit(1).cast("bigint").alias("count"))
    return when(isnotnull(label), array(vote))


def _token_counts(profiles: DataFrame) -> DataFrame:
    """Return, per token, each label's co-occurrence count and total count."""
    votes = profiles.select("tokens", "items", inline("votes"))
    weighted_count = F.sum(col("items") * col("count"))
    label_counts = votes.groupBy("label").agg(weighted_count.alias("of_label"))
    token_label_counts = (
        votes.withColumn("token", explode("tokens"))
        .groupBy("token", "label")
        .agg(weighted_count.alias("with_token"))
    )
    return (
        join_skewed(token_label_counts, label_counts, ["label"])
        .groupBy("token")
        .agg(collect_list(struct("label", "with_token", "of_label")).alias("counts"))
    )


def _compute_log_posteriors(
    profiles: DataFrame, smoothing: float, balanced: bool
) -> DataFrame:
    """Compute the unnormalised log posterior per profile and label, excluding the item's votes."""
    own_votes = aggregate("votes.count", lit(0).cast("bigint"), lambda acc, n: acc + n)
    with_own_votes = profiles.withColumn("own_votes", coalesce(own_votes, lit(0)))
    total_votes = with_own_votes.agg(F.sum(col("items") * col("own_votes"))).scalar()
    tokens = with_own_votes.select(
        "profile",
        "tokens",
        map_from_entries("votes").alias("own"),
        (total_votes - col("own_votes")).alias("other_votes"),
    ).select("profile", "own", "other_votes", explode("tokens").alias("token"))

    own_count = coalesce(try_element_at("own", "label"), lit(0))
    prior = (col("of_label") - own_count) / col("other_votes")
    log_likelihood = log1p((col("with_token") - own_count) / (smoothing * prior))
    log_prior = lit(0) if balanced else log(prior)
    term = when(col("token") == PRIOR_TOKEN, log_prior).otherwise(log_likelihood)
    return (
        join_skewed(tokens, _token_counts(profiles), ["token"])
        .repartition("profile")
        .select("*", inline("counts"))
        .where(col("with_token") > own_count)
        .groupBy("profile", "label")
        # Use a fixed-point sum so the score does not depend on row order.
        .agg((F.sum(floor(term * 1e6)) / 1e6).alias("score"))
    )


def _compute_accuracy(profiles: DataFrame, predictions: DataFrame) -> DataFrame:
    votes = col("items") * col("count")
    correct_votes = when(col("label") == col("prediction"), votes).otherwise(0)
    return (
        profiles.select("profile", "items", inline("votes"))
        .join(predictions, "profile", "left")
        .rollup("label")
        .agg(F.sum(votes).alias("held_out"), F.sum(correct_votes).alias("correct"))
        .withColumn("accuracy", col("correct") / col("held_out"))
    )


def predict_held_out(
    items: DataFrame,
    output_col: str = "prediction",
    smoothing: float = 1.0,
    balanced: bool = False,
) -> PredictionResult:
    """Replace ``tokens`` and ``votes`` with a prediction in ``output_col`` and a ``confidence``.

    ``votes`` lists the item's labels as (label, count) and is null or empty if it has none.
    ``smoothing`` is the number of occurrences at which a token starts to outweigh the prior, and
    ``balanced`` uses a uniform prior. Both output columns are null only when no other item has
    a label. Items with the same tokens and votes share a profile and are scored once.
    """
    tokens = array_union(coalesce("tokens", array()), array(lit(PRIOR_TOKEN)))
    items = materialize(
        items.withColumn("tokens", sort_array(tokens)).withColumn(
            "profile", md5(to_json(struct("tokens", "votes")))
        )
    )
    profiles = materialize(
        items.groupBy("profile", "tokens", "votes").agg(count("*").alias("items"))
    )
    best = col("best")
    sum_exp = aggregate("scores", lit(0.0), lambda acc, s: acc + exp(s - best["score"]))
    predictions = materialize(
        _compute_log_posteriors(profiles, smoothing, balanced)
        .groupBy("profile")
        .agg(
            F.max(struct("score", "label")).alias("best"),
            sort_array(collect_list("score")).alias("scores"),
        )
        .select(
            "profile",
            best["label"].alias("prediction"),
            (1 / sum_exp).alias("confidence"),
        )
    )
    scored = join_skewed(items, predictions, ["profile"], "left").drop(
        "profile", "tokens", "votes"
    )
    return PredictionResult(
        scored.withColumnRenamed("prediction", output_col),
        _compute_accuracy(profiles, predictions),
    )
