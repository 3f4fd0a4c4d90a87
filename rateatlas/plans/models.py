"""Queries that use models to infer attributes missing from the source data.

Predictions never use their own row's label. Each model logs its held-out accuracy when it runs,
and the ``*_accuracy`` queries return the same metrics as a table.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from rateatlas.operators import learning, sponsors, templates
from rateatlas.operators.bayes import PredictionResult
from rateatlas.sources.tables import read_objects, read_table

log = logging.getLogger(__name__)


def _predict_plan_types(spark: SparkSession, data_dir: str) -> PredictionResult:
    labels = read_table(spark, data_dir, "plan_labels")
    return learning.predict_plan_types(labels, read_objects(spark, data_dir))


def _predict_file_states(spark: SparkSession, data_dir: str) -> PredictionResult:
    state_codes = read_table(spark, data_dir, "state_codes")
    return learning.predict_file_states(read_objects(spark, data_dir), state_codes)


def _log_and_get_predictions(target_name: str, result: PredictionResult) -> DataFrame:
    for label, held_out, correct, _ in result.accuracy.collect():
        log.info(
            "%s %s: %d of %d held out agree",
            target_name,
            label or "overall",
            correct,
            held_out,
        )
    return result.predictions


def classify_plan_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a type for every plan name, including names a search for 'PPO' misclassifies."""
    return _log_and_get_predictions("Plan type", _predict_plan_types(spark, data_dir))


def plan_type_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plan type prediction accuracy against the labels, per type and overall."""
    return _predict_plan_types(spark, data_dir).accuracy


def impute_market_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each plan's market type (group or individual), including where it is missing."""
    return _log_and_get_predictions(
        "Market", learning.predict_market_types(read_objects(spark, data_dir))
    )


def market_type_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prediction accuracy against the reported market type, per market and overall."""
    return learning.predict_market_types(read_objects(spark, data_dir)).accuracy


def predict_file_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the state each rate file covers from its descriptions and insurers."""
    return _log_and_get_predictions("State", _predict_file_states(spark, data_dir))


def file_state_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prediction accuracy against the state in the file name, per state and overall."""
    return _predict_file_states(spark, data_dir).accuracy


def learn_file_name_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each insurer's rate file name templates and the positions of state, date and code."""
    state_codes = read_table(spark, data_dir, "state_codes")
    return templates.infer_name_templates(read_objects(spark, data_dir), state_codes)


def match_plan_sponsors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each plan's sponsoring employer across insurers, tolerating typos and missing ids."""
    return sponsors.resolve_plan_sponsors(read_objects(spark, data_dir))
