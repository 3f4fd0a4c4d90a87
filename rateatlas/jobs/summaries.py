"""Precomputed summaries that serve queries without scanning the source data."""

from pyspark.sql import DataFrame

from rateatlas.operators.summaries import build_hll_sketches, url_filter
from rateatlas.schemas import INSURER_MONTH
from rateatlas.sources.dataset import Dataset
from rateatlas.sources.warehouse import Warehouse


def monthly_sketches(warehouse: Warehouse) -> Dataset:
    return warehouse.dataset(
        "monthly_sketches",
        """insurer string, reporting_month string, links bigint, file_sketch binary,
        plan_id_sketch binary""",
    )


def store_sketches(objects: DataFrame, warehouse: Warehouse) -> None:
    """Upsert HLL sketches for each insurer-month in ``objects``, leaving the others unchanged."""
    monthly_sketches(warehouse).upsert(build_hll_sketches(objects), INSURER_MONTH)


def url_filter_dataset(warehouse: Warehouse) -> Dataset:
    return warehouse.dataset("url_filter", "word bigint, bits bigint, words bigint")


def store_url_filter(stored_index: DataFrame, warehouse: Warehouse) -> None:
    """Rebuild and overwrite the Bloom filter using all URLs in ``stored_index``."""
    url_filter_dataset(warehouse).replace(url_filter(stored_index))
