"""Batch loads of the index, plan and result datasets."""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from rateatlas.functions.months import reporting_month
from rateatlas.operators.index import INDEX_KEY, index_rows, deduplicate_index
from rateatlas.operators.links import build_packed_plan_rows
from rateatlas.operators.lookup import (
    filter_by_state,
    match_files_to_plans,
    filter_by_plan_type,
)
from rateatlas.runtime import materialize, run_concurrently
from rateatlas.sources.dataset import Dataset, Partition
from rateatlas.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Delivery:
    """A batch of objects to load, with its insurer-month partitions and undated row count."""

    objects: DataFrame
    months: frozenset[Partition]
    undated_rows: int = 0

    @classmethod
    def of(cls, objects: DataFrame) -> "Delivery":
        counts = (
            objects.groupBy("insurer", reporting_month("index_file_name"))
            .count()
            .collect()
        )
        partitions = frozenset(
            (insurer, month) for insurer, month, _ in counts if month is not None
        )
        undated_rows = sum(row_count for _, month, row_count in counts if month is None)
        log.info(
            "Loading %d insurer-months; %d undated rows left out",
            len(partitions),
            undated_rows,
        )
        return cls(objects, partitions, undated_rows)

    def index_rows(self, processed_at: datetime, state: str | None = None) -> DataFrame:
        index_df = index_rows(self.objects, processed_at)
        return index_df if state is None else filter_by_state(index_df, state)

    def plan_rows(self, plan_text: str | None = None) -> DataFrame:
        plan_df = build_packed_plan_rows(self.objects)
        return plan_df if plan_text is None else filter_by_plan_type(plan_df, plan_text)


def _rebuild(dataset: Dataset, df: DataFrame, delivery: Delivery) -> Dataset:
    dataset.replace(df, delivery.months)
    dataset.record(dataset.version, undated_rows=delivery.undated_rows)
    return dataset


def rebuild_index(
    delivery: Delivery,
    warehouse: Warehouse,
    processed_at: datetime,
    state: str | None = None,
) -> Dataset:
    """Overwrite the batch's partitions in the full index or in one state's index."""
    return _rebuild(
        warehouse.index(state), delivery.index_rows(processed_at, state), delivery
    )


def rebuild_plans(
    delivery: Delivery, warehouse: Warehouse, plan_text: str | None = None
) -> Dataset:
    """Overwrite the batch's partitions in the full plan dataset or in one plan type's dataset."""
    return _rebuild(warehouse.plan(plan_text), delivery.plan_rows(plan_text), delivery)


def rebuild_datasets(
    delivery: Delivery, warehouse: Warehouse, processed_at: datetime
) -> None:
    """Overwrite the batch's partitions in both the index and plan datasets."""
    run_concurrently(
        warehouse.spark,
        lambda: rebuild_index(delivery, warehouse, processed_at),
        lambda: rebuild_plans(delivery, warehouse),
    )


def stage_index(
    delivery: Delivery,
    index: Dataset,
    processed_at: datetime,
    load_id: str,
    state: str | None = None,
) -> None:
    """Stage URLs that are not yet in the index, scanning only the batch's partitions."""
    incoming_df = delivery.index_rows(processed_at, state)
    index.stage(index.missing(incoming_df, INDEX_KEY, delivery.months), load_id)
    index.record(load_id, undated_rows=delivery.undated_rows)


def stage_plans(
    delivery: Delivery, plan: Dataset, load_id: str, plan_text: str | None = None
) -> None:
    """Stage one row per plan-file link, including duplicates."""
    plan.stage(delivery.plan_rows(plan_text), load_id)
    plan.record(load_id, undated_rows=delivery.undated_rows)


def append_to_index(
    delivery: Delivery, index: Dataset, processed_at: datetime
) -> DataFrame:
    """Append URLs that are not yet in the index and return the inserted rows."""
    incoming_df = delivery.index_rows(processed_at)
    new_df = materialize(index.missing(incoming_df, INDEX_KEY, delivery.months))
    index.append(new_df)
    index.record(None, undated_rows=delivery.undated_rows)
    return new_df


def append_to_datasets(
    delivery: Delivery, warehouse: Warehouse, processed_at: datetime, load_id: str
) -> None:
    """Append to both the index and plan datasets. Idempotent for a given ``load_id``."""
    index, plan = warehouse.index(), warehouse.plan()
    run_concurrently(
        warehouse.spark,
        lambda: stage_index(delivery, index, processed_at, load_id),
        lambda: stage_plans(delivery, plan, load_id),
    )
    index.add(load_id)
    plan.add(load_id)


def run_lookup(
    warehouse: Warehouse,
    state: str,
    plan_text: str,
    partitions: Collection[Partition] | None = None,
) -> Dataset:
    """Run a lookup against the stored index and plan datasets and write the result.

    If ``partitions`` (insurer-month pairs) is given, only those are read and their results replaced.
    """
    index_df = warehouse.index().read(partitions)
    plan_df = warehouse.plan().read(partitions)
    result = warehouse.result(state, plan_text)
    result.replace(
        match_files_to_plans(index_df, plan_df, state, plan_text), partitions
    )
    return result


def compact_index(index: Dataset) -> DataFrame:
    """Deduplicate and overwrite the index, returning the rows with their ``copies`` count.

    The old rows stay visible until the write completes, so an interrupted run loses no data.
    """
    deduped_df = deduplicate_index(index.read())
    index.replace(deduped_df)
    return deduped_df
