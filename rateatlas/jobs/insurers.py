"""Incremental load for a list of insurers, using the latest readable fetch of each document."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from rateatlas.jobs.datasets import Delivery, rebuild_index
from rateatlas.operators.links import build_packed_plan_rows
from rateatlas.operators.skew import first_per_key, union_all
from rateatlas.runtime import cached, materialize, run_concurrently
from rateatlas.schemas import DOCUMENT_KEY, INSURER_MONTH
from rateatlas.sources.dataset import Dataset
from rateatlas.sources.documents import read_documents, with_name_and_month
from rateatlas.sources.tables import OBJECT_COLUMNS
from rateatlas.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FETCH_KEY = [*INSURER_MONTH, "index_file_name", "fetch_id", "fetched_at"]
FETCH_SCHEMA = (
    "insurer string, reporting_month string, index_file_name string, fetch_id bigint"
)


def listed(warehouse: Warehouse) -> Warehouse:
    """Return the warehouse section where ``load_insurers`` stores its datasets."""
    return warehouse.section("listed_insurers")


def plans_with_lineage(warehouse: Warehouse) -> Dataset:
    """Return the plan dataset with lineage columns for each row's source document and fetch."""
    return listed(warehouse).dataset(
        "plan",
        f"""{FETCH_SCHEMA}, plan_id string, plan_id_type string, plan_name string,
        network_file_name string""",
        INSURER_MONTH,
        ["plan_name"],
    )


def load_insurers(
    documents: DataFrame,
    insurers: DataFrame,
    warehouse: Warehouse,
    processed_at: datetime,
) -> None:
    """Update the plan and index datasets of the active ``insurers`` from ``documents``.

    ``documents`` may contain all fetches or only the latest. Objects from each selected fetch are
    stored, so when one document changes its partition can be rebuilt without refetching the
    others. Unchanged insurer-month partitions are not rewritten.
    """
    objects_table = listed(warehouse).dataset(
        "fetched_objects",
        f"{FETCH_SCHEMA}, fetched_at timestamp, object_no bigint, {OBJECT_COLUMNS}",
        ["reporting_month"],
    )
    eligible_df = (
        with_name_and_month(documents)
        .where(col("reporting_month").isNotNull())
        .join(insurers.where("is_active"), "insurer", "left_semi")
    )
    parsed = read_documents(eligible_df, FETCH_KEY)
    # Each fetch gets a header row with no object, since the latest fetch may be an empty document.
    incoming_df = union_all([parsed.readable(), parsed.objects()]).select(
        *objects_table.schema.names
    )
    combined_df = incoming_df.withColumn("is_new", lit(True)).unionByName(
        objects_table.read(objects_table.partitions_of(incoming_df)).withColumn(
            "is_new", lit(False)
        )
    )
    headers_df = combined_df.where(col("object_no").isNull()).select(
        *FETCH_KEY, "is_new"
    )
    latest_df = materialize(
        first_per_key(
            headers_df, DOCUMENT_KEY, [desc("fetched_at"), desc("fetch_id"), "is_new"]
        )
    )

    plan = plans_with_lineage(warehouse)
    changed_df = latest_df.where("is_new")
    partitions = frozenset(plan.partitions_of(changed_df))
    if not partitions:
        return
    rebuild_df = latest_df.join(
        changed_df.select(*INSURER_MONTH).distinct(), list(INSURER_MONTH)
    )
    join_keys = ["fetch_id", "fetched_at", "is_new"]
    with cached(combined_df.join(rebuild_df, join_keys, "left_semi")) as objects_df:
        log.info(
            "Rebuilding %d insurer-months from %d rows",
            len(partitions),
            objects_df.count(),
        )
        delivery = Delivery(
            objects_df.withColumnRenamed("fetched_at", "landed_at"), partitions
        )
        run_concurrently(
            warehouse.spark,
            lambda: plan.replace(build_packed_plan_rows(objects_df), partitions),
            lambda: rebuild_index(delivery, listed(warehouse), processed_at),
        )
        # Append last, so fetches from an interrupted run are still treated as new on retry.
        objects_table.append(objects_df.where("is_new"))
