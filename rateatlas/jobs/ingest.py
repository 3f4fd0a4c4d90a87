"""End-to-end ingestion of fetched index documents into the index, plan and result datasets."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from rateatlas.functions.chunks import CHUNK_SIZE
from rateatlas.jobs.landing import land_documents, landed_chunks
from rateatlas.operators.lookup import DEFAULT_PLAN_TEXT, DEFAULT_STATE
from rateatlas.operators.reports import total
from rateatlas.operators.skew import union_all
from rateatlas.schemas import INSURER_MONTH
from rateatlas.sources.chunks import stream_chunk_files
from rateatlas.sources.warehouse import Warehouse
from rateatlas.streaming.datasets import broken_chunks, stream_datasets

log = logging.getLogger(__name__)


def ingest(
    documents: DataFrame,
    warehouse: Warehouse,
    state: str = DEFAULT_STATE,
    plan_text: str = DEFAULT_PLAN_TEXT,
    processed_at: datetime | None = None,
    chunk_size: int = CHUNK_SIZE,
) -> dict[str, int]:
    """Land ``documents``, stream the chunks into the datasets and return reject counts by status.

    Blocks until all writes finish. Reruns, after a failure or with more documents, load only the
    missing data. Chunk files quarantined during the run are counted as ``broken_chunk``.
    """
    reject_counts = land_documents(documents, warehouse, chunk_size)
    chunks_df = stream_chunk_files(warehouse)
    quarantine_table = broken_chunks(warehouse)
    initial_count = quarantine_table.read().count()
    stream_datasets(
        chunks_df, warehouse, processed_at or datetime.now(UTC), [(state, plan_text)]
    )
    if quarantined_count := quarantine_table.read().count() - initial_count:
        log.warning(
            "Set %d broken chunk files aside in %s",
            quarantined_count,
            quarantine_table.path,
        )
        reject_counts["broken_chunk"] = quarantined_count
    return reject_counts


def dataset_sizes(warehouse: Warehouse, state: str, plan_text: str) -> DataFrame:
    """Count landed objects and the rows in each dataset, by insurer and month."""
    datasets = {
        "plan_rows": warehouse.plan(),
        "index_rows": warehouse.index(),
        "result_rows": warehouse.result(state, plan_text),
    }
    count_dfs = [
        table.read().select(*INSURER_MONTH, lit(1).alias(name))
        for name, table in datasets.items()
    ]
    return (
        union_all(
            [landed_chunks(warehouse).select(*INSURER_MONTH, "objects"), *count_dfs]
        )
        .groupBy(*INSURER_MONTH)
        .agg(*map(total, ["objects", *datasets]))
    )
