"""Helpers for running streaming queries and configuring their triggers.

Each micro-batch is written under a load ID that is stable across replays, and dataset writes are
idempotent per load ID. Combined with Spark's checkpoint, this gives exactly-once semantics.
"""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, lit
from pyspark.sql.streaming import StreamingQuery

from rateatlas.functions.objects import URLS, select_plan_fields
from rateatlas.runtime import cached
from rateatlas.settings import stream_defaults
from rateatlas.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ADAPTIVE_SETTING = "spark.sql.adaptive.enabled"
QUERY_ID_PROPERTY = "sql.streaming.queryId"

# How often a stream polls for input. With None, the stream processes all available data and
# stops, and the call that starts it blocks until then.
TriggerInterval = str | None
AVAILABLE_NOW = None
MICRO_BATCH_INTERVAL = "5 seconds"


@contextmanager
def _inherit_adaptive_setting(
    session: SparkSession, model: SparkSession
) -> Iterator[None]:
    """Temporarily copy the adaptive query execution (AQE) setting from ``model`` to ``session``.

    Stateful streams disable AQE, but the joins and writes within a micro-batch need it.
    """
    original_value = session.conf.get(ADAPTIVE_SETTING)
    session.conf.set(ADAPTIVE_SETTING, model.conf.get(ADAPTIVE_SETTING))
    try:
        yield
    finally:
        session.conf.set(ADAPTIVE_SETTING, original_value)


def run_stream(
    df: DataFrame,
    name: str,
    warehouse: Warehouse,
    trigger_interval: TriggerInterval,
    batch_handler: Callable[[DataFrame, str], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``batch_handler(batch_df, load_id)`` per batch, resuming from checkpoint ``name``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is tied to the checkpoint, and batch IDs reset only with a new checkpoint.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            QUERY_ID_PROPERTY
        )
        # Spark can cache a sorted batch only under a projection, which the added column provides.
        with cached(batch_df.withColumn("batch_id", lit(batch_id))) as cached_df:
            # count() fully evaluates the batch once, which the state store needs even on a replay.
            log.info(
                "Stream %s: batch %d has %d rows", name, batch_id, cached_df.count()
            )
            with _inherit_adaptive_setting(batch_df.sparkSession, warehouse.spark):
                batch_handler(cached_df, f"{query_id}-{batch_id}")

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with stream_defaults(df.sparkSession):
        query = (
            df.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .queryName(name)
            .option("checkpointLocation", warehouse.checkpoint(name))
            .trigger(**trigger)
            .start()
        )
    if not trigger_interval:
        query.awaitTermination()
    return query


def prune_columns(
    objects: DataFrame, columns: list[str], *plan_fields: str
) -> DataFrame:
    """Select only ``columns``, the file URLs and ``plan_fields`` from ``objects``.

    Spark cannot tell which columns a batch handler will use, so they are pruned explicitly.
    """
    return objects.select(
        *columns,
        arrays_zip(col(URLS).alias("location")).alias("in_network_files"),
        select_plan_fields(*plan_fields).alias("reporting_plans"),
    )
