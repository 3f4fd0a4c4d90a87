"""Default Spark configuration for the jobs.

Applications that own their session apply it once, through ``apply_session_defaults``. Jobs do not
tune a session that is passed to them.
"""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

DEFAULTS = {
    # A row can hold a whole chunk or thousands of URLs, so use a smaller read batch size.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # For chunks and small monthly partitions, runtime depends on file count rather than size.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.files.openCostInBytes": "256k",
}
# Spark estimates a join side from its Parquet size, but URLs are about 40 times larger in memory.
# The static broadcast threshold must therefore be far below AQE's, which uses measured sizes.
BROADCAST_LIMITS = {
    "spark.sql.autoBroadcastJoinThreshold": "2m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
}
# Objects may arrive weeks late, so streaming state is retained indefinitely and stored on disk.
STREAM_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": STATE_STORE,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# The default Arrow batch of 10,000 rows is too large when each row is a document or a chunk.
SMALL_PYTHON_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def _local_mode_settings(spark: SparkSession) -> dict[str, str]:
    if not is_local(spark):
        return {}
    cores = str(spark.sparkContext.defaultParallelism)
    return {
        # Spark's defaults of 200 shuffle partitions and 10,000 listing tasks target a cluster.
        "spark.sql.shuffle.partitions": cores,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores,
        # URLs compress so well that the default sizes would put millions of rows in one task.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    }


def _find_unset_keys(spark: SparkSession, settings: dict[str, str]) -> list[str]:
    return [key for key in settings if spark.conf.get(key, None) is None]


def _set_missing(spark: SparkSession, settings: dict[str, str]) -> list[str]:
    for key in (missing_keys := _find_unset_keys(spark, settings)):
        spark.conf.set(key, settings[key])
    return missing_keys


def apply_session_defaults(spark: SparkSession) -> SparkSession:
    """Apply the defaults without overriding existing settings, and return the session."""
    if _find_unset_keys(spark, BROADCAST_LIMITS) == list(BROADCAST_LIMITS):
        _set_missing(spark, BROADCAST_LIMITS)
    _set_missing(spark, DEFAULTS | _local_mode_settings(spark))
    return spark


@contextmanager
def filled_in(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    applied_keys = _set_missing(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def stream_defaults(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply streaming defaults. Queries started in the block keep their own copy."""
    return filled_in(
        spark, STREAM_STATE_SETTINGS | DEFAULTS | _local_mode_settings(spark)
    )


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Let Spark's parser accept duplicate JSON keys, which can only be enabled per session."""
    _set_missing(spark, {"spark.sql.variant.allowDuplicateKeys": "true"})
