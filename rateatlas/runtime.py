"""Scratch storage, lineage truncation and other utilities for multi-step jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import cache
from math import ceil

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from rateatlas.settings import is_local
from rateatlas.sources.hadoop import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path accessible to all executors and deleted on application exit."""
    return f"{_get_scratch_root(spark, _get_shared_folder(spark))}/{prefix}-{uuid.uuid4().hex[:12]}"


def scratch_folder(spark: SparkSession, prefix: str) -> AbstractContextManager[str]:
    """Provide a temporary folder accessible to all executors and deleted on context exit."""
    return Folder(
        spark, _get_scratch_root(spark, _get_shared_folder(spark))
    ).subfolder_for_now(prefix)


def _get_shared_folder(spark: SparkSession) -> str:
    shared = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared:
        return shared.rstrip("/")
    if is_local(spark):
        return f"file:{tempfile.gettempdir()}"
    raise ValueError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
    )


@cache
def _get_scratch_root(spark: SparkSession, shared: str) -> str:
    return Folder(spark, shared).make_temporary("rateatlas")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Return the task count needed to stay within ``rows_per_task`` and use every core.

    Spark sizes tasks by compressed bytes, which underestimates rows that repeat long values or
    are about to fan out. It does not override an explicit partition count.
    """
    return max(ceil(rows / rows_per_task), spark.sparkContext.defaultParallelism)


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to a new folder, by default in shared scratch space, and read them back.

    The copy survives executor loss and truncates the lineage. It also has accurate size
    statistics, so Spark broadcasts it only when it is actually small.
    """
    path = path or scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost partitions are recomputed.

    The rows are read only a few times, so ``DISK_ONLY`` leaves the heap for parsing and sorting.
    """
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], None]) -> None:
    """Run independent steps concurrently so that each can use cores the others leave idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        for future in futures:
            future.result()
