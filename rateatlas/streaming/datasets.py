"""Streams that append to the index, plan and result datasets with exactly-once semantics."""

from collections.abc import Callable, Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, inline, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from rateatlas.functions.months import is_dated
from rateatlas.jobs.datasets import Delivery, stage_index, stage_plans
from rateatlas.operators.index import (
    FILE_NAME_JOIN_KEY,
    INDEX_KEY,
    to_index_schema,
    earliest_document_name,
)
from rateatlas.operators.links import (
    PLAN_ROW_FIELDS,
    filter_dated,
    get_files_with_plans,
    get_file_listings,
)
from rateatlas.operators.lookup import (
    filter_by_state,
    match_files_to_plans,
    filter_by_plan_type,
)
from rateatlas.operators.skew import join_skewed, union_all
from rateatlas.runtime import run_concurrently
from rateatlas.schemas import DOCUMENT_KEY, INSURER_MONTH
from rateatlas.sources.chunks import explode_chunk_objects, parse_chunks
from rateatlas.sources.dataset import Dataset, Partition
from rateatlas.sources.tables import OBJECT_COLUMNS
from rateatlas.sources.warehouse import Warehouse, variant
from rateatlas.streaming.runner import (
    AVAILABLE_NOW,
    TriggerInterval,
    run_stream,
    prune_columns,
)
from rateatlas.streaming.state import aggregate_first_seen

# A (state, plan_text) pair.
Lookup = tuple[str, str]

CHUNK_COLUMNS = ["write_id", "insurer", "index_file_name", "chunk_name", "landed_at"]
FILE_NAME_COLUMNS = "insurer string, reporting_month string, network_file_name string"


def stream_index(
    objects: DataFrame,
    warehouse: Warehouse,
    processed_at: datetime,
    pace: TriggerInterval = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append each URL to its month's index when first seen, and record the ``undated_rows`` count.

    Deduplication is stateful, so a month's partition is read only if a batch has new URLs for it.
    """
    index = warehouse.index()

    def load_batch(batch_df: DataFrame, load_id: str) -> None:
        month_counts = batch_df.groupBy(*INSURER_MONTH).sum("rows").collect()
        index.record(
            load_id,
            undated_rows=sum(
                count for _, month, count in month_counts if month is None
            ),
        )
        timestamped_df = batch_df.withColumn("date_index_processed", lit(processed_at))
        index_df = to_index_schema(timestamped_df.where("reporting_month is not null"))
        partitions = {
            (insurer, month) for insurer, month, _ in month_counts if month is not None
        }
        index.append(index.missing(index_df, INDEX_KEY, partitions), load_id)

    pruned_df = prune_columns(objects, [*DOCUMENT_KEY, "landed_at"], "plan_id")
    # Use the batch timestamp as a placeholder URL, so undated rows get a new key in every batch.
    undated_df = objects.where(~is_dated("index_file_name")).select(
        unix_micros(current_timestamp()).cast("string").alias("url")
    )
    listings_df = union_all([get_file_listings(filter_dated(pruned_df)), undated_df])
    first_seen_df = aggregate_first_seen(
        listings_df, INDEX_KEY, earliest_document_name(), F.count("*").alias("rows")
    )
    return run_stream(first_seen_df, "index", warehouse, pace, load_batch, "update")


def stream_plans(
    objects: DataFrame, warehouse: Warehouse, pace: TriggerInterval = AVAILABLE_NOW
) -> StreamingQuery:
    """Append one plan row per incoming link, and record the ``undated_rows`` count."""
    plan = warehouse.plan()

    def load_batch(batch_df: DataFrame, load_id: str) -> None:
        stage_plans(Delivery.of(batch_df), plan, load_id)
        plan.add(load_id)

    pruned_df = prune_columns(objects, list(DOCUMENT_KEY), *PLAN_ROW_FIELDS)
    return run_stream(pruned_df, "plan", warehouse, pace, load_batch)


def stream_subsets(
    objects: DataFrame,
    warehouse: Warehouse,
    state: str,
    plan_text: str,
    processed_at: datetime,
    pace: TriggerInterval = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append to one state's index and one plan type's dataset, reading the input once."""
    index = warehouse.index(state)
    plan = warehouse.plan(plan_text)

    def load_batch(batch_df: DataFrame, load_id: str) -> None:
        delivery = Delivery.of(batch_df)
        run_concurrently(
            batch_df.sparkSession,
            lambda: stage_index(delivery, index, processed_at, load_id, state),
            lambda: stage_plans(delivery, plan, load_id, plan_text),
        )
        index.add(load_id)
        plan.add(load_id)

    pruned_df = prune_columns(objects, [*DOCUMENT_KEY, "landed_at"], *PLAN_ROW_FIELDS)
    return run_stream(
        pruned_df, variant("subsets", state, plan_text), warehouse, pace, load_batch
    )


class _IncrementalJoin:
    """Incrementally maintains result datasets as the join of append-only files and plans.

    Each result update uses a load ID that encodes the resulting state of the datasets. A result
    without the ID of the current state is stale, because its lookup is new or another job wrote
    in the meantime, and is fully recomputed.
    """

    def __init__(self, files: Dataset, plans: Dataset, results: dict[Lookup, Dataset]):
        self._files = files
        self._plans = plans
        self._results = results
        self._catch_up()

    def _state(self, result: Dataset) -> str:
        return f"{result.version}-{self._files.version}-{self._plans.version}-{self._appends}"

    def _catch_up(self) -> None:
        self._appends = self._files.count_appends() + self._plans.count_appends()
        for lookup, result in self._results.items():
            if not result.has(self._state(result)) and self._plans.exists():
                files = self._files.read()
                plans = self._plans.read()
                result.replace(match_files_to_plans(files, plans, *lookup))
            result.add(self._state(result))

    def _new_pairs(
        self, lookup: Lookup, load_id: str, partitions: Collection[Partition]
    ) -> DataFrame:
        """Return the join delta: staged plans with all files, plus existing plans with staged files.

        A plan row always arrives with its file, so existing plans are read only for partitions
        where a new file has the same name as an existing one.
        """
        state, _ = lookup
        new_files = filter_by_state(self._files.staged(load_id), state)
        old_files = filter_by_state(self._files.read(partitions), state)
        same_name_files = join_skewed(
            new_files,
            old_files.select(*FILE_NAME_JOIN_KEY),
            FILE_NAME_JOIN_KEY,
            "left_semi",
        )
        old_plans = self._plans.read(self._plans.partitions_of(same_name_files))
        new_plans = self._plans.staged(load_id)
        new_plan_matches = match_files_to_plans(
            old_files.union(new_files), new_plans, *lookup
        )
        return new_plan_matches.union(
            match_files_to_plans(same_name_files, old_plans, *lookup)
        )

    def take(
        self,
        load_id: str,
        partitions: Collection[Partition],
        *stage_fns: Callable[[], None],
    ) -> None:
        """Stage a load's files and plans with ``stage_fns``, then commit it to all datasets."""
        is_replay = self._files.has(load_id) or self._plans.has(load_id)
        run_concurrently(self._files.spark, *stage_fns)
        self._appends += 2
        for lookup, result in self._results.items() if not is_replay else ():
            result.append(
                self._new_pairs(lookup, load_id, partitions), self._state(result)
            )
        self._files.add(load_id)
        self._plans.add(load_id)
        if is_replay:
            self._catch_up()


def stream_result(
    objects: DataFrame,
    warehouse: Warehouse,
    state: str,
    plan_text: str,
    pace: TriggerInterval = AVAILABLE_NOW,
) -> StreamingQuery:
    """Join one state's files to one plan type's rows, regardless of arrival order.

    Both sides must be retained indefinitely. They are stored as Parquet, which is much cheaper per
    plan row than stream-stream join state and allows skewed file name keys to be split.
    """
    result = warehouse.result(state, plan_text)
    partition_cols = ["reporting_month"]
    files = warehouse.dataset(
        f"{result.name}.files", f"{FILE_NAME_COLUMNS}, url string", partition_cols
    )
    plans = warehouse.dataset(
        f"{result.name}.plans",
        f"{FILE_NAME_COLUMNS}, plan_name string, plan_id string",
        partition_cols,
    )
    incremental_join = _IncrementalJoin(files, plans, {(state, plan_text): result})

    def load_batch(batch_df: DataFrame, load_id: str) -> None:
        partitions = files.partitions_of(batch_df)
        urls = batch_df.select(*files.schema.names).distinct()
        incremental_join.take(
            load_id,
            partitions,
            lambda: files.stage(files.missing(urls, INDEX_KEY, partitions), load_id),
            lambda: plans.stage(
                filter_by_plan_type(batch_df.select("*", inline("plans")), plan_text),
                load_id,
            ),
        )

    listings_df = filter_by_state(
        get_files_with_plans(filter_dated(objects), "plan_id", "plan_name"), state
    )
    pruned_df = listings_df.select(*files.schema.names, "plans")
    return run_stream(pruned_df, result.name, warehouse, pace, load_batch)


def broken_chunks(warehouse: Warehouse) -> Dataset:
    """Return the dataset of chunk files quarantined by streams, including their content."""
    return warehouse.dataset(
        "broken_chunks",
        """write_id bigint, insurer string, index_file_name string, chunk_name string,
        landed_at timestamp, broken_content binary""",
    )


def chunk_objects(warehouse: Warehouse) -> Dataset:
    """Return the dataset of objects ingested by ``stream_objects``."""
    return warehouse.dataset(
        "chunk_objects",
        f"write_id bigint, insurer string, index_file_name string, {OBJECT_COLUMNS}",
    )


def _quarantine_broken_chunks(
    parsed_df: DataFrame, warehouse: Warehouse, load_id: str
) -> None:
    if not (broken_df := parsed_df.where(col("broken_content").isNotNull())).isEmpty():
        broken_chunks(warehouse).append(broken_df.hint("rebalance"), load_id)


def stream_objects(
    chunks: DataFrame, warehouse: Warehouse, pace: TriggerInterval = AVAILABLE_NOW
) -> StreamingQuery:
    """Ingest objects from incoming chunk files and quarantine corrupt files."""

    def load_batch(parsed_df: DataFrame, load_id: str) -> None:
        chunk_objects(warehouse).append(explode_chunk_objects(parsed_df), load_id)
        _quarantine_broken_chunks(parsed_df, warehouse, load_id)

    return run_stream(
        parse_chunks(chunks, CHUNK_COLUMNS), "objects", warehouse, pace, load_batch
    )


def stream_datasets(
    chunks: DataFrame,
    warehouse: Warehouse,
    processed_at: datetime,
    lookups: Sequence[Lookup] = (),
    pace: TriggerInterval = AVAILABLE_NOW,
) -> StreamingQuery:
    """Load the index and plan datasets and one result per lookup, reading the chunks once.

    If the stream stops between commits, the replayed batch is written only to the datasets that
    are missing it. New lookups are backfilled on startup.
    """
    index, plan = warehouse.index(), warehouse.plan()
    incremental_join = _IncrementalJoin(
        index, plan, {lookup: warehouse.result(*lookup) for lookup in lookups}
    )

    def load_batch(parsed_df: DataFrame, load_id: str) -> None:
        delivery = Delivery.of(explode_chunk_objects(parsed_df))
        incremental_join.take(
            load_id,
            delivery.months,
            lambda: stage_index(delivery, index, processed_at, load_id),
            lambda: stage_plans(delivery, plan, load_id),
        )
        _quarantine_broken_chunks(parsed_df, warehouse, load_id)

    return run_stream(
        parse_chunks(chunks, CHUNK_COLUMNS), "datasets", warehouse, pace, load_batch
    )
