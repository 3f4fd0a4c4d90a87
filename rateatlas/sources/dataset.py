"""Versioned, partitioned Parquet datasets whose writes can be safely interrupted and retried.

The current version is the highest-numbered folder, which any Parquet reader can read directly::

    <name>/v000000002/insurer=<insurer>/reporting_month=<MM-YYYY>/part-*.parquet

Appends are staged and then moved into the current version. A rebuild publishes a complete new
version and retains the previous one for active readers. Nothing is deleted, and reading requires
only the version folder.
"""

import json
import re
import uuid
from collections.abc import Callable, Collection, Sequence
from math import prod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    greatest,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    transform,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from rateatlas.runtime import cached, estimate_task_count
from rateatlas.sources.files import link_folders
from rateatlas.sources.hadoop import Folder

# Spark's partition path encoding: the placeholder for empty values and the characters it escapes.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
# The writer sorts all rows in a task, so arrays are distributed by their exploded size.
UNPACKED_ROWS_PER_TASK = 2_000_000
UNPACKED_BYTES_PER_TASK = 128 * 2**20
# Arrays are split into slices of at most this length before they are distributed.
ARRAY_SLICE_LENGTH = 16
# Approximate sort overhead per value, in addition to its text.
BYTES_PER_VALUE = 16

Partition = tuple[str, ...]


def next_version(version: str | None) -> str:
    return f"v{int(version[1:]) + 1 if version else 1:09d}"


def _array_columns(schema: StructType) -> set[str]:
    return {field.name for field in schema if isinstance(field.dataType, ArrayType)}


def _explode_array_slices(df: DataFrame, name: str) -> DataFrame:
    """Split the array column ``name`` into slices and return one row per slice."""
    starts = sequence(
        lit(1), greatest(array_size(name), lit(1)), lit(ARRAY_SLICE_LENGTH)
    )
    slices = transform(starts, lambda start: F.slice(name, start, ARRAY_SLICE_LENGTH))
    return df.withColumn(name, explode(when(array_size(name) > 0, slices)))


def _estimate_unpacked_row_bytes(
    df: DataFrame, explode_columns: Collection[str]
) -> Column:
    """Estimate the size in bytes of each row produced by exploding ``explode_columns``."""

    def estimate_column_bytes(name: str) -> Column:
        if name not in explode_columns:
            return octet_length(col(name).cast("string"))
        concatenated = concat_ws("", col(name).cast("array<string>"))
        return try_divide(octet_length(concatenated), array_size(name))

    return sum(
        coalesce(estimate_column_bytes(name), lit(0)) + BYTES_PER_VALUE
        for name in df.columns
    )


def _sort_within_partitions(df: DataFrame, order: Sequence[str]) -> DataFrame:
    return df.sortWithinPartitions(*order) if order else df


def _filter_by_key(
    df: DataFrame, other_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    keys_df = other_df.select(*(col(name).alias(f"their_{name}") for name in key))
    return df.join(
        keys_df, [col(name).eqNullSafe(col(f"their_{name}")) for name in key], how
    )


class Dataset:
    """A single-writer Parquet dataset. A dataset that has never been written reads as empty.

    ``partition_by`` must name non-null string columns. Rows with the same ``cluster_by`` values
    are co-located within each append. A write may supply an array for a scalar column, which is
    exploded into one row per element after the shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        home: str,
        schema: str,
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
        rows_per_file: int = 0,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self.partition_by = list(partition_by)
        self.cluster_by = list(cluster_by)
        self.rows_per_file = rows_per_file
        self._home = Folder(spark, home)
        self.name = self._home.uri.rpartition("/")[2]

    @property
    def version(self) -> str:
        return self._home.last("v*") or next_version(None)

    @property
    def path(self) -> str:
        """The path of the current version."""
        return f"{self._home.uri}/{self.version}"

    def exists(self) -> bool:
        return self._home.exists(self.version)

    def retired_paths(self) -> list[str]:
        """Return the paths of previous versions, which a retention job may remove."""
        return [f"{self._home.uri}/{version}" for version in self._home.glob("v*")[:-1]]

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the current version, optionally pruning the listing and scan to ``partitions``."""
        return self._scan(self.version, partitions)

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Collect the distinct partition values in ``df``, as one small tuple per partition."""
        counts = df.groupBy(*self.partition_by).count().collect()
        return {tuple(row[:-1]) for row in counts}

    def matching(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the stored rows whose ``key`` appears in ``df``."""
        return _filter_by_key(self.read(self.partitions_of(df)), df, key, "left_semi")

    def missing(
        self,
        df: DataFrame,
        key: Sequence[str],
        partitions: Collection[Partition] | None = None,
    ) -> DataFrame:
        """Return the rows in ``df`` whose ``key`` is not yet stored.

        Only ``partitions`` are scanned, defaulting to those present in ``df``.
        """
        if not self.exists():
            return df
        existing_df = self.read(
            self.partitions_of(df) if partitions is None else partitions
        )
        return _filter_by_key(df, existing_df, key, "left_anti")

    def has(self, load_id: str) -> bool:
        """Return whether the load has already been staged or committed."""
        return any(
            self._home.exists(f"{stage}/{load_id}") for stage in ("_staged", "_added")
        )

    def count_appends(self) -> int:
        return self._home.count("_added/*")

    def stage(self, df: DataFrame, load_id: str) -> None:
        """Stage ``df`` for ``add`` to commit, unless this load has already been written."""
        if not self.has(load_id):
            self._home.move(
                self._draft(self._dealt(df, self._clustered)), f"_staged/{load_id}"
            )

    def staged(self, load_id: str) -> DataFrame:
        """Read a staged load. The result is only valid until the load is committed."""
        return self._scan(f"_staged/{load_id}")

    def add(self, load_id: str) -> None:
        """Commit a staged load. Its emptied folder is kept as the commit marker."""
        if self._home.exists(f"_staged/{load_id}"):
            self._home.move_contents(f"_staged/{load_id}", self.version)
            self._home.move(f"_staged/{load_id}", f"_added/{load_id}")
        else:
            self._home.make(f"_added/{load_id}")

    def append(self, df: DataFrame, load_id: str | None = None) -> None:
        """Append ``df``. Idempotent for a given ``load_id``, even after an interrupted attempt."""
        load_id = load_id or uuid.uuid4().hex
        self.stage(df, load_id)
        self.add(load_id)

    def replace(
        self, df: DataFrame, partitions: Collection[Partition] | None = None
    ) -> None:
        """Publish a new version in which ``df`` overwrites all rows, or only ``partitions``.

        Files in the other partitions are carried over unchanged.
        """
        old_version = self._home.last("v*")
        temp_dir = self._draft(self._dealt(df, self._by_partition))
        if old_version and partitions is not None:
            pattern = "/".join(
                [old_version, *(f"{name}=*" for name in self.partition_by)]
            )
            replaced_dirs = {
                self._folder_of(old_version, partition) for partition in partitions
            }
            unchanged_dirs = [
                path.removeprefix(old_version)
                for path in {*self._home.glob(pattern)} - replaced_dirs
            ]
            link_folders(
                self.spark,
                f"{self._home.uri}/{old_version}",
                f"{self._home.uri}/{temp_dir}",
                unchanged_dirs,
            )
        self._home.move(temp_dir, next_version(old_version))

    def upsert(
        self, df: DataFrame, key: Sequence[str], touched: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, replacing stored rows whose ``key`` is in ``touched`` (default: ``df``).

        Only the partitions containing those keys are rewritten. The operation is idempotent.
        """
        with cached(df):
            touched = df if touched is None else touched
            if partitions := self.partitions_of(touched):
                unchanged_df = _filter_by_key(
                    self.read(partitions), touched, key, "left_anti"
                )
                for name in _array_columns(
                    df.select(*self.schema.names).schema
                ) - _array_columns(self.schema):
                    unchanged_df = unchanged_df.withColumn(name, array(name))
                self.replace(
                    df.select(*self.schema.names).union(unchanged_df), partitions
                )

    def compact(self) -> None:
        """Publish a new version with the same rows in as few files as their size allows."""
        self.replace(self.read())

    def record(self, load_id: str | None, **counts: int) -> None:
        """Record load metrics, such as skipped row counts, at most once per ``load_id``."""
        metrics_path = f"_counts/{load_id or uuid.uuid4().hex}.json"
        if any(counts.values()) and not self._home.exists(metrics_path):
            self._home.create_text(metrics_path, json.dumps({"counts": counts}))

    def counts(self) -> dict[str, int]:
        """Return each recorded metric summed across all loads."""
        if not self._home.count("_counts/*.json"):
            return {}
        metrics_df = self.spark.read.json(
            f"{self._home.uri}/_counts/*.json", "counts map<string, long>"
        )
        return dict(
            metrics_df.select(explode("counts")).groupBy("key").sum("value").collect()
        )

    def _folder_of(self, base_dir: str, partition: Partition) -> str:
        values = (
            PARTITION_ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", value)
            for value in partition
        )
        segments = (
            f"{name}={value or HIVE_DEFAULT_PARTITION}"
            for name, value in zip(self.partition_by, values)
        )
        return "/".join([base_dir, *segments])

    def _scan(
        self, base_dir: str, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        requested_dirs = (
            [base_dir]
            if partitions is None
            else [self._folder_of(base_dir, p) for p in partitions]
        )
        if not self._home.exists(base_dir) or not (
            existing_dirs := list(filter(self._home.exists, requested_dirs))
        ):
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", f"{self._home.uri}/{base_dir}"
        )
        df = reader.parquet(*(f"{self._home.uri}/{folder}" for folder in existing_dirs))
        partition_columns = {
            name: coalesce(name, lit("")) for name in self.partition_by
        }
        return df.withColumns(partition_columns).select(*self.schema.names)

    def _by_partition(self, df: DataFrame) -> DataFrame:
        """Rebalance so small partitions get one file each and large ones span multiple tasks."""
        df = df.select(*self.schema.names)
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df

    def _clustered(self, df: DataFrame) -> DataFrame:
        return self._in_ranges(df) if self.cluster_by else self._by_partition(df)

    def _in_ranges(self, df: DataFrame, num_tasks: int | None = None) -> DataFrame:
        # Use the source partition ID as a tiebreaker to split a skewed key across adjacent files.
        tagged_df = df.select(
            *self.schema.names, spark_partition_id().alias("source_task")
        )
        range_columns = *self.partition_by, *self.cluster_by, "source_task"
        if num_tasks is None:
            return tagged_df.repartitionByRange(*range_columns).drop("source_task")
        row_hash = xxhash64(*self.schema.names)
        return tagged_df.repartitionByRange(num_tasks, *range_columns, row_hash).drop(
            "source_task"
        )

    def _dealt(
        self, df: DataFrame, default_partitioner: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Repartition by exploded size if too large for a task, else by ``default_partitioner``."""
        df = sliced_df = df.select(*self.schema.names)
        if not (
            explode_columns := _array_columns(df.schema) - _array_columns(self.schema)
        ):
            return default_partitioner(df)
        sizes = [array_size(name).cast("bigint") for name in explode_columns]
        # Tasks get equal numbers of slices, so size for the worst case where every slice is full.
        max_rows = prod(
            ceil(size / ARRAY_SLICE_LENGTH) * ARRAY_SLICE_LENGTH for size in sizes
        )
        min_row_bytes = lit(UNPACKED_BYTES_PER_TASK / UNPACKED_ROWS_PER_TASK)
        row_bytes = greatest(
            _estimate_unpacked_row_bytes(df, explode_columns), min_row_bytes
        )
        exploded_bytes, max_bytes = df.agg(
            F.sum(prod(sizes) * row_bytes), F.sum(max_rows * row_bytes)
        ).first()
        if (exploded_bytes or 0) <= UNPACKED_BYTES_PER_TASK:
            return default_partitioner(df)
        for name in explode_columns:
            sliced_df = _explode_array_slices(sliced_df, name)
        return self._in_ranges(
            sliced_df,
            estimate_task_count(self.spark, int(max_bytes), UNPACKED_BYTES_PER_TASK),
        )

    def _draft(self, df: DataFrame) -> str:
        sort_columns = self.partition_by + self.cluster_by
        temp_dir = f"_drafts/{uuid.uuid4().hex}"
        for name in _array_columns(df.schema) - _array_columns(self.schema):
            # Sort before exploding, while there are few rows, to make the final sort cheap.
            df = _sort_within_partitions(df, sort_columns).withColumn(
                name, explode(name)
            )
        writer = _sort_within_partitions(df, sort_columns).write.option(
            "maxRecordsPerFile", self.rows_per_file
        )
        writer.partitionBy(self.partition_by).parquet(f"{self._home.uri}/{temp_dir}")
        return temp_dir
