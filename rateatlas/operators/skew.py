"""Join, row numbering and grouping helpers that preserve parallelism under data skew."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
)

from rateatlas.runtime import materialize, estimate_task_count

# Maximum rows of a single group that one task processes in memory.
ROWS_PER_TASK = 500_000
# Target sort size per task, in flat rows or in the elements of nested rows.
SORTED_ROWS_PER_TASK = 1_000_000
# Number of hash buckets used to detect hot keys without counting every key.
KEY_BUCKETS = 4096


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_skewed(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe join on ``key`` that lets adaptive query execution split hot keys.

    Spark splits a skewed partition only if both sides come straight from a shuffle and nothing
    downstream relies on the join's partitioning, which rules out a side that was just aggregated
    by the same key. Joining on the key as one struct meets both conditions.
    """
    key_struct = struct(*key)
    right_df = lookup_df.withColumn("join_key", key_struct).drop(*key)
    return (
        df.withColumn("join_key", key_struct)
        .join(right_df, "join_key", how)
        .drop("join_key")
    )


def repartition_by_weight(
    df: DataFrame,
    key: Sequence[str],
    weight: Column | None = None,
    min_partitions: int = 1,
) -> DataFrame:
    """Repartition ``df`` so that grouping by ``key`` stays within the target sort size per task.

    By default, Spark sorts all rows exploded from an input split, then a fixed fraction of the
    dataset. This shuffle normally replaces the aggregation's shuffle. It is an extra shuffle only
    if a single key exceeds the target size. In that case, keys are salted with the source
    partition id so that rows are partially aggregated before the final shuffle.
    """
    buckets = df.groupBy(pmod(F.hash(*key), lit(KEY_BUCKETS)))
    bucket_weights = buckets.agg(
        F.sum(lit(1) if weight is None else weight).alias("weight")
    )
    total_weight, max_weight = bucket_weights.agg(
        F.sum("weight"), F.max("weight")
    ).first()
    if (total_weight or 0) <= SORTED_ROWS_PER_TASK:
        return df
    salt_cols = (
        [spark_partition_id()]
        if max_weight - total_weight / KEY_BUCKETS > SORTED_ROWS_PER_TASK
        else []
    )
    num_partitions = max(
        estimate_task_count(df.sparkSession, total_weight, SORTED_ROWS_PER_TASK),
        min_partitions,
    )
    return df.repartition(num_partitions, *key, *salt_cols)


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order``. Each task shuffles only its local first rows."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn("place", row_number).where("place = 1").drop("place")


def with_group_row_number(
    df: DataFrame, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a 1-based row ``number`` by ``order`` within each group, and the group size as ``total``.

    Unlike a window function, this sorts a large group across many tasks. Each range partition is
    numbered locally, and only the per-partition counts are combined to compute offsets.
    """
    sorted_df = materialize(
        df.repartitionByRange(*group, *order)
        .sortWithinPartitions(*group, *order)
        .withColumns(
            {"stretch": spark_partition_id(), "row": monotonically_increasing_id()}
        )
    )
    group_window = Window.partitionBy(*group)
    preceding_rows = F.sum("rows").over(group_window.orderBy("stretch")) - col("rows")
    partition_offsets = (
        sorted_df.groupBy(*group, "stretch")
        .agg(count("*").alias("rows"), F.min("row").alias("first_row"))
        .select(
            *group,
            "stretch",
            (preceding_rows - col("first_row") + 1).alias("shift"),
            F.sum("rows").over(group_window).alias("total"),
        )
    )
    return join_skewed(sorted_df, partition_offsets, [*group, "stretch"]).select(
        *df.columns, (col("row") + col("shift")).alias("number"), "total"
    )


def split_by_group_size(
    df: DataFrame, group: Sequence[str], limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups of at most ``limit`` rows and larger groups (``None`` if absent).

    Both results read from shared scratch storage, so iterative algorithms can reuse them.
    """
    df = materialize(df)
    if df.count() <= limit:
        return df, None
    large_groups = materialize(
        df.groupBy(*group).count().where(col("count") > limit).drop("count")
    )
    if large_groups.isEmpty():
        return df, None
    return join_skewed(df, large_groups, group, "left_anti"), join_skewed(
        df, large_groups, group, "left_semi"
    )
