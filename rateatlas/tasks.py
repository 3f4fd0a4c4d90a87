"""Helpers for the few steps that run Python on executors, always in Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import rateatlas

# Pickle the package's code by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(rateatlas)

BATCH_BYTES = 4 * 2**20


def batch_by_size(items: Iterable, size_of: Callable[..., int]) -> Iterator[list]:
    """Group consecutive items into batches, yielding each as soon as it reaches ``BATCH_BYTES``."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_of(item)
        if size >= BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def map_partitions(
    rows: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``transform`` to each partition of ``rows`` as an iterator of Arrow batches."""
    return rows.mapInArrow(transform, schema)


def map_batches(
    rows: DataFrame,
    transform: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: StructType,
) -> DataFrame:
    """Apply ``transform`` to each Arrow batch of ``rows`` and flatten the results."""
    return rows.mapInArrow(
        lambda batches: chain.from_iterable(map(transform, batches)), schema
    )


def apply_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    func: Callable[..., Iterable[tuple]],
    input_cols: Sequence[str],
    schema: str,
) -> DataFrame:
    """Call ``func`` per group with a list for each input column, and return its tuples as rows.

    Each group is loaded into memory, so check its size first: see ``split_by_group_size``.
    """
    result_schema = StructType.fromDDL(schema)
    result_type = to_arrow_type(result_schema)
    output_schema = StructType([*rows.select(*group_cols).schema, *result_schema])
    output_cols = output_schema.names

    def process_group(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        results = func(*(table[name].to_numpy().tolist() for name in input_cols))
        values = pa.array(list(results), result_type)
        return pa.table(
            [pa.repeat(part, len(values)) for part in key] + values.flatten(),
            output_cols,
        )

    return (
        rows.select(*group_cols, *input_cols)
        .groupBy(*group_cols)
        .applyInArrow(process_group, output_schema)
    )


def consume_rows(rows: DataFrame, consumer: Callable[[Iterator[tuple]], None]) -> None:
    """Pass each partition's rows, in order, to ``consumer``, which must be idempotent."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        consumer(row for batch in batches for row in zip(*batch.to_pydict().values()))
        yield from ()

    rows.mapInArrow(process_partition, "done boolean").write.format("noop").mode(
        "append"
    ).save()
