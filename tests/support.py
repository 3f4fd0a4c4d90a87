"""Helpers for reading test tables, injecting write failures and comparing rows as multisets."""

import re
from collections import Counter
from collections.abc import Iterable
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, udf

from rateatlas.sources.dataset import Dataset
from rateatlas.sources.hadoop import Folder
from rateatlas.sources.tables import SCHEMAS


class Crash(Exception):
    """A failure injected by a test."""


def crash_on_move(dataset: str, target_pattern: str, after: int = 0):
    """Patch moves to ``target_pattern`` in ``dataset`` to raise ``Crash`` after ``after`` moves."""
    original_move, attempts = Folder.move, count()

    def move_or_crash(folder: Folder, source: str, target: str) -> None:
        is_match = folder.uri.endswith(f"/{dataset}") and re.fullmatch(
            target_pattern, target
        )
        if is_match and next(attempts) >= after:
            raise Crash(dataset)
        original_move(folder, source, target)

    return mock.patch.object(Folder, "move", move_or_crash)


def crash_before_commit(dataset: str, after_loads: int = 0):
    """Patch ``dataset`` to allow ``after_loads`` loads, then crash before the next one commits."""
    return crash_on_move(dataset, r"_staged/.*|v\d+", after_loads)


def with_row_counter(df: DataFrame, accumulator: Accumulator) -> DataFrame:
    """Return the same rows, incrementing ``accumulator`` each time a row is read or computed."""

    def count_row(_: int) -> bool:
        accumulator.add(1)
        return True

    return df.where(
        udf(count_row, "boolean", useArrow=False).asNondeterministic()(lit(0))
    )


def read_published_parquet(dataset: Dataset) -> DataFrame:
    """Read the published directory as plain Parquet, as an external consumer would."""
    return dataset.spark.read.parquet(dataset.path).select(*dataset.schema.names)


def local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` against the input tables using in-process DuckDB."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def frozen(value):
    """Return a hashable form of ``value``, converting records and lists to tuples."""
    if isinstance(value, dict):
        return tuple(map(frozen, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(frozen, value))
    if isinstance(value, datetime):
        return value.timestamp()
    return float(f"{value:.10g}") if isinstance(value, float) else value


def to_multiset(rows: DataFrame | pa.Table | Iterable) -> Counter:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return Counter(
        map(frozen, rows.to_pylist() if isinstance(rows, pa.Table) else rows)
    )


def assert_same_rows(actual, expected) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list((actual - expected).items())
    missing = list((expected - actual).items())
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} unexpected, e.g. {unexpected[:3]}; {len(missing)} missing, e.g. {missing[:3]}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)
