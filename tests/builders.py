"""Builders for test input rows. All names, IDs and URLs are synthetic."""

import gzip
import json
import os
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rateatlas.sources.tables import SCHEMAS

JANUARY = "2025-01-01_index"
FEBRUARY = "2025-02-01_index"
BASE_TIMESTAMP = datetime(2025, 1, 1, tzinfo=UTC)

_id_counter = count(1_000)


def at(minutes: float) -> datetime:
    return BASE_TIMESTAMP + timedelta(minutes=minutes)


def plan(plan_id="111111111", name="Acme PPO", id_type="EIN", market="group") -> dict:
    return {
        "plan_id": plan_id,
        "plan_id_type": id_type,
        "plan_market_type": market,
        "plan_name": name,
    }


def file(url, description="rates") -> dict:
    return {"description": description, "location": url}


def item(plans=(), files=(), allowed_amount_file=None) -> dict:
    """Build a ``reporting_structure`` object. Plans may be given as IDs and files as URLs."""

    def build_elements(values, factory):
        return (
            None
            if values is None
            else [factory(v) if isinstance(v, str) else v for v in values]
        )

    return {
        "allowed_amount_file": allowed_amount_file,
        "in_network_files": build_elements(files, file),
        "reporting_plans": build_elements(plans, plan),
    }


def landed(
    plans=(), files=(), name=JANUARY, insurer="acme", minute=0, **columns
) -> dict:
    """Build a ``toc_objects`` row."""
    object_id = next(_id_counter)
    return {
        "object_id": object_id,
        "insurer": insurer,
        "index_file_name": name,
        "object_no": object_id,
        "landed_at": at(minute),
        **item(plans, files),
        **columns,
    }


def make_document(items, **dumps_options) -> bytes:
    return json.dumps(
        {"version": 1, "reporting_structure": items}, **dumps_options
    ).encode()


def make_fetch_row(
    content, name=f"{JANUARY}.json", insurer="acme", minute=0, **columns
) -> dict:
    """Build an ``index_documents`` row.

    A list of objects is serialized as a document, and gzipped if ``name`` ends in ``.gz``.
    """
    if isinstance(content, list):
        content = (
            gzip.compress(make_document(content))
            if name.endswith(".gz")
            else make_document(content)
        )
    return {
        "fetch_id": next(_id_counter),
        "insurer": insurer,
        "source_url": f"https://toc.example/2020-05-05/{name}",
        "fetched_at": at(minute),
        "payload": content,
        **columns,
    }


def make_chunk_row(
    label, content=(), name=JANUARY, insurer="acme", minute=0, **columns
) -> dict:
    """Build a ``landed_chunks`` row from raw JSON text or an iterable of elements."""
    return {
        "write_id": next(_id_counter),
        "insurer": insurer,
        "index_file_name": name,
        "chunk_name": f"{name}-{label}.json",
        "landed_at": at(minute),
        "json_text": content if isinstance(content, str) else json.dumps(list(content)),
        **columns,
    }


def _to_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    )


def create_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(table, rows))


def create_objects_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return create_df(spark, "toc_objects", rows)


def create_states_df(spark: SparkSession, *codes: str) -> DataFrame:
    return create_df(spark, "state_codes", [{"state_code": code} for code in codes])


def append_table_file(data_dir: Path, table: str, rows: list[dict]) -> None:
    """Add a Parquet file to a table's directory. Streams read files in the order they are added."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    temp_path = table_dir / f".{part_number}"
    pq.write_table(_to_arrow_table(table, rows), temp_path)
    os.utime(temp_path, (at(part_number).timestamp(),) * 2)
    temp_path.rename(table_dir / f"part-{part_number}.parquet")
