"""List, read and write explicitly named files on the executors.

Spark's writers generate their own file names. Chunks and exported documents are identified by
name, and deterministic names also make their writes idempotent.
"""

import gzip
import os
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress
from functools import cache
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_replace,
    replace,
    translate,
    try_url_decode,
    url_encode,
)
from pyspark.sql.types import StructType

from rateatlas.runtime import shuffle_partitions
from rateatlas.settings import SMALL_PYTHON_BATCHES, filled_in
from rateatlas.sources.hadoop import Folder
from rateatlas.tasks import consume_rows, batch_by_size, map_batches

URI_PATTERN = re.compile(
    r"(?:(?P<scheme>[a-z][a-z0-9]*):(?://(?P<host>[^/]*))?)?(?P<path>.*)", re.DOTALL
)
# Maps Hadoop URI schemes to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# File systems limit name length, so longer names are split across nested folders.
MAX_NAME_LENGTH = 200
CONTINUATION = "~/~"
# A single task compresses each file, so favour speed over a slightly better compression ratio.
GZIP_LEVEL = 3
UTC_TIMESTAMP = pa.timestamp("us", "UTC")


def path_segment(text: Column | str) -> Column:
    """Encode text as a path segment that is safe from path traversal and not hidden from Spark.

    Ordinary names are unchanged. ``decode_path_segment`` reverses the encoding.
    """
    encoded = replace(url_encode(text), lit("*"), lit("%2A"))
    visible_name = regexp_replace(encoded, r"\A(?![^._])", "~")
    return regexp_replace(
        visible_name, rf"(.{{{MAX_NAME_LENGTH}}})(?=.{{10}})", f"$1{CONTINUATION}"
    )


def decode_path_segment(segment: Column) -> Column:
    encoded = translate(segment, "~/", "")
    return coalesce(try_url_decode(encoded), encoded)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    scheme, host, path = URI_PATTERN.fullmatch(uri).groups()
    if scheme in (None, "file"):
        return LocalFileSystem(), path
    fs, root_path = FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}://{host or ''}/"
    )
    return fs, root_path.rstrip("/") + path


def open_file(uri: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


def create_file(uri: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(uri)
    fs.create_dir(posixpath.dirname(path))
    return fs.open_output_stream(path, compression=None)


def _parallelize_folders(spark: SparkSession, folders: Iterable[str]) -> DataFrame:
    table = pa.table({"folder": pa.array(folders, pa.string())})
    return spark.createDataFrame(table).repartition(shuffle_partitions(spark), "folder")


def list_files(spark: SparkSession, root: str, folders: str) -> DataFrame:
    """Recursively list non-hidden files, including empty ones, under the ``folders`` glob.

    Each row has the file's ``path``, its ``name`` relative to ``root`` and its ``modified_at``
    timestamp. The listing runs on the executors, parallelized by folder.
    """
    root_folder = Folder(spark, root)
    schema = StructType.fromDDL("name string, modified_at timestamp")
    uri, column_names = root_folder.uri, schema.names

    def list_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_filesystem(uri)
        for name in batch["folder"].to_pylist():
            if fs.get_file_info(f"{path}/{name}").is_file:
                continue
            entries = fs.get_file_info(FileSelector(f"{path}/{name}", recursive=True))
            files = [entry for entry in entries if entry.is_file]
            relative_paths = pa.array(
                [file.path.removeprefix(f"{path}/") for file in files], pa.string()
            )
            mtimes = pa.array([file.mtime_ns // 1000 for file in files], UTC_TIMESTAMP)
            yield pa.record_batch([relative_paths, mtimes], column_names)

    files_df = map_batches(
        _parallelize_folders(spark, root_folder.glob(folders)), list_batch, schema
    )
    visible_df = files_df.where(~col("name").rlike("(^|/)[._]"))
    return visible_df.withColumn("path", concat(lit(f"{uri}/"), "name"))


def read_files(df: DataFrame) -> DataFrame:
    """Read the file at each row's ``path``, adding ``content`` and ``modified_at`` columns."""
    schema = (
        StructType(list(df.schema))
        .add("content", "binary")
        .add("modified_at", "timestamp")
    )
    column_names = schema.names

    def read_file(uri: str) -> tuple[bytes, int]:
        fs, path = _resolve_filesystem(uri)
        with fs.open_input_file(path) as stream:
            return stream.read(), fs.get_file_info(path).mtime_ns // 1000

    def read_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for file_batch in batch_by_size(
            map(read_file, batch["path"].to_pylist()), lambda file: len(file[0])
        ):
            contents, mtimes = zip(*file_batch)
            new_columns = [
                pa.array(contents, pa.binary()),
                pa.array(mtimes, UTC_TIMESTAMP),
            ]
            yield pa.record_batch(
                batch[: len(file_batch)].columns + new_columns, column_names
            )
            batch = batch[len(file_batch) :]

    repartitioned_df = df.repartition(shuffle_partitions(df.sparkSession), "path")
    return map_batches(repartitioned_df, read_batch, schema)


def link_folders(
    spark: SparkSession, source: str, target: str, folders: Sequence[str]
) -> None:
    """Hard-link or copy the files in each ``source + folder`` to ``target + folder``.

    Locally mounted file systems use hard links. All others use a copy, which object stores
    perform server-side.
    """

    def link_partition(rows: Iterator[tuple[str]]) -> None:
        (fs, source_path), (_, target_path) = _resolve_filesystem(
            source
        ), _resolve_filesystem(target)
        link_or_copy = os.link if isinstance(fs, LocalFileSystem) else fs.copy_file
        for (folder,) in rows:
            fs.create_dir(target_path + folder)
            for file in fs.get_file_info(FileSelector(source_path + folder)):
                if not file.base_name.startswith(("_", ".")):
                    # A retried task may find links created by an earlier attempt.
                    with suppress(FileExistsError):
                        link_or_copy(
                            file.path, f"{target_path}{folder}/{file.base_name}"
                        )

    if folders:
        consume_rows(_parallelize_folders(spark, folders), link_partition)


class Framing(NamedTuple):
    """The bytes written before, between and after the records in a file."""

    opening: bytes = b""
    separator: bytes = b""
    closing: bytes = b""

    def around(self, records: Iterator[bytes]) -> Iterator[bytes]:
        yield self.opening + next(records)
        yield from (self.separator + record for record in records)
        yield self.closing


def _write_parts(
    root: str, parts: Iterator[tuple[str, bytes]], framing: Framing
) -> None:
    fs, root_path = _resolve_filesystem(root)
    ensure_folder = cache(fs.create_dir)
    for name, file_parts in groupby(parts, itemgetter(0)):
        path = f"{root_path}/{name}"
        contents = framing.around(map(itemgetter(1), file_parts))
        if fs.get_file_info(path).type != FileType.NotFound:
            continue
        folder = posixpath.dirname(path)
        ensure_folder(folder)
        temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
        with fs.open_output_stream(temp_path) as stream:
            if name.endswith(".gz"):
                with gzip.GzipFile(
                    "", "wb", GZIP_LEVEL, stream, mtime=0
                ) as gzip_stream:
                    gzip_stream.writelines(contents)
            else:
                stream.writelines(contents)
        fs.move(temp_path, path)


def write_files(
    parts_df: DataFrame,
    root: str,
    path: Column,
    text: Column,
    order: Column | None = None,
    framing: Framing = Framing(),
    drop_copies: bool = False,
) -> None:
    """Write one file per ``path`` under ``root``, containing its ``text`` sorted by ``order``.

    Each file is streamed to a hidden temporary file and then renamed, so readers never see a
    partial write. Files ending in ``.gz`` are compressed. Existing files are skipped.
    With ``drop_copies``, rows are deduplicated on path, order and text.
    """
    uri = Folder(parts_df.sparkSession, root).uri
    position = lit(0) if order is None else order
    df = parts_df.select(
        path.alias("path"), position.alias("position"), text.alias("text")
    )
    df = df.repartition("path")
    if drop_copies:
        # Deduplicate with a window to reuse the shuffle and sort that the write already needs.
        row_number = F.row_number().over(
            Window.partitionBy(*df.columns).orderBy("position")
        )
        df = df.withColumn("copy_no", row_number).where("copy_no = 1")
    sorted_df = df.sortWithinPartitions("path", "position")
    output_df = sorted_df.select("path", col("text").cast("binary"))
    with filled_in(parts_df.sparkSession, SMALL_PYTHON_BATCHES):
        consume_rows(output_df, lambda rows: _write_parts(uri, rows, framing))
