"""Download documents over HTTP or from any file system within Spark tasks."""

import hashlib
import time
import uuid
from collections.abc import Iterator, Sequence
from http import HTTPStatus
from http.client import HTTPException, IncompleteRead
from urllib import error, request

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rateatlas.runtime import materialize, scratch_path, shuffle_partitions
from rateatlas.sources.files import create_file, open_file
from rateatlas.tasks import map_batches

TIMEOUT_SECONDS = 120
BLOCK_BYTES = 2**20
# Backoff in seconds before each retry.
RETRY_DELAYS = (1, 5, 25)
# HTTP status codes indicating that the document does not exist.
NOT_FOUND_STATUSES = (HTTPStatus.NOT_FOUND, HTTPStatus.GONE)
DOWNLOAD_SCHEMA = (
    "insurer string, source_url string, path string, digest string, failure string"
)


def _download_blocks(url: str) -> Iterator[bytes]:
    """Stream the content of ``url`` in blocks. Yield nothing on HTTP 404 or 410."""
    is_http = url.startswith(("http://", "https://"))
    try:
        source = (
            request.urlopen(url, timeout=TIMEOUT_SECONDS) if is_http else open_file(url)
        )
    except error.HTTPError as exc:
        if exc.code in NOT_FOUND_STATUSES:
            return
        raise
    with source:
        yield from iter(lambda: source.read(BLOCK_BYTES), b"")
        if is_http and source.length:
            raise IncompleteRead(b"", source.length)


def download(
    url: str, folder: str, pauses: Sequence[float] = RETRY_DELAYS
) -> tuple[str | None, ...]:
    """Download ``url`` to ``folder`` with retries. Return its path and SHA-256, or the last error."""
    for delay in (0, *pauses):
        time.sleep(delay)
        path = f"{folder}/{uuid.uuid4().hex}"
        digest = hashlib.sha256()
        try:
            with create_file(path) as output_file:
                for block in _download_blocks(url):
                    digest.update(block)
                    output_file.write(block)
        except (OSError, HTTPException, ValueError) as exc:
            last_error = f"{type(exc).__name__}: {exc}"
        else:
            return path, digest.hexdigest(), None
    return None, None, last_error


def download_all(
    sources_df: DataFrame, pauses: Sequence[float] = RETRY_DELAYS
) -> DataFrame:
    """Download each distinct (``insurer``, ``source_url``) to scratch storage in parallel.

    A failed download has a ``failure`` message and a null ``path``, and does not affect the others.
    """
    spark = sources_df.sparkSession
    schema = StructType.fromDDL(DOWNLOAD_SCHEMA)
    folder = scratch_path(spark, "downloads")
    column_names = schema.names

    def download_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        results = zip(
            *(download(url, folder, pauses) for url in batch["source_url"].to_pylist())
        )
        result_cols = [pa.array(column, pa.string()) for column in results]
        yield pa.record_batch(batch.columns + result_cols, column_names)

    urls = sources_df.select("insurer", "source_url").dropna()
    distinct_urls = urls.repartition(shuffle_partitions(spark), "source_url").distinct()
    return materialize(map_batches(distinct_urls, download_batch, schema))
