"""Queries on chunk files (``landed_chunks``)."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from rateatlas.jobs.landing import compact_chunks
from rateatlas.operators.chunk_audits import chunk_gaps, schema_drift
from rateatlas.operators.index import FILE_NAME_JOIN_KEY
from rateatlas.operators.reports import count_rows_by_key
from rateatlas.plans.sql import CHUNK_VIEWS, url_file_name
from rateatlas.sources.chunks import (
    add_to_manifest,
    chunk_path,
    find_chunk_files,
    stream_chunk_files,
    write_chunk_files,
)
from rateatlas.sources.files import write_files
from rateatlas.sources.tables import read_table, stream_table
from rateatlas.sources.warehouse import Warehouse
from rateatlas.streaming.datasets import chunk_objects, stream_datasets, stream_objects
from rateatlas.streaming.monitors import complete_documents, stream_completion


def stream_landed_chunks(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Replay logged chunk writes into a landing directory and ingest their objects as a stream."""
    warehouse = Warehouse(spark, root)
    write_chunk_files(read_table(spark, data_dir, "landed_chunks"), warehouse)
    stream_objects(stream_chunk_files(warehouse), warehouse)
    return chunk_objects(warehouse).read()


STREAM_LANDED_CHUNKS_SQL = f"""
WITH {CHUNK_VIEWS}
SELECT write_id, insurer, index_file_name, allowed_amount_file, in_network_files, reporting_plans
FROM chunk_objects
"""


def resume_chunk_load(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    trial_share: float = 0.05,
) -> DataFrame:
    """Load the index and plan datasets from chunk files in two runs and count rows per file name.

    The first run processes about ``trial_share`` of the files and stops. The second resumes from
    the checkpoint and processes the rest.
    """
    warehouse = Warehouse(spark, root)
    now = datetime.now(UTC)
    chunks = read_table(spark, data_dir, "landed_chunks")
    write_files(chunks, warehouse.landing, chunk_path("write_id"), col("json_text"))
    files = find_chunk_files(warehouse)
    for batch in (
        files.where(pmod(xxhash64("name"), lit(1000)) < 1000 * trial_share),
        files,
    ):
        add_to_manifest(batch, warehouse)
        stream_datasets(stream_chunk_files(warehouse), warehouse, now)

    datasets = {
        "index_rows": warehouse.index().read(),
        "plan_rows": warehouse.plan().read(),
    }
    return count_rows_by_key(datasets, FILE_NAME_JOIN_KEY)


RESUME_CHUNK_LOAD_SQL = f"""
WITH {CHUNK_VIEWS},
urls AS (
    SELECT insurer, reporting_month, f.location AS url, sum(len(reporting_plans)) AS links
    FROM (SELECT *, unnest(in_network_files) AS f FROM chunk_objects)
    WHERE reporting_month IS NOT NULL AND len(reporting_plans) > 0
    GROUP BY ALL
)
SELECT insurer, reporting_month, {url_file_name("url")} AS network_file_name,
    count(*) AS index_rows, sum(links)::BIGINT AS plan_rows
FROM urls GROUP BY ALL
"""


def compact_landed_chunks(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compact small chunk files into one typed table, using each chunk's latest complete write."""
    chunks = read_table(spark, data_dir, "landed_chunks")
    objects, _ = compact_chunks(chunks, Warehouse(spark, root))
    return objects.read()


COMPACT_LANDED_CHUNKS_SQL = f"""
WITH {CHUNK_VIEWS},
winners AS (
    SELECT DISTINCT ON (insurer, chunk_name) write_id FROM chunks WHERE elements IS NOT NULL
    ORDER BY landed_at DESC, write_id DESC
)
SELECT insurer, chunk_name,
    (row_number() OVER (PARTITION BY write_id ORDER BY place))::INT AS element_no,
    write_id, index_file_name, allowed_amount_file, in_network_files, reporting_plans
FROM chunk_objects JOIN winners USING (write_id)
"""


def chunk_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document has fully landed and which chunks are missing."""
    return chunk_gaps(read_table(spark, data_dir, "landed_chunks"))


CHUNK_GAP_REPORT_SQL = f"""
WITH {CHUNK_VIEWS},
documents_seen AS (
    SELECT insurer, index_file_name, coalesce(max(number), 0) AS highest_label,
        list_sort(list_distinct(list(CASE WHEN elements IS NOT NULL THEN number END))) AS present,
        bool_or(closing AND elements IS NOT NULL) AS has_closing
    FROM chunks GROUP BY ALL
)
SELECT insurer, index_file_name, highest_label,
    highest_label // 10 - len(present) AS missing_chunks,
    CASE WHEN missing_chunks > 0
        THEN 10 + 10 * len(list_filter(present, lambda n, place: n = 10 * place))
    END AS first_missing,
    has_closing, has_closing AND missing_chunks = 0 AS is_complete
FROM documents_seen
"""


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON keys and types each insurer sends, flagging those the fixed schema drops."""
    return schema_drift(read_table(spark, data_dir, "landed_chunks"))


SCHEMA_DRIFT_REPORT_SQL = f"""
WITH {CHUNK_VIEWS},
fields AS (
    SELECT write_id, insurer, e.key AS key_path, e.type, e.value
    FROM chunk_objects, json_each(item) AS e
),
records AS (
    SELECT write_id, insurer, key_path, value AS record
    FROM fields WHERE key_path = 'allowed_amount_file'
    UNION ALL
    SELECT write_id, insurer, key_path, unnest(json_extract(value, '$[*]'))
    FROM fields WHERE key_path IN ('in_network_files', 'reporting_plans') AND type = 'ARRAY'
),
occurrences AS (
    SELECT write_id, insurer, key_path, type FROM fields
    UNION ALL
    SELECT write_id, insurer, key_path || '.' || e.key, e.type
    FROM records, json_each(record) AS e WHERE json_type(record) = 'OBJECT'
),
expected(key_path, fitting) AS (VALUES
    ('allowed_amount_file', 'OBJECT'), ('in_network_files', 'ARRAY'), ('reporting_plans', 'ARRAY'),
    ('allowed_amount_file.description', 'VARCHAR'), ('allowed_amount_file.location', 'VARCHAR'),
    ('in_network_files.description', 'VARCHAR'), ('in_network_files.location', 'VARCHAR'),
    ('reporting_plans.plan_id', 'VARCHAR'), ('reporting_plans.plan_id_type', 'VARCHAR'),
    ('reporting_plans.plan_market_type', 'VARCHAR'), ('reporting_plans.plan_name', 'VARCHAR')
)
SELECT insurer, key_path,
    CASE WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(type) END AS json_type,
    count(*) AS occurrences, count(DISTINCT write_id) AS chunks,
    CASE WHEN fitting IS NULL THEN 'unknown'
        WHEN type IN ('NULL', fitting) THEN 'ok' ELSE 'wrong_type' END AS verdict
FROM occurrences LEFT JOIN expected USING (key_path)
GROUP BY ALL
"""


def stream_document_completion(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream incoming chunks and return the documents that have fully landed."""
    warehouse = Warehouse(spark, root)
    stream_completion(stream_table(spark, data_dir, "landed_chunks"), warehouse)
    return complete_documents(warehouse).read()


STREAM_DOCUMENT_COMPLETION_SQL = f"""
WITH {CHUNK_VIEWS},
taken AS (
    SELECT DISTINCT ON (insurer, index_file_name, label) * FROM chunks
    WHERE elements IS NOT NULL AND (closing OR number IS NOT NULL)
    ORDER BY landed_at, write_id
)
SELECT insurer, index_file_name, count(*) AS chunks, sum(len(elements))::BIGINT AS objects,
    min(landed_at) AS started_at, max(landed_at) AS completed_at
FROM taken GROUP BY insurer, index_file_name
HAVING bool_or(closing) AND count(number) = coalesce(max(number), 0) // 10
"""
