"""Queries that build the index, plan and result datasets from landed objects (``toc_objects``).

The batch and streaming queries for a dataset return the same rows and share the same SQL.
"""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from rateatlas.jobs.datasets import (
    Delivery,
    run_lookup,
    compact_index,
    append_to_datasets,
    append_to_index,
    rebuild_datasets,
    rebuild_index,
    rebuild_plans,
)
from rateatlas.operators.index import (
    FILE_NAME_JOIN_KEY,
    to_index_schema,
    join_links_to_file_ids,
)
from rateatlas.operators.links import get_allowed_amount_links, filter_dated, flatten
from rateatlas.operators.lookup import DEFAULT_PLAN_TEXT, DEFAULT_STATE
from rateatlas.operators.reports import count_rows_by_key
from rateatlas.plans.sql import (
    NAME_COLUMNS,
    OBJECT_VIEWS,
    url_file_name,
    name_has_state,
)
from rateatlas.schemas import INSURER_MONTH
from rateatlas.sources.dataset import Dataset
from rateatlas.sources.tables import read_objects, read_table, stream_table
from rateatlas.sources.warehouse import Warehouse
from rateatlas.streaming.corrections import (
    corrected,
    stream_corrected_datasets,
    withdrawn_urls,
)
from rateatlas.streaming.datasets import (
    stream_index,
    stream_plans,
    stream_result,
    stream_subsets,
)

log = logging.getLogger(__name__)

# Fixed processing time that makes dry runs, which persist nothing, reproducible.
PROCESSED_AT = datetime(2025, 6, 1, tzinfo=UTC)
SECOND_LOAD_FROM = datetime(2025, 2, 3, tzinfo=UTC)


def _resolve_processed_at(root: str | None, processed_at: datetime | None) -> datetime:
    """Return ``processed_at``, defaulting to now if ``root`` is set, else to ``PROCESSED_AT``."""
    return processed_at or (datetime.now(UTC) if root else PROCESSED_AT)


def flatten_plan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each object into one row per plan and rate file."""
    return flatten(read_objects(spark, data_dir))


FLATTEN_PLAN_FILES_SQL = f"""
WITH {OBJECT_VIEWS}
SELECT * EXCLUDE (reporting_month, month, landed_at) FROM all_links
"""


def backfill_monthly_index(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    processed_at: datetime | None = None,
) -> DataFrame:
    """Rebuild the index of unique rate files for all insurers and months in one run."""
    delivery = Delivery.of(read_objects(spark, data_dir))
    return rebuild_index(
        delivery, Warehouse(spark, root), _resolve_processed_at(root, processed_at)
    ).read()


def stream_monthly_index(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    processed_at: datetime | None = None,
) -> DataFrame:
    """Incrementally update the index of unique rate files from the object stream."""
    warehouse = Warehouse(spark, root)
    objects = stream_table(spark, data_dir, "toc_objects")
    stream_index(objects, warehouse, _resolve_processed_at(root, processed_at))
    log.info(
        "Left out of the index so far: %s", warehouse.index().counts() or "nothing"
    )
    return warehouse.index().read()


MONTHLY_INDEX_SQL = f"""
WITH {OBJECT_VIEWS}
SELECT DISTINCT ON (insurer, reporting_month, url) insurer, reporting_month, index_file_name,
    TIMESTAMPTZ '{PROCESSED_AT}' AS date_index_processed, url, {NAME_COLUMNS}
FROM links ORDER BY landed_at, index_file_name
"""


def state_index_dataset(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    state: str = DEFAULT_STATE,
    processed_at: datetime | None = None,
) -> DataFrame:
    """Write the monthly index of one state's rate files."""
    delivery = Delivery.of(read_objects(spark, data_dir))
    warehouse = Warehouse(spark, root)
    return rebuild_index(
        delivery, warehouse, _resolve_processed_at(root, processed_at), state
    ).read()


STATE_INDEX_DATASET_SQL = (
    f"SELECT * FROM ({MONTHLY_INDEX_SQL}) WHERE 'NY' IN (state1, state2)"
)


def _bootstrap_index(spark: SparkSession, data_dir: str, root: str | None) -> Dataset:
    """Return the index under ``root``, idempotently seeded from ``stored_index``."""
    index = Warehouse(spark, root).index()
    index.append(
        to_index_schema(read_table(spark, data_dir, "stored_index")), "stored_index"
    )
    return index


def monthly_index_increment(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    processed_at: datetime | None = None,
) -> DataFrame:
    """Append missing files to the stored index and return all rows with an ``is_new`` flag."""
    index = _bootstrap_index(spark, data_dir, root)
    existing_df = index.read()
    delivery = Delivery.of(read_objects(spark, data_dir))
    new_df = append_to_index(delivery, index, _resolve_processed_at(root, processed_at))
    return existing_df.withColumn("is_new", lit(False)).union(
        new_df.withColumn("is_new", lit(True))
    )


MONTHLY_INDEX_INCREMENT_SQL = f"""
SELECT *, {NAME_COLUMNS}, false AS is_new FROM stored_index
UNION ALL
SELECT *, true FROM ({MONTHLY_INDEX_SQL}) AS listed
WHERE NOT EXISTS (
    SELECT 1 FROM stored_index AS s
    WHERE s.insurer = listed.insurer AND s.reporting_month = listed.reporting_month
        AND s.url IS NOT DISTINCT FROM listed.url
)
"""


def compact_stored_index(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rewrite the stored index to remove duplicates left by reruns."""
    return compact_index(_bootstrap_index(spark, data_dir, root))


COMPACT_STORED_INDEX_SQL = f"""
SELECT DISTINCT ON (insurer, reporting_month, url) *, {NAME_COLUMNS},
    count(*) OVER (PARTITION BY insurer, reporting_month, url) AS copies
FROM stored_index ORDER BY date_index_processed, index_file_name
"""


def stream_monthly_plans(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Append plan-to-file-name mappings from the object stream."""
    warehouse = Warehouse(spark, root)
    stream_plans(stream_table(spark, data_dir, "toc_objects"), warehouse)
    log.info(
        "Left out of the plan dataset so far: %s",
        warehouse.plan().counts() or "nothing",
    )
    return warehouse.plan().read()


MONTHLY_PLANS_SQL = f"""
WITH {OBJECT_VIEWS}
SELECT insurer, reporting_month, plan_id, plan_id_type, plan_name, network_file_name FROM links
"""


def plan_type_dataset(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    plan_text: str = DEFAULT_PLAN_TEXT,
) -> DataFrame:
    """Write the plan-to-file-name mappings for one plan type."""
    delivery = Delivery.of(read_objects(spark, data_dir))
    return rebuild_plans(delivery, Warehouse(spark, root), plan_text).read()


PLAN_TYPE_DATASET_SQL = (
    f"SELECT * FROM ({MONTHLY_PLANS_SQL}) WHERE contains(plan_name, 'PPO')"
)


def state_plan_lookup(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    state: str = DEFAULT_STATE,
    plan_text: str = DEFAULT_PLAN_TEXT,
    processed_at: datetime | None = None,
) -> DataFrame:
    """Rebuild the index and plan datasets, then look up the files for a state and plan type."""
    delivery = Delivery.of(read_objects(spark, data_dir))
    warehouse = Warehouse(spark, root)
    rebuild_datasets(delivery, warehouse, _resolve_processed_at(root, processed_at))
    return run_lookup(warehouse, state, plan_text).read()


def stream_state_plan_result(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    state: str = DEFAULT_STATE,
    plan_text: str = DEFAULT_PLAN_TEXT,
) -> DataFrame:
    """Join a state's files to plans of one type as they arrive in the object stream."""
    warehouse = Warehouse(spark, root)
    stream_result(
        stream_table(spark, data_dir, "toc_objects"), warehouse, state, plan_text
    )
    return warehouse.result(state, plan_text).read()


STATE_PLAN_RESULT_SQL = f"""
WITH {OBJECT_VIEWS},
files AS (SELECT DISTINCT insurer, reporting_month, network_file_name, url AS file_url FROM links)
SELECT insurer, reporting_month, network_file_name AS file_name, file_url, plan_name, plan_id
FROM files JOIN links USING (insurer, reporting_month, network_file_name)
WHERE {name_has_state("network_file_name", "'NY'")} AND contains(plan_name, 'PPO')
"""


def refresh_monthly_results(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    state: str = DEFAULT_STATE,
    plan_text: str = DEFAULT_PLAN_TEXT,
    second_load_from: datetime = SECOND_LOAD_FROM,
) -> DataFrame:
    """Load objects in two batches, refreshing the lookup for the affected partitions after each.

    Returns, per insurer and month, the last batch that affected it and the result row count
    after each batch.
    """
    warehouse = Warehouse(spark, root)
    objects = read_objects(spark, data_dir)
    batch_number_col = when(col("landed_at") < second_load_from, 1).otherwise(2)
    results = {}
    for batch_number, count_name in enumerate(["rows_before", "rows_after"], 1):
        delivery = Delivery.of(objects.where(batch_number_col == batch_number))
        batch_name = f"{second_load_from:%Y%m%d%H%M%S}-{batch_number}"
        append_to_datasets(delivery, warehouse, datetime.now(UTC), batch_name)
        results[count_name] = run_lookup(
            warehouse, state, plan_text, delivery.months
        ).read()
    last_loads = (
        filter_dated(objects)
        .groupBy(*INSURER_MONTH)
        .agg(F.max(batch_number_col).alias("last_load"))
    )
    row_counts = count_rows_by_key(results, INSURER_MONTH)
    return last_loads.join(row_counts, list(INSURER_MONTH), "left").fillna(
        0, list(results)
    )


def _result_counts_sql(condition: str) -> str:
    return f"""
    SELECT insurer, reporting_month, sum(pairs) AS pairs
    FROM (
        SELECT insurer, reporting_month,
            count(DISTINCT url) * count(*) FILTER (contains(plan_name, 'PPO')) AS pairs
        FROM links WHERE {name_has_state("network_file_name", "'NY'")} AND {condition}
        GROUP BY insurer, reporting_month, network_file_name
    ) GROUP BY ALL"""


REFRESHED_RESULT_SIZES_SQL = f"""
WITH {OBJECT_VIEWS},
earlier AS ({_result_counts_sql(f"landed_at < TIMESTAMPTZ '{SECOND_LOAD_FROM}'")}),
later AS ({_result_counts_sql("true")}),
months AS (
    SELECT insurer, reporting_month,
        if(max(landed_at) < TIMESTAMPTZ '{SECOND_LOAD_FROM}', 1, 2) AS last_load
    FROM objects WHERE reporting_month IS NOT NULL GROUP BY ALL
)
SELECT months.*, coalesce(earlier.pairs, 0)::BIGINT AS rows_before,
    coalesce(later.pairs, 0)::BIGINT AS rows_after
FROM months LEFT JOIN earlier USING (insurer, reporting_month)
    LEFT JOIN later USING (insurer, reporting_month)
"""


def stream_state_plan_datasets(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    state: str = DEFAULT_STATE,
    plan_text: str = DEFAULT_PLAN_TEXT,
) -> DataFrame:
    """Stream one state's index and one plan type's mappings in one run and return their union."""
    warehouse = Warehouse(spark, root)
    objects = stream_table(spark, data_dir, "toc_objects")
    stream_subsets(objects, warehouse, state, plan_text, datetime.now(UTC))
    index_df = warehouse.index(state).read().withColumn("dataset", lit("index"))
    plan_df = warehouse.plan(plan_text).read().withColumn("dataset", lit("plan"))
    files_df = index_df.select(
        "dataset", *FILE_NAME_JOIN_KEY, "url", "state1", "state2"
    )
    return files_df.unionByName(plan_df, allowMissingColumns=True)


STATE_AND_PLAN_DATASETS_SQL = f"""
SELECT 'index' AS dataset, insurer, reporting_month, network_file_name, url, state1, state2
FROM ({STATE_INDEX_DATASET_SQL})
UNION ALL BY NAME
SELECT 'plan' AS dataset, * FROM ({PLAN_TYPE_DATASET_SQL})
"""


def stream_dataset_retractions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply streamed corrections; count index rows, plan rows and withdrawn URLs per file name."""
    warehouse = Warehouse(spark, root)
    objects = stream_table(spark, data_dir, "toc_objects")
    stream_corrected_datasets(objects, warehouse, datetime.now(UTC))
    dfs_to_count = {
        "plan_rows": corrected(warehouse).plan().read(),
        "index_rows": corrected(warehouse).index().read(),
        "withdrawn_urls": withdrawn_urls(warehouse).read(),
    }
    return count_rows_by_key(dfs_to_count, FILE_NAME_JOIN_KEY)


CORRECTED_DATASET_SIZES_SQL = f"""
WITH {OBJECT_VIEWS},
current AS (
    SELECT DISTINCT ON (insurer, index_file_name, object_no) object_id
    FROM objects ORDER BY landed_at DESC, object_id DESC
),
urls AS (
    SELECT insurer, reporting_month, {url_file_name("f.location")} AS network_file_name, f.location,
        sum(if(object_id IN (FROM current), plans, 0)) AS current_links
    FROM (SELECT *, unnest(in_network_files) AS f FROM objects_once)
    WHERE reporting_month IS NOT NULL AND plans > 0 GROUP BY ALL
)
SELECT insurer, reporting_month, network_file_name, sum(current_links)::BIGINT AS plan_rows,
    count(*) FILTER (current_links > 0) AS index_rows,
    count(*) FILTER (current_links = 0) AS withdrawn_urls
FROM urls GROUP BY ALL
"""


def plan_file_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join plan rows to the id of every rate file with a matching file name."""
    return join_links_to_file_ids(read_objects(spark, data_dir))


PLAN_FILE_IDS_SQL = f"""
WITH {OBJECT_VIEWS},
files AS (SELECT DISTINCT insurer, reporting_month, network_file_name, url AS file_url FROM links)
SELECT insurer, reporting_month, plan_id, plan_id_type, plan_market_type, plan_name, url,
    network_file_name, file_url, sha256(file_url) AS file_id
FROM links JOIN files USING (insurer, reporting_month, network_file_name)
"""


def allowed_amount_plan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map plans to their out-of-network files, which the index and plan datasets exclude."""
    return get_allowed_amount_links(read_objects(spark, data_dir))


ALLOWED_AMOUNT_PLAN_FILES_SQL = f"""
WITH {OBJECT_VIEWS}
SELECT insurer, reporting_month, p.plan_id, p.plan_id_type, p.plan_name, url,
    {url_file_name("url")} AS file_name, bool_or(files > 0) AS with_network_files
FROM (SELECT *, allowed_amount_file.location AS url, unnest(reporting_plans) AS p FROM objects)
WHERE reporting_month IS NOT NULL AND url IS NOT NULL AND p IS NOT NULL
GROUP BY ALL
"""
