"""Streaming queries that maintain running metrics on landed objects."""

from pyspark.sql import DataFrame, SparkSession

from rateatlas.plans.sql import OBJECT_VIEWS
from rateatlas.sources.tables import stream_table
from rateatlas.sources.warehouse import Warehouse
from rateatlas.streaming import files, monitors


def stream_landing_rate(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count landed objects and expected links per insurer and hour, ignoring redeliveries."""
    warehouse = Warehouse(spark, root)
    monitors.stream_rate(stream_table(spark, data_dir, "toc_objects"), warehouse)
    return monitors.landing_rate(warehouse).read()


LANDING_RATE_SQL = f"""
WITH {OBJECT_VIEWS}
SELECT insurer, to_timestamp(floor(epoch_us(landed_at) / 3600e6) * 3600) AS hour_start,
    count(*) AS objects, sum(plans * files)::BIGINT AS links,
    count(*) FILTER (plans * files = 0) AS empty_objects
FROM objects_once GROUP BY ALL
"""


def stream_landing_sessions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Sessionize each document's arrivals with a 30-minute gap to reveal stalls and reloads."""
    warehouse = Warehouse(spark, root)
    monitors.stream_sessions(stream_table(spark, data_dir, "toc_objects"), warehouse)
    return monitors.landing_sessions(warehouse)


LANDING_SESSIONS_SQL = f"""
WITH {OBJECT_VIEWS},
paused AS (
    SELECT *, epoch_us(landed_at) - epoch_us(lag(landed_at) OVER in_time) > 1800e6 AS opens
    FROM objects_once WINDOW in_time AS (PARTITION BY insurer, index_file_name ORDER BY landed_at)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER in_time AS burst
    FROM paused WINDOW in_time AS (PARTITION BY insurer, index_file_name ORDER BY landed_at)
)
SELECT insurer, index_file_name, min(landed_at) AS session_start, max(landed_at) AS session_end,
    count(*) AS objects, min(object_no) AS first_object_no, max(object_no) AS last_object_no
FROM numbered GROUP BY insurer, index_file_name, burst
"""


def stream_file_usage(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain running counts of the objects and links that reference each rate file."""
    warehouse = Warehouse(spark, root)
    monitors.stream_usage(stream_table(spark, data_dir, "toc_objects"), warehouse)
    return monitors.file_usage(warehouse).read()


FILE_USAGE_SQL = f"""
WITH {OBJECT_VIEWS}
SELECT insurer, reporting_month, f.location AS url, count(DISTINCT object_id) AS objects,
    sum(plans)::BIGINT AS links, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM (SELECT *, unnest(in_network_files) AS f FROM objects_once)
WHERE reporting_month IS NOT NULL AND plans > 0 AND url IS NOT NULL GROUP BY ALL
"""


def stream_file_ids(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Assign a stable numeric surrogate key to each rate file when it first appears."""
    warehouse = Warehouse(spark, root)
    files.stream_ids(stream_table(spark, data_dir, "toc_objects"), warehouse)
    return files.file_ids(warehouse).read()
