"""Queries that compute exact and approximate metrics on what insurers publish."""

from pyspark.sql import DataFrame, SparkSession

from rateatlas.jobs.summaries import (
    monthly_sketches,
    store_sketches,
    store_url_filter,
    url_filter_dataset,
)
from rateatlas.operators import reports, summaries
from rateatlas.plans.sql import OBJECT_VIEWS, strip_query_and_fragment, url_file_name
from rateatlas.sources.tables import read_objects, read_table
from rateatlas.sources.warehouse import Warehouse


def insurer_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate publication volume per insurer and month, with subtotals and a grand total."""
    return reports.compute_publication_totals(read_objects(spark, data_dir))


INSURER_MONTH_ROLLUP_SQL = f"""
WITH {OBJECT_VIEWS},
linked AS (
    SELECT *, unnest(CASE WHEN plans * files > 0 THEN in_network_files ELSE [NULL] END) AS f
    FROM (
        SELECT *, unnest(CASE WHEN plans * files > 0 THEN reporting_plans ELSE [NULL] END) AS p
        FROM objects_once WHERE reporting_month IS NOT NULL
    )
),
figures AS (
    SELECT ['insurer_month', 'insurer', 'month', 'all'][grouping(insurer, reporting_month) + 1]
            AS grain,
        insurer, reporting_month, count(DISTINCT (insurer, index_file_name)) AS documents,
        count(DISTINCT object_id) AS objects, count(*) FILTER (plans * files > 0) AS links,
        count(DISTINCT f.location) AS files, count(DISTINCT p.plan_id) AS plan_ids
    FROM linked GROUP BY CUBE (insurer, reporting_month)
)
SELECT *, links / nullif(files, 0) AS links_per_file FROM figures
"""


def top_shared_files(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the top rate files by plan count, per insurer and month."""
    return reports.rank_shared_files(read_objects(spark, data_dir), top)


TOP_SHARED_FILES_SQL = f"""
WITH {OBJECT_VIEWS},
served AS (SELECT insurer, reporting_month, url, count(*) AS plan_ids FROM pairs GROUP BY ALL),
everyone AS (
    SELECT insurer, reporting_month, count(DISTINCT plan_id) AS all_ids FROM pairs GROUP BY ALL
)
SELECT insurer, reporting_month,
    (row_number() OVER (PARTITION BY insurer, reporting_month ORDER BY plan_ids DESC, url))::INT
        AS file_rank,
    url, plan_ids, plan_ids / all_ids AS plan_share
FROM served JOIN everyone USING (insurer, reporting_month) QUALIFY file_rank <= 10
"""


def insurer_file_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly rate file overlap between insurers by file name, as hosts may differ."""
    return reports.compute_file_overlap(read_objects(spark, data_dir))


INSURER_FILE_OVERLAP_SQL = f"""
WITH {OBJECT_VIEWS},
published AS (
    SELECT *, count(*) OVER (PARTITION BY insurer, reporting_month) AS own_names
    FROM (SELECT DISTINCT insurer, reporting_month, {url_file_name(strip_query_and_fragment("url"))} AS name FROM links)
    WHERE name <> ''
)
SELECT reporting_month, a.insurer AS insurer_a, b.insurer AS insurer_b, count(*) AS shared_names,
    count(*) / (min(a.own_names + b.own_names) - count(*)) AS jaccard
FROM published AS a JOIN published AS b USING (reporting_month, name)
WHERE a.insurer < b.insurer GROUP BY ALL
"""


def approx_distinct_rollup(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Estimate distinct file and plan counts at every grain from stored monthly sketches."""
    warehouse = Warehouse(spark, root)
    store_sketches(read_objects(spark, data_dir), warehouse)
    return summaries.estimate_distinct_totals(monthly_sketches(warehouse).read())


def approx_fanout_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of plan, file and link counts per object for each insurer."""
    return summaries.compute_fanout_quantiles(read_objects(spark, data_dir))


FANOUT_QUANTILES_SQL = f"""
WITH {OBJECT_VIEWS},
measured AS (
    SELECT insurer, unnest(['plans', 'files', 'links']) AS measure,
        unnest([plans, files, plans * files]) AS amount
    FROM objects
),
ranked AS (
    SELECT *, cume_dist() OVER (PARTITION BY insurer, measure ORDER BY amount) AS q FROM measured
)
SELECT insurer, measure, count(*) AS objects, min(amount) FILTER (q >= 0.5) AS p50,
    min(amount) FILTER (q >= 0.9) AS p90, min(amount) FILTER (q >= 0.99) AS p99,
    max(amount) AS max_value
FROM ranked GROUP BY ALL
"""


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter plan names and file names that would skew joins on the plan dataset."""
    return summaries.find_heavy_hitters(read_objects(spark, data_dir))


HEAVY_KEYS_SQL = f"""
WITH {OBJECT_VIEWS},
keys AS (
    SELECT unnest(['plan_name', 'network_file_name']) AS key_kind,
        unnest([plan_name, network_file_name]) AS key_value, count(*) OVER () AS total_links
    FROM all_links
)
SELECT key_kind, key_value, count(*) AS approx_links, total_links FROM keys
WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) * 500 >= total_links
"""


def approx_stored_url_screen(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Identify listed URLs that are definitely new using a stored Bloom filter of the index."""
    warehouse = Warehouse(spark, root)
    store_url_filter(read_table(spark, data_dir, "stored_index"), warehouse)
    return summaries.probe_bloom_filter(
        read_objects(spark, data_dir), url_filter_dataset(warehouse).read()
    )
