"""Queries on the graph of plans and rate files."""

from pyspark.sql import DataFrame, SparkSession

from rateatlas.operators import cover, networks, states
from rateatlas.plans.sql import OBJECT_VIEWS
from rateatlas.sources.tables import read_objects, read_table


def network_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group plans with identical file sets into a compact plan-to-file mapping."""
    return networks.group_plans_by_file_set(read_objects(spark, data_dir))


NETWORK_BUNDLES_SQL = f"""
WITH {OBJECT_VIEWS},
file_sets AS (
    SELECT insurer, reporting_month, plan_id, list(url ORDER BY url) AS urls FROM pairs GROUP BY ALL
)
SELECT insurer, reporting_month, min(plan_id) AS bundle_id,
    list(plan_id ORDER BY plan_id) AS plan_ids, urls
FROM file_sets GROUP BY ALL
"""


def similar_file_sets(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Find plans with non-identical file sets whose Jaccard similarity meets ``threshold``."""
    return networks.find_similar_file_sets(read_objects(spark, data_dir), threshold)


SIMILAR_FILE_SETS_SQL = f"""
WITH members AS (SELECT *, len(urls) AS size, unnest(urls) AS url FROM ({NETWORK_BUNDLES_SQL}))
SELECT insurer, reporting_month, a.bundle_id AS plan_id_a, b.bundle_id AS plan_id_b,
    count(*) AS shared_files, count(*) / (min(a.size + b.size) - count(*)) AS jaccard
FROM members AS a JOIN members AS b USING (insurer, reporting_month, url)
WHERE a.bundle_id < b.bundle_id GROUP BY ALL HAVING count(*) * 9 >= min(a.size + b.size) * 4
"""


def plan_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of plans and files, which can be processed independently."""
    return networks.find_network_components(read_objects(spark, data_dir))


def plan_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster changed or mistyped ids of the same plan by matching on a shared rare name."""
    return networks.find_identity_clusters(read_objects(spark, data_dir))


def propagate_file_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a state from the nearest co-listed file when a file's name has no state code."""
    state_codes = read_table(spark, data_dir, "state_codes")
    return states.infer_states_from_neighbours(
        read_objects(spark, data_dir), state_codes
    )


def small_download_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a small set of rate files covering every plan (set cover) per insurer and month."""
    return cover.download_cover(read_objects(spark, data_dir))
