"""Data quality queries for landed objects and the stored index."""

from pyspark.sql import DataFrame, SparkSession

from rateatlas.operators import audits, index
from rateatlas.plans.sql import DATE_PATTERN, OBJECT_VIEWS, lower
from rateatlas.sources.tables import read_objects, read_table


def dropped_object_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count objects dropped for missing files or plans, and the remaining links, per document."""
    return audits.reconcile_object_counts(read_objects(spark, data_dir))


DROPPED_OBJECT_AUDIT_SQL = f"""
WITH {OBJECT_VIEWS}
SELECT insurer, index_file_name, count(*) AS objects,
    count(*) FILTER (files = 0) AS no_files,
    count(*) FILTER (files > 0 AND plans = 0) AS no_plans,
    count(*) FILTER (files > 0 AND plans > 0) AS kept,
    sum(plans * files)::BIGINT AS links,
    coalesce(sum(plans * len(list_filter(in_network_files, lambda f: f.location IS NULL))), 0)
        ::BIGINT AS null_url_links
FROM objects GROUP BY ALL
"""


def validate_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each plan's name, id, id type and market type, returning one row per violation."""
    return audits.plan_violations(read_objects(spark, data_dir))


VALIDATE_PLANS_SQL = rf"""
WITH {OBJECT_VIEWS},
reported AS (
    SELECT *, {lower("coalesce(p.plan_id_type, '')")} AS id_type,
        {lower("coalesce(p.plan_market_type, '')")} AS market
    FROM (
        SELECT object_id, insurer, unnest(reporting_plans) AS p,
            generate_subscripts(reporting_plans, 1)::INT AS plan_no
        FROM objects_once
    )
)
SELECT * FROM (
    SELECT object_id, plan_no, unnest(CASE WHEN p IS NULL THEN ['null_plan'] ELSE [
        CASE WHEN trim(coalesce(p.plan_name, ''), ' ') = '' THEN 'no_name' END,
        CASE WHEN id_type NOT IN ('ein', 'hios') THEN 'bad_id_type' END,
        CASE WHEN coalesce(p.plan_id, '') = ''
            OR id_type = 'ein' AND NOT regexp_full_match(p.plan_id, '\d\d-?\d{{7}}')
            OR id_type = 'hios' AND NOT regexp_matches(p.plan_id, '^\d{{5}}') THEN 'bad_id' END,
        CASE WHEN market NOT IN ('group', 'individual') THEN 'bad_market_type' END
    ] END) AS violation, insurer
    FROM reported
) WHERE violation IS NOT NULL
"""


def file_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find file names that map to multiple URLs in a month, causing join fan-out in lookups."""
    return index.find_name_collisions(read_objects(spark, data_dir))


FILE_NAME_COLLISIONS_SQL = f"""
WITH {OBJECT_VIEWS}
SELECT insurer, reporting_month, network_file_name, count(DISTINCT url) AS urls,
    min(url) AS first_url, count(*) AS links, count(*) * (count(DISTINCT url) - 1) AS extra_rows
FROM links GROUP BY ALL HAVING count(DISTINCT url) > 1
"""


def duplicate_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate objects within a document, which inflate the plan dataset."""
    return audits.find_duplicate_objects(read_objects(spark, data_dir))


DUPLICATE_OBJECTS_SQL = f"""
WITH {OBJECT_VIEWS}
SELECT object_id, insurer, index_file_name, first_value(object_id) OVER copies AS original_id,
    object_no = first_value(object_no) OVER copies AS same_position
FROM objects_once
WINDOW copies AS (
    PARTITION BY insurer, index_file_name, allowed_amount_file,
        list_sort(coalesce(in_network_files, [])), list_sort(coalesce(reporting_plans, []))
    ORDER BY object_id
)
QUALIFY object_id <> original_id
"""


def stored_index_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, stale and duplicate files in the stored index, per insurer and month."""
    stored_index = read_table(spark, data_dir, "stored_index")
    return index.reconcile_index(read_objects(spark, data_dir), stored_index)


STORED_INDEX_RECONCILIATION_SQL = f"""
WITH {OBJECT_VIEWS},
listed AS (SELECT DISTINCT insurer, reporting_month, [url] AS url, true AS is_listed FROM links),
kept AS (
    SELECT insurer, reporting_month, [url] AS url, count(*) AS copies FROM stored_index GROUP BY ALL
)
SELECT insurer, reporting_month, count(is_listed) AS listed_urls, count(copies) AS stored_urls,
    count(*) FILTER (copies IS NULL) AS missing_urls,
    count(*) FILTER (is_listed IS NULL) AS stale_urls,
    coalesce(sum(copies - 1), 0)::BIGINT AS surplus_rows
FROM listed FULL JOIN kept USING (insurer, reporting_month, url) GROUP BY ALL
"""


def publication_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether documents have landed or are missing for every insurer and month."""
    return audits.build_landing_calendar(
        read_objects(spark, data_dir), read_table(spark, data_dir, "insurers")
    )


PUBLICATION_CALENDAR_SQL = f"""
WITH {OBJECT_VIEWS},
landed AS (SELECT * FROM objects WHERE month IS NOT NULL),
grid AS (
    SELECT insurer, unnest((SELECT list(DISTINCT reporting_month) FROM landed)) AS reporting_month
    FROM (SELECT insurer FROM insurers UNION SELECT insurer FROM landed)
),
figures AS (
    SELECT insurer, reporting_month, count(DISTINCT index_file_name) AS documents,
        min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
    FROM grid LEFT JOIN landed USING (insurer, reporting_month) GROUP BY ALL
)
SELECT figures.*,
    CASE WHEN insurers.insurer IS NULL THEN 'unlisted' WHEN figures.documents > 0 THEN 'published'
        WHEN is_active THEN 'missing' ELSE 'inactive' END AS status
FROM figures LEFT JOIN insurers ON insurers.insurer = figures.insurer
"""


def plans_without_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plans reported without any usable in-network file, which lookups silently miss."""
    return audits.plans_lacking_files(read_objects(spark, data_dir))


PLANS_WITHOUT_FILES_SQL = f"""
WITH {OBJECT_VIEWS},
reported AS (
    SELECT *, unnest(reporting_plans) AS p,
        len(list_filter(in_network_files, lambda f: trim(f.location, ' ') <> '')) AS usable
    FROM objects WHERE reporting_month IS NOT NULL
)
SELECT insurer, reporting_month, p.plan_id, p.plan_name, count(DISTINCT object_id) AS objects,
    bool_or(trim(coalesce(allowed_amount_file.location, ''), ' ') <> '') AS has_allowed_amount_file
FROM reported WHERE p.plan_id IS NOT NULL OR p.plan_name IS NOT NULL
GROUP BY ALL HAVING coalesce(max(usable), 0) = 0
"""


def document_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find size outliers in each document series, which may indicate truncation or duplication."""
    return audits.volume_anomalies(read_objects(spark, data_dir))


DOCUMENT_VOLUME_ANOMALIES_SQL = f"""
WITH sizes AS (
    SELECT insurer, index_file_name, regexp_replace(index_file_name, '{DATE_PATTERN}', '') AS series_name,
        count(DISTINCT object_no) AS objects
    FROM toc_objects WHERE regexp_matches(index_file_name, '{DATE_PATTERN}') GROUP BY ALL
)
SELECT *, median(objects) OVER series AS median_objects,
    CASE WHEN objects < median_objects / 2 THEN 'small'
        WHEN objects > median_objects * 2 THEN 'large' END AS anomaly
FROM sizes WINDOW series AS (PARTITION BY insurer, series_name)
QUALIFY count(*) OVER series >= 3 AND anomaly IS NOT NULL
"""
