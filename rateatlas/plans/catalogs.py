"""Queries that maintain deduplicated catalogs of objects, files and plans, and their history."""

from pyspark.sql import DataFrame, SparkSession

from rateatlas.jobs import upserts
from rateatlas.operators import history, index, reports
from rateatlas.plans.sql import (
    OBJECT_VIEWS,
    STEM_DATE_PATTERN,
    strip_query_and_fragment,
    lower,
    url_file_name,
)
from rateatlas.sources.tables import read_objects, read_table, stream_table
from rateatlas.sources.warehouse import Warehouse
from rateatlas.streaming.corrections import stream_current_objects


def upsert_corrected_objects(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Incrementally upsert new input files and return the latest object per document position."""
    warehouse = Warehouse(spark, root)
    stream_current_objects(stream_table(spark, data_dir, "toc_objects"), warehouse)
    return upserts.current_objects(warehouse).read().drop("month")


UPSERT_CORRECTED_OBJECTS_SQL = """
SELECT insurer, index_file_name, object_no, object_id, landed_at, allowed_amount_file,
    in_network_files, reporting_plans, count(DISTINCT object_id) OVER place AS versions
FROM toc_objects WINDOW place AS (PARTITION BY insurer, index_file_name, object_no)
QUALIFY row_number() OVER (place ORDER BY landed_at DESC, object_id DESC) = 1
"""


def merge_file_registry(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert first and last seen times per insurer and URL from the stored index and objects."""
    warehouse = Warehouse(spark, root)
    upserts.register_index(read_table(spark, data_dir, "stored_index"), warehouse)
    upserts.register_objects(read_objects(spark, data_dir), warehouse)
    return upserts.registry_changes(warehouse)


MERGE_FILE_REGISTRY_SQL = f"""
WITH {OBJECT_VIEWS},
sightings AS (
    SELECT insurer, url, reporting_month, landed_at AS seen, true AS linked FROM links
    UNION ALL
    SELECT insurer, url, reporting_month, date_index_processed, false FROM stored_index
)
SELECT insurer, url, min(seen) AS first_seen, max(seen) AS last_seen,
    count(DISTINCT reporting_month) AS months,
    CASE WHEN bool_and(linked) THEN 'inserted' WHEN bool_or(linked) THEN 'updated'
        ELSE 'untouched' END AS change
FROM sightings WHERE url IS NOT NULL GROUP BY ALL
"""


def canonical_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly index, deduplicating signed and variant URLs by their canonical form."""
    return index.build_canonical_index(read_objects(spark, data_dir))


NORMALIZED_URLS_VIEW = f"""
spelled AS (
    SELECT *, {strip_query_and_fragment("trim(url, ' ')")} AS plain,
        CASE WHEN contains(plain, '://') THEN
            strpos(plain, '://') + 1 + strpos(substr(plain, strpos(plain, '://') + 3) || '/', '/')
        ELSE 0 END AS origin,
        {lower("substr(plain, 1, origin)")} || substr(plain, origin + 1) AS canonical_url
    FROM links
)"""

CANONICAL_FILE_INDEX_SQL = f"""
WITH {OBJECT_VIEWS}, {NORMALIZED_URLS_VIEW}
SELECT insurer, reporting_month, canonical_url, {url_file_name("canonical_url")} AS file_name,
    count(DISTINCT url) AS spellings, first(url ORDER BY landed_at DESC, url DESC) AS latest_url
FROM spelled WHERE canonical_url <> '' GROUP BY ALL
"""


def signed_url_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest expiry and its URL for each rate file that has only signed URLs."""
    return index.compute_download_deadlines(read_objects(spark, data_dir))


SIGNED_URL_DEADLINES_SQL = rf"""
WITH {OBJECT_VIEWS}, {NORMALIZED_URLS_VIEW},
signed AS (
    SELECT insurer, reporting_month, canonical_url,
        to_timestamp(nullif(regexp_extract(url, '[?&]Expires=(\d+)', 1), '')::BIGINT) AS expires_at,
        url AS download_url, min(landed_at) AS landed_at
    FROM spelled GROUP BY ALL
)
SELECT *, (epoch_us(expires_at) - epoch_us(landed_at)) / 3600e6 AS hours_left
FROM signed WINDOW file AS (PARTITION BY insurer, reporting_month, canonical_url)
QUALIFY count(expires_at) OVER file = count(*) OVER file
    AND row_number() OVER (file ORDER BY expires_at DESC, download_url DESC) = 1
"""


def plan_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each insurer's plans, merging variants in case, whitespace or id punctuation."""
    return reports.build_plan_directory(read_objects(spark, data_dir))


NAME_KEY = (
    rf"trim(regexp_replace({lower('p.plan_name')}, '[ \t\r\n\xA0]+', ' ', 'g'), ' ')"
)

PLAN_DIRECTORY_SQL = f"""
WITH {OBJECT_VIEWS},
keyed AS (
    SELECT insurer, landed_at, p.plan_name AS name, p.plan_market_type AS market,
        translate(p.plan_id, '- ', '') AS id_key,
        {NAME_KEY} AS name_key
    FROM (SELECT *, unnest(reporting_plans) AS p FROM objects_once)
),
voted AS (
    SELECT *, count(*) OVER (PARTITION BY insurer, id_key, name_key, name) AS name_votes,
        count(market) OVER (PARTITION BY insurer, id_key, name_key, market) AS market_votes
    FROM keyed WHERE id_key <> '' AND name_key <> ''
)
SELECT insurer, id_key, name_key, first(name ORDER BY name_votes DESC, name) AS plan_name,
    first(market ORDER BY market_votes DESC, market) AS plan_market_type,
    count(*) AS mentions, count(DISTINCT name) AS spellings,
    min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM voted GROUP BY ALL
"""

STEMS_VIEW = f"""
stems AS (
    SELECT DISTINCT insurer, plan_id, month, reporting_month,
        regexp_replace({url_file_name(strip_query_and_fragment("url"))}, '{STEM_DATE_PATTERN}', '', 'g') AS file_stem
    FROM links WHERE month IS NOT NULL AND file_stem <> ''
)"""


def plan_file_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods of consecutive months in which each plan used each rate file."""
    return history.compute_usage_periods(read_objects(spark, data_dir))


PLAN_FILE_HISTORY_SQL = f"""
WITH {OBJECT_VIEWS}, {STEMS_VIEW},
runs AS (
    SELECT *, max(month) OVER (PARTITION BY insurer) AS latest,
        month - row_number() OVER (PARTITION BY insurer, plan_id, file_stem ORDER BY month) AS run
    FROM stems WHERE plan_id IS NOT NULL
)
SELECT insurer, plan_id, file_stem, arg_min(reporting_month, month) AS first_month,
    arg_max(reporting_month, month) AS last_month, count(*)::INT AS months,
    bool_or(month = latest) AS is_current
FROM runs GROUP BY insurer, plan_id, file_stem, run
"""


def monthly_file_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate files each insurer added or removed since its previous reporting month."""
    return history.compute_file_churn(read_objects(spark, data_dir))


MONTHLY_FILE_CHURN_SQL = f"""
WITH {OBJECT_VIEWS}, {STEMS_VIEW},
steps AS (
    SELECT insurer, reporting_month,
        lag(reporting_month) OVER (PARTITION BY insurer ORDER BY month) AS previous_month
    FROM (SELECT DISTINCT insurer, month, reporting_month FROM stems)
    QUALIFY previous_month IS NOT NULL
),
later AS (
    SELECT insurer, reporting_month, file_stem, previous_month
    FROM steps JOIN stems USING (insurer, reporting_month)
),
earlier AS (
    SELECT steps.insurer, steps.reporting_month, file_stem, previous_month
    FROM steps JOIN stems
    ON stems.insurer = steps.insurer AND stems.reporting_month = previous_month
)
SELECT *, 'added' AS change FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)
"""


def plan_insurer_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employers whose plans moved to another insurer between consecutive months."""
    return history.find_insurer_switches(read_objects(spark, data_dir))


PLAN_INSURER_SWITCHES_SQL = rf"""
WITH {OBJECT_VIEWS},
listed AS (
    SELECT DISTINCT translate(p.plan_id, '- ', '') AS employer_id, insurer, month, reporting_month
    FROM (SELECT *, unnest(reporting_plans) AS p FROM objects WHERE month IS NOT NULL)
    WHERE {lower("p.plan_id_type")} = 'ein' AND regexp_full_match(employer_id, '\d{{9}}')
        AND employer_id <> '000000000'
)
SELECT b.employer_id, b.reporting_month, a.insurer AS from_insurer, b.insurer AS to_insurer
FROM listed AS a JOIN listed AS b ON a.employer_id = b.employer_id AND a.month + 1 = b.month
WHERE NOT EXISTS (
    SELECT 1 FROM listed AS c WHERE c.employer_id = a.employer_id
        AND (c.insurer = a.insurer AND c.month = b.month
            OR c.insurer = b.insurer AND c.month = a.month)
)
"""


def plan_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plans renamed between consecutive months, which breaks lookups by name."""
    return history.find_plan_renames(read_objects(spark, data_dir))


PLAN_RENAMES_SQL = f"""
WITH {OBJECT_VIEWS},
named AS (
    SELECT insurer, translate(p.plan_id, '- ', '') AS id_key, month, reporting_month,
        list(DISTINCT {NAME_KEY}) AS names
    FROM (SELECT *, unnest(reporting_plans) AS p FROM objects WHERE month IS NOT NULL)
    WHERE trim(p.plan_id, '0- ') <> '' AND {NAME_KEY} <> '' GROUP BY ALL
),
changes AS (
    SELECT insurer, id_key, b.reporting_month,
        list_filter(a.names, lambda name: NOT list_contains(b.names, name)) AS gone,
        list_filter(b.names, lambda name: NOT list_contains(a.names, name)) AS come
    FROM named AS a JOIN named AS b USING (insurer, id_key) WHERE a.month + 1 = b.month
)
SELECT insurer, id_key, reporting_month, gone[1] AS old_name_key, come[1] AS new_name_key
FROM changes WHERE len(gone) = 1 AND len(come) = 1
"""
