"""Queries that find rate files by state and plan type."""

from pyspark.sql import DataFrame, SparkSession

from rateatlas.jobs.export import export_documents
from rateatlas.operators import lookup, states
from rateatlas.operators.lookup import DEFAULT_PLAN_TEXT, DEFAULT_STATE
from rateatlas.plans.sql import (
    OBJECT_VIEWS,
    strip_query_and_fragment,
    lower,
    url_file_name,
    name_has_state,
    upper,
)
from rateatlas.sources.tables import read_objects, read_table, stream_table
from rateatlas.sources.warehouse import Warehouse, variant
from rateatlas.streaming.files import alerts, stream_alerts

MATCHES_VIEW = f"""
matches AS (
    SELECT request_id, links.* FROM links JOIN lookup_requests AS asked
    ON {name_has_state("network_file_name", "state_code")} AND contains(plan_name, plan_text)
        AND links.insurer = coalesce(asked.insurer, links.insurer)
        AND links.reporting_month = coalesce(asked.reporting_month, links.reporting_month)
)"""


def answer_lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all state and plan-text lookups in ``lookup_requests`` as one batch."""
    requests = read_table(spark, data_dir, "lookup_requests")
    return lookup.summarize_request_matches(read_objects(spark, data_dir), requests)


ANSWER_LOOKUP_REQUESTS_SQL = f"""
WITH {OBJECT_VIEWS}, {MATCHES_VIEW},
files AS (SELECT DISTINCT insurer, reporting_month, network_file_name, url AS file_url FROM links)
SELECT request_id, insurer, reporting_month, file_url, count(*) AS result_rows,
    count(DISTINCT plan_id) AS plan_ids
FROM matches JOIN files USING (insurer, reporting_month, network_file_name) GROUP BY ALL
"""


def stream_request_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Emit one alert per lookup request and matching file not already in the stored index."""
    warehouse = Warehouse(spark, root)
    stream_alerts(
        stream_table(spark, data_dir, "toc_objects"),
        read_table(spark, data_dir, "lookup_requests"),
        read_table(spark, data_dir, "stored_index"),
        warehouse,
    )
    return alerts(warehouse).read()


STREAM_REQUEST_ALERTS_SQL = f"""
WITH {OBJECT_VIEWS}, {MATCHES_VIEW}
SELECT DISTINCT request_id, insurer, url, network_file_name
FROM matches ANTI JOIN stored_index USING (insurer, url)
"""


def download_manifest(
    spark: SparkSession,
    data_dir: str,
    state: str = DEFAULT_STATE,
    plan_text: str = DEFAULT_PLAN_TEXT,
) -> DataFrame:
    """Return the latest URL per file for a state and plan type in each insurer's latest month."""
    return lookup.downloads(read_objects(spark, data_dir), state, plan_text)


DOWNLOAD_MANIFEST_SQL = f"""
WITH {OBJECT_VIEWS},
latest AS (SELECT insurer, max(month) AS month FROM objects GROUP BY insurer)
SELECT {strip_query_and_fragment("url")} AS address, first(url ORDER BY landed_at DESC, url DESC) AS download_url,
    count(DISTINCT insurer) AS insurers, count(DISTINCT plan_id) AS plan_ids
FROM links JOIN latest USING (insurer, month)
WHERE contains(plan_name, 'PPO') AND {name_has_state(url_file_name(strip_query_and_fragment("url")), "'NY'")}
GROUP BY ALL
"""


def literal_lookup_mistakes(
    spark: SparkSession,
    data_dir: str,
    state: str = DEFAULT_STATE,
    plan_text: str = DEFAULT_PLAN_TEXT,
) -> DataFrame:
    """Find the literal lookup's false negatives ('P.P.O.') and false positives ('SUPPORT')."""
    return lookup.find_lookup_mismatches(
        read_objects(spark, data_dir), state, plan_text
    )


LITERAL_LOOKUP_MISTAKES_SQL = rf"""
WITH {OBJECT_VIEWS},
judged AS (
    SELECT insurer, reporting_month, url, plan_name, count(*) AS links,
        coalesce({name_has_state(url_file_name("url"), "'NY'")}, false) AS literal_state,
        regexp_matches({url_file_name(strip_query_and_fragment("url"))}, '(^|[^A-Za-z0-9])[Nn][Yy]($|[^A-Za-z0-9])')
            AS read_state,
        contains(plan_name, 'PPO') AS literal_plan,
        regexp_matches({lower("replace(plan_name, '.', '')")},
            '(^|[^\pL\pM\pN])ppo($|[^\pL\pM\pN])') AS read_plan
    FROM links GROUP BY ALL
)
SELECT insurer, reporting_month, url, plan_name, links,
    CASE WHEN read_state AND read_plan THEN 'missed' ELSE 'wrongly_taken' END AS mistake,
    literal_state <> read_state AS state_differs, literal_plan <> read_plan AS plan_differs
FROM judged WHERE (literal_state AND literal_plan) <> (read_state AND read_plan)
"""


def export_state_documents(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    state: str = DEFAULT_STATE,
    plan_text: str = DEFAULT_PLAN_TEXT,
) -> DataFrame:
    """Export the index documents filtered to one state's files and one plan type."""
    output_dir = f"{Warehouse(spark, root).root}/{variant('export', state, plan_text)}"
    return export_documents(read_objects(spark, data_dir), output_dir, state, plan_text)


EXPORT_STATE_DOCUMENTS_SQL = f"""
WITH {OBJECT_VIEWS},
reduced AS (
    SELECT * REPLACE (
        list_filter(in_network_files, lambda f: {name_has_state(url_file_name("f.location"), "'NY'")})
            AS in_network_files,
        list_filter(reporting_plans, lambda p: contains(p.plan_name, 'PPO')) AS reporting_plans
    ) FROM objects_once
)
SELECT object_id, insurer, index_file_name,
    row_number() OVER (PARTITION BY insurer, index_file_name ORDER BY object_no, object_id)
        AS export_no,
    in_network_files, reporting_plans
FROM reduced WHERE len(in_network_files) > 0 AND len(reporting_plans) > 0
"""


def resolve_file_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find state codes anywhere in file names; flag those the first-or-third-token rule finds."""
    state_codes = read_table(spark, data_dir, "state_codes")
    return states.find_states_in_names(read_objects(spark, data_dir), state_codes)


RESOLVE_FILE_STATES_SQL = f"""
WITH urls AS (
    SELECT DISTINCT f.location AS url,
        regexp_split_to_array({upper(url_file_name(strip_query_and_fragment("url")))}, '[^A-Z0-9]+') AS tokens
    FROM (SELECT unnest(in_network_files) AS f FROM toc_objects) WHERE url IS NOT NULL
)
SELECT url, state_code, service_zone,
    coalesce({name_has_state(url_file_name("url"), "state_code")}, false) AS found_by_position
FROM urls LEFT JOIN state_codes ON list_contains(tokens, state_code) AND state_code <> ''
"""


def state_plan_type_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, plans and insurers per month, state and plan type, including zero counts."""
    state_codes = read_table(spark, data_dir, "state_codes")
    return states.compute_coverage(read_objects(spark, data_dir), state_codes)


STATE_PLAN_TYPE_COVERAGE_SQL = f"""
WITH {OBJECT_VIEWS},
grid AS (
    SELECT *, unnest((SELECT list(DISTINCT reporting_month) FROM links)) AS reporting_month
    FROM (SELECT state_code, unnest(['PPO', 'HMO', 'EPO', 'POS']) AS plan_type FROM state_codes)
),
placed AS (
    SELECT *, unnest(list_select(string_split(network_file_name, '_'), [1, 3])) AS state FROM links
)
SELECT grid.reporting_month, state_code, plan_type, count(DISTINCT url) AS files,
    count(DISTINCT plan_id) AS plan_ids, count(DISTINCT insurer) AS insurers
FROM grid LEFT JOIN placed ON placed.reporting_month = grid.reporting_month
    AND state = state_code AND contains(plan_name, plan_type)
GROUP BY ALL
"""
