"""Test that every query expressible in SQL returns the same rows as its reference SQL."""

import pytest

from rateatlas.plans import (
    audits,
    catalogs,
    chunks,
    datasets,
    documents,
    lookups,
    monitors,
    networks,
    reports,
)
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    documents.route_documents: documents.ROUTE_DOCUMENTS_SQL,
    chunks.stream_landed_chunks: chunks.STREAM_LANDED_CHUNKS_SQL,
    chunks.resume_chunk_load: chunks.RESUME_CHUNK_LOAD_SQL,
    chunks.compact_landed_chunks: chunks.COMPACT_LANDED_CHUNKS_SQL,
    chunks.chunk_gap_report: chunks.CHUNK_GAP_REPORT_SQL,
    chunks.schema_drift_report: chunks.SCHEMA_DRIFT_REPORT_SQL,
    chunks.stream_document_completion: chunks.STREAM_DOCUMENT_COMPLETION_SQL,
    datasets.flatten_plan_files: datasets.FLATTEN_PLAN_FILES_SQL,
    datasets.backfill_monthly_index: datasets.MONTHLY_INDEX_SQL,
    datasets.stream_monthly_index: datasets.MONTHLY_INDEX_SQL,
    datasets.state_index_dataset: datasets.STATE_INDEX_DATASET_SQL,
    datasets.monthly_index_increment: datasets.MONTHLY_INDEX_INCREMENT_SQL,
    datasets.compact_stored_index: datasets.COMPACT_STORED_INDEX_SQL,
    datasets.stream_monthly_plans: datasets.MONTHLY_PLANS_SQL,
    datasets.plan_type_dataset: datasets.PLAN_TYPE_DATASET_SQL,
    datasets.state_plan_lookup: datasets.STATE_PLAN_RESULT_SQL,
    datasets.stream_state_plan_result: datasets.STATE_PLAN_RESULT_SQL,
    datasets.refresh_monthly_results: datasets.REFRESHED_RESULT_SIZES_SQL,
    datasets.stream_state_plan_datasets: datasets.STATE_AND_PLAN_DATASETS_SQL,
    datasets.stream_dataset_retractions: datasets.CORRECTED_DATASET_SIZES_SQL,
    datasets.plan_file_ids: datasets.PLAN_FILE_IDS_SQL,
    datasets.allowed_amount_plan_files: datasets.ALLOWED_AMOUNT_PLAN_FILES_SQL,
    audits.dropped_object_audit: audits.DROPPED_OBJECT_AUDIT_SQL,
    audits.validate_plans: audits.VALIDATE_PLANS_SQL,
    audits.file_name_collisions: audits.FILE_NAME_COLLISIONS_SQL,
    audits.duplicate_objects: audits.DUPLICATE_OBJECTS_SQL,
    audits.stored_index_reconciliation: audits.STORED_INDEX_RECONCILIATION_SQL,
    audits.publication_calendar: audits.PUBLICATION_CALENDAR_SQL,
    audits.plans_without_files: audits.PLANS_WITHOUT_FILES_SQL,
    audits.document_volume_anomalies: audits.DOCUMENT_VOLUME_ANOMALIES_SQL,
    catalogs.upsert_corrected_objects: catalogs.UPSERT_CORRECTED_OBJECTS_SQL,
    catalogs.merge_file_registry: catalogs.MERGE_FILE_REGISTRY_SQL,
    catalogs.canonical_file_index: catalogs.CANONICAL_FILE_INDEX_SQL,
    catalogs.signed_url_deadlines: catalogs.SIGNED_URL_DEADLINES_SQL,
    catalogs.plan_directory: catalogs.PLAN_DIRECTORY_SQL,
    catalogs.plan_renames: catalogs.PLAN_RENAMES_SQL,
    catalogs.plan_file_history: catalogs.PLAN_FILE_HISTORY_SQL,
    catalogs.monthly_file_churn: catalogs.MONTHLY_FILE_CHURN_SQL,
    catalogs.plan_insurer_switches: catalogs.PLAN_INSURER_SWITCHES_SQL,
    lookups.answer_lookup_requests: lookups.ANSWER_LOOKUP_REQUESTS_SQL,
    lookups.stream_request_alerts: lookups.STREAM_REQUEST_ALERTS_SQL,
    lookups.download_manifest: lookups.DOWNLOAD_MANIFEST_SQL,
    lookups.literal_lookup_mistakes: lookups.LITERAL_LOOKUP_MISTAKES_SQL,
    lookups.export_state_documents: lookups.EXPORT_STATE_DOCUMENTS_SQL,
    lookups.resolve_file_states: lookups.RESOLVE_FILE_STATES_SQL,
    lookups.state_plan_type_coverage: lookups.STATE_PLAN_TYPE_COVERAGE_SQL,
    reports.insurer_month_rollup: reports.INSURER_MONTH_ROLLUP_SQL,
    reports.top_shared_files: reports.TOP_SHARED_FILES_SQL,
    reports.insurer_file_overlap: reports.INSURER_FILE_OVERLAP_SQL,
    reports.approx_fanout_quantiles: reports.FANOUT_QUANTILES_SQL,
    reports.approx_heavy_keys: reports.HEAVY_KEYS_SQL,
    monitors.stream_landing_rate: monitors.LANDING_RATE_SQL,
    monitors.stream_landing_sessions: monitors.LANDING_SESSIONS_SQL,
    monitors.stream_file_usage: monitors.FILE_USAGE_SQL,
    networks.network_bundles: networks.NETWORK_BUNDLES_SQL,
    networks.similar_file_sets: networks.SIMILAR_FILE_SETS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)
