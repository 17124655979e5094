"""Check that every query expressible in SQL returns the same rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rowtide.queries import (
    audits,
    capture,
    exports,
    gold,
    history,
    ingestion,
    insights,
    maintenance,
    quality,
    silver,
    source,
    streams,
)
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    ingestion.bronze_orders_ingest: ingestion.BRONZE_ORDERS_SQL,
    ingestion.bronze_customers_ingest: ingestion.BRONZE_CUSTOMERS_SQL,
    ingestion.bronze_ingestion_job: ingestion.INGESTION_RUNS_SQL,
    ingestion.bronze_progress_recovery: ingestion.RECOVERED_PARTITIONS_SQL,
    ingestion.cdc_end_to_end: ingestion.FACT_FROM_TOPICS_SQL,
    ingestion.cdc_catch_up_run: ingestion.CAUGHT_UP_REVENUE_SQL,
    ingestion.message_rejects: ingestion.MESSAGE_REJECTS_SQL,
    ingestion.rejects_replay: ingestion.REPLAYED_ORDERS_SQL,
    silver.orders_silver: silver.ORDERS_SILVER_SQL,
    silver.orders_silver_incremental: silver.ORDERS_SILVER_SQL,
    silver.customers_silver: silver.CUSTOMERS_SILVER_SQL,
    silver.customers_silver_incremental: silver.CUSTOMERS_SILVER_SQL,
    silver.orders_silver_incremental_compat: silver.UPSERT_ONLY_ORDERS_SQL,
    silver.customers_silver_incremental_compat: silver.UPSERT_ONLY_CUSTOMERS_SQL,
    silver.silver_compat_drift: silver.MERGE_DRIFT_SQL,
    silver.incremental_filter: silver.PENDING_ROWS_SQL,
    silver.silver_delete_expiry: silver.LATEST_EVENTS_SQL,
    gold.fact_orders: gold.FACT_ORDERS_SQL,
    gold.agg_daily_revenue: gold.DAILY_REVENUE_SQL,
    gold.order_point_lookup: gold.LATEST_ORDER_SQL,
    gold.gold_catalog_publish: gold.GOLD_BY_NAME_SQL,
    gold.daily_revenue_incremental: gold.INCREMENTAL_REVENUE_SQL,
    gold.fact_orders_incremental: gold.INCREMENTAL_FACT_SQL,
    gold.silver_gold_job: gold.TABLE_TOTALS_SQL,
    gold.gated_gold_publish: gold.GATED_GOLD_SQL,
    gold.daily_revenue_trend: gold.REVENUE_TREND_SQL,
    gold.customer_cohort_revenue: gold.COHORT_REVENUE_SQL,
    quality.dq_unique: quality.DUPLICATE_KEYS_SQL,
    quality.dq_not_null: quality.MISSING_VALUES_SQL,
    quality.dq_relationships: quality.ORPHAN_ORDERS_SQL,
    quality.dq_expression_is_true: quality.NON_POSITIVE_ORDERS_SQL,
    quality.dq_no_negative_amounts: quality.NEGATIVE_ORDERS_SQL,
    quality.dq_accepted_values: quality.INVALID_OPERATIONS_SQL,
    quality.dq_suite_report: quality.CHECK_REPORT_SQL,
    quality.declared_checks_job: quality.SELECTED_CHECKS_SQL,
    quality.orders_quarantine: quality.QUARANTINE_SQL,
    quality.orders_awaiting_customer: quality.AWAITING_CUSTOMER_SQL,
    exports.daily_revenue_summary_export: gold.DAILY_REVENUE_SQL,
    exports.customer_order_detail_export: exports.CUSTOMER_DETAIL_SQL,
    exports.bi_export_job: exports.EXPORT_REPORT_SQL,
    exports.bi_typed_extract: exports.TYPED_REVENUE_SQL,
    source.source_bootstrap_seed: source.SEED_RUNS_SQL,
    source.merge_upsert: source.MERGED_EXTRACT_SQL,
    source.source_database_scan: source.LIVE_ORDERS_SQL,
    source.source_reconciliation: source.AMOUNT_DISCREPANCIES_SQL,
    source.source_full_reconciliation: source.MISMATCHES_SQL,
    source.reconciliation_range_drilldown: source.MISMATCHED_RANGES_SQL,
    source.reconciliation_repair: source.REPAIRED_ORDERS_SQL,
    source.department_headcount_job: source.HEADCOUNT_SQL,
    capture.cdc_table_route: capture.ROUTING_SQL,
    capture.cdc_replica_build: capture.REPLICA_SQL,
    capture.snapshot_reload_job: capture.RELOADED_FACT_SQL,
    capture.topic_delivery_job: capture.DELIVERED_MESSAGES_SQL,
    capture.cdc_publish_job: capture.PUBLISHED_MESSAGES_SQL,
    capture.cdc_snapshot_events: capture.SNAPSHOT_EVENTS_SQL,
    capture.cdc_json_encode: capture.ENCODED_ORDERS_SQL,
    capture.cdc_snapshot_diff: capture.SNAPSHOT_DIFF_SQL,
    capture.binlog_point_in_time_restore: capture.RESTORED_ORDERS_SQL,
    audits.binlog_column_changes: audits.COLUMN_CHANGES_SQL,
    audits.binlog_continuity_audit: audits.CONTINUITY_BREAKS_SQL,
    audits.topic_offset_gaps: audits.OFFSET_GAPS_SQL,
    audits.tombstone_audit: audits.UNPAIRED_TOMBSTONES_SQL,
    audits.topic_key_audit: audits.MISPLACED_KEYS_SQL,
    audits.message_schema_drift: audits.FIELD_INVENTORY_SQL,
    audits.late_event_report: audits.LATE_EVENTS_SQL,
    audits.operation_sequence_anomalies: audits.LIFE_CYCLE_ANOMALIES_SQL,
    history.bronze_as_of_version: history.BRONZE_AT_VERSION_SQL,
    history.bronze_as_of_timestamp: history.BRONZE_AT_TIME_SQL,
    history.bronze_history: history.COMMIT_HISTORY_SQL,
    history.latest_ingested: history.LAST_INGESTED_SQL,
    history.orders_version_history: history.ORDER_VERSIONS_SQL,
    history.customers_version_history: history.CUSTOMER_VERSIONS_SQL,
    history.fact_orders_point_in_time: history.NAMES_AT_ORDER_TIME_SQL,
    history.silver_change_feed: history.CHANGE_FEED_SQL,
    history.daily_revenue_restatement: history.RESTATEMENT_SQL,
    history.live_totals_by_version: history.TOTALS_BY_VERSION_SQL,
    history.change_log_retention: history.RETAINED_EVENTS_SQL,
    maintenance.schema_add_column: maintenance.EVOLVED_LOG_SQL,
    maintenance.schema_merge_append: maintenance.LOG_AND_MESSAGES_SQL,
    maintenance.schema_sync_columns: maintenance.REVISED_SILVER_SQL,
    maintenance.cluster_by_rewrite: maintenance.CLUSTERED_ORDERS_SQL,
    maintenance.incremental_recluster: maintenance.RECLUSTERED_ORDERS_SQL,
    maintenance.compact_files: maintenance.COMPACTED_LOG_SQL,
    streams.stream_orders_silver: streams.ORDERS_FROM_TOPIC_SQL,
    streams.stream_daily_revenue: gold.DAILY_REVENUE_SQL,
    streams.stream_fact_orders: gold.FACT_ORDERS_SQL,
    streams.stream_dedup_events: streams.DISTINCT_EVENTS_SQL,
    streams.stream_change_rate_windows: streams.CHANGE_RATES_SQL,
    streams.stream_message_health: streams.MESSAGE_HEALTH_SQL,
    streams.stream_new_customer_orders: streams.NEW_CUSTOMER_ORDERS_SQL,
    streams.stream_order_edit_sessions: streams.EDIT_SESSIONS_SQL,
    insights.approx_hot_keys: insights.HOT_KEYS_SQL,
}

# Columns that SQL cannot reproduce, such as wall-clock times and file names. Other tests cover them.
NON_SQL_COLUMNS = {
    ingestion.bronze_orders_ingest: ["_batch_id", "_ingested_at"],
    ingestion.bronze_customers_ingest: ["_batch_id", "_ingested_at"],
    ingestion.cdc_end_to_end: ["_ingested_at"],
    exports.bi_export_job: ["error_text"],
    source.source_database_scan: ["range_no"],
    capture.topic_delivery_job: ["msg_partition", "msg_offset"],
    maintenance.cluster_by_rewrite: ["file_name"],
    maintenance.incremental_recluster: ["file_name"],
    maintenance.compact_files: ["file_name"],
}


def check(spark, query, folder):
    assert_matches_sql(
        query(spark, folder),
        SQL_BY_QUERY[query],
        folder,
        NON_SQL_COLUMNS.get(query, ()),
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, as_if_large, datasets):
    """Run the selected tests' comparisons concurrently, since each one leaves most cores idle."""
    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        futures = {}
        for test in selected_tests:
            query, dataset = (
                test.callspec.params["query"],
                test.callspec.params["dataset"],
            )
            session = as_if_large if dataset == "awkward" else spark
            futures[query, dataset] = pool.submit(
                check, session, query, datasets[dataset]
            )
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["sf0.01", "awkward", "empty"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query, dataset):
    comparisons[query, dataset].result()
