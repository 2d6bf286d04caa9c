"""Compare each job's output with an independent DuckDB reference query on deliberately dirty data."""

import pytest

from orderloom import as_extracted
from orderloom.audits import (
    completeness,
    deliveries,
    export_files,
    freshness,
    headers,
    profiles,
    storage,
)
from orderloom.plans import (
    current_orders,
    daily_reports,
    erasure,
    master_data,
    order_lines,
    sql_reports,
    status_history,
    validation,
)
from orderloom.reports import (
    calendars,
    histories,
    identities,
    products,
    restatements,
    retention,
    sales,
)
from orderloom.rfm import drift, features, merged, scaling, scores
from tests.comparing import assert_matches_sql

REFERENCE_SQL = {
    master_data.master_data: master_data.MASTER_DATA_SQL,
    sql_reports.transform_load_job: sql_reports.SHOP_OVERVIEW_SQL,
    as_extracted.refresh_stale_tables: daily_reports.STALE_DAILY_REPORTS_SQL,
    deliveries.stored_file_counts: deliveries.STORED_FILE_COUNTS_SQL,
    deliveries.list_raw_files: deliveries.RAW_FILES_SQL,
    deliveries.new_files: deliveries.NEW_FILES_SQL,
    storage.folder_removal_list: storage.FOLDER_REMOVAL_LIST_SQL,
    as_extracted.stale_files: freshness.STALE_FILES_SQL,
    export_files.check_file_columns: export_files.FILE_COLUMN_CHECK_SQL,
    profiles.schema_drift: profiles.SCHEMA_DRIFT_SQL,
    as_extracted.country_calendar: calendars.COUNTRY_CALENDAR_SQL,
    validation.validate_raw_orders: validation.VALIDATION_RESULTS_SQL,
    current_orders.upsert_current_orders: current_orders.MERGED_CURRENT_ORDERS_SQL,
    erasure.erase_expired_customers: erasure.ERASURE_REPORT_SQL,
    order_lines.compact_stored_orders: order_lines.COMPACTION_REPORT_SQL,
    status_history.order_status_history: status_history.STATUS_PERIODS_SQL,
    export_files.export_header_versions: export_files.HEADER_VERSIONS_SQL,
    export_files.redelivered_files: export_files.REDELIVERED_FILES_SQL,
    deliveries.file_reconciliation: deliveries.FILE_RECONCILIATION_SQL,
    as_extracted.missing_export_days: deliveries.MISSING_EXPORT_DAYS_SQL,
    storage.storage_by_folder: storage.STORAGE_BY_FOLDER_SQL,
    deliveries.export_delay: deliveries.EXPORT_DELAY_SQL,
    headers.order_header_conflicts: headers.HEADER_CONFLICTS_SQL,
    headers.header_amount_conflicts: headers.AMOUNT_CONFLICTS_SQL,
    headers.junk_text_audit: headers.JUNK_BY_FILE_SQL,
    profiles.order_column_profile: profiles.COLUMN_PROFILE_SQL,
    histories.distinct_previous_orders: histories.PREVIOUS_ORDERS_SQL,
    sales.daily_sales_calendar: sales.DAILY_SALES_SQL,
    histories.new_vs_returning: histories.NEW_VS_RETURNING_SQL,
    retention.cohort_retention: retention.COHORT_RETENTION_SQL,
    retention.repeat_order_intervals: retention.REPEAT_ORDER_INTERVALS_SQL,
    histories.guest_conversion: histories.GUEST_CONVERSION_SQL,
    histories.coupon_usage: histories.COUPON_USAGE_SQL,
    sales.payment_shipping_mix: sales.ORDER_MIX_SQL,
    sales.top_customers: sales.TOP_CUSTOMERS_SQL,
    features.rfm_features: features.FEATURES_SQL,
    features.rfm_point_in_time: features.POINT_IN_TIME_FEATURES_SQL,
    scaling.rfm_scaled_features: scaling.SCALED_FEATURES_SQL,
    scores.rfm_quintile_scores: scores.QUINTILE_SCORES_SQL,
    drift.rfm_feature_drift: drift.FEATURE_DRIFT_SQL,
    scores.rfm_silhouette: scores.RULE_SILHOUETTES_SQL,
    identities.customer_identity_groups: identities.IDENTITY_GROUPS_SQL,
    completeness.order_number_gaps: completeness.ORDER_NUMBER_GAPS_SQL,
    completeness.order_total_mismatches: completeness.TOTAL_MISMATCHES_SQL,
    status_history.status_transitions: status_history.STATUS_TRANSITIONS_SQL,
    merged.rfm_identity_features: merged.IDENTITY_FEATURES_SQL,
    status_history.status_backlog: status_history.STATUS_BACKLOG_SQL,
    restatements.revenue_restatements: restatements.RESTATEMENTS_SQL,
    retention.customer_lifecycle: retention.LIFECYCLE_FLOWS_SQL,
    identities.cross_shop_customers: identities.SHOP_OVERLAP_SQL,
    products.product_revenue_classes: products.REVENUE_CLASSES_SQL,
    products.product_reorder_cycles: products.REORDER_CYCLES_SQL,
}

SKEW_SENSITIVE_JOBS = [
    master_data.master_data,
    erasure.erase_expired_customers,
    histories.distinct_previous_orders,
    histories.new_vs_returning,
    histories.guest_conversion,
    histories.coupon_usage,
    completeness.order_number_gaps,
    products.product_revenue_classes,
    identities.customer_identity_groups,
    export_files.redelivered_files,
]


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_sql(spark, rough_dir, job):
    assert_matches_sql(job(spark, rough_dir), REFERENCE_SQL[job], rough_dir)


@pytest.mark.parametrize("job", SKEW_SENSITIVE_JOBS)
def test_job_matches_sql_when_skewed_groups_are_split(spark, rough_dir, slicing, job):
    assert_matches_sql(job(spark, rough_dir), REFERENCE_SQL[job], rough_dir)
