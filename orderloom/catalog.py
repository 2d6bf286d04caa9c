"""Job registry. Each job is a function that takes a SparkSession, a data directory and job-specific options."""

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
    reload,
    sql_reports,
    status_history,
    validation,
)
from orderloom.reports import (
    active_customers,
    calendars,
    histories,
    identities,
    payloads,
    products,
    restatements,
    retention,
    sales,
)
from orderloom.rfm import (
    bisecting,
    drift,
    evaluation,
    features,
    merged,
    migration,
    monthly,
    outcomes,
    repurchase,
    scaling,
    scores,
    segmentation,
)

TABLES = (
    master_data.master_data,
    validation.validate_raw_orders,
    order_lines.load_order_lines,
    order_lines.compact_stored_orders,
    current_orders.upsert_current_orders,
    reload.reload_rewritten_files,
    erasure.erase_expired_customers,
    status_history.order_status_history,
    daily_reports.refresh_stale_tables,
    sql_reports.transform_load_job,
)

AUDITS = (
    deliveries.list_raw_files,
    deliveries.stored_file_counts,
    deliveries.new_files,
    deliveries.file_reconciliation,
    deliveries.missing_export_days,
    deliveries.export_delay,
    freshness.stale_files,
    storage.storage_by_folder,
    storage.folder_removal_list,
    export_files.check_file_columns,
    export_files.export_header_versions,
    export_files.redelivered_files,
    export_files.malformed_export_records,
    export_files.repair_shifted_records,
    headers.order_header_conflicts,
    headers.header_amount_conflicts,
    headers.junk_text_audit,
    completeness.order_number_gaps,
    completeness.order_total_mismatches,
    profiles.order_column_profile,
    profiles.schema_drift,
    profiles.approx_heavy_customers,
)

REPORTS = (
    payloads.normalise_payloads,
    payloads.parse_order_items,
    payloads.parse_order_details,
    payloads.payload_key_census,
    payloads.gift_rule_usage,
    calendars.country_calendar,
    sales.daily_sales_calendar,
    sales.payment_shipping_mix,
    sales.top_customers,
    restatements.revenue_restatements,
    products.product_revenue_classes,
    products.product_reorder_cycles,
    histories.distinct_previous_orders,
    histories.new_vs_returning,
    histories.guest_conversion,
    histories.coupon_usage,
    retention.cohort_retention,
    retention.repeat_order_intervals,
    retention.customer_lifecycle,
    status_history.status_transitions,
    status_history.status_backlog,
    active_customers.approx_active_customers,
    identities.customer_identity_groups,
    identities.cross_shop_customers,
)

SEGMENTATION = (
    features.rfm_features,
    features.rfm_point_in_time,
    merged.rfm_identity_features,
    scaling.rfm_scaled_features,
    scores.rfm_quintile_scores,
    scores.approx_rfm_quantiles,
    scores.rfm_silhouette,
    drift.rfm_feature_drift,
    segmentation.rfm_kmeans_segments,
    segmentation.rfm_kmeans_fixed_start,
    segmentation.rfm_country_segment_profiles,
    segmentation.rfm_score_eval_dates,
    bisecting.rfm_bisecting_segments,
    evaluation.rfm_choose_k,
    evaluation.rfm_backtest,
    evaluation.rfm_segment_stability,
    migration.rfm_segment_migration,
    outcomes.rfm_segment_outcomes,
    repurchase.rfm_repurchase_model,
    monthly.rfm_monthly_run,
)

JOBS = (*TABLES, *AUDITS, *REPORTS, *SEGMENTATION)
