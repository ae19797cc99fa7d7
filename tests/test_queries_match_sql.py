"""Tests that every query expressible in plain SQL matches its reference SQL on all three datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from waybill.customers import queries as customers
from waybill.customers import sql as customers_sql
from waybill.delivery import queries as delivery
from waybill.delivery import sql as delivery_sql
from waybill.maintenance import queries as maintenance
from waybill.maintenance import sql as maintenance_sql
from waybill.plans import queries as plans
from waybill.plans import sql as plans_sql
from waybill.products import queries as products
from waybill.products import sql as products_sql
from waybill.quality import queries as quality
from waybill.quality import sql as quality_sql
from waybill.streaming import queries as streaming
from waybill.streaming import sql as streaming_sql

REFERENCE_SQL = {
    plans.bronze_ingest: plans_sql.BRONZE_INGEST_SQL,
    plans.silver_transform: plans_sql.SILVER_TRANSFORM_SQL,
    plans.gold_delivery_performance: plans_sql.DELIVERY_PERFORMANCE_SQL,
    plans.gold_supplier_performance: plans_sql.SUPPLIER_PERFORMANCE_SQL,
    plans.gold_shipping_analysis: plans_sql.SHIPPING_ANALYSIS_SQL,
    plans.daily_full_run: plans_sql.DAILY_RUN_DIGEST_SQL,
    plans.serve_delivery_performance: plans_sql.DELIVERIES_BY_REGION_SQL,
    plans.serve_supplier_performance: plans_sql.CATEGORIES_BY_REVENUE_SQL,
    plans.serve_shipping_analysis: plans_sql.SHIPPING_BY_MODE_SQL,
    plans.delivery_summary: plans_sql.DELIVERY_SUMMARY_SQL,
    plans.top_categories: plans_sql.TOP_CATEGORIES_SQL,
    plans.shipping_mode_summary: plans_sql.SHIPPING_MODE_SUMMARY_SQL,
    plans.kpi_overview: plans_sql.KPI_OVERVIEW_SQL,
    plans.summary_report: plans_sql.REPORT_LINES_SQL,
    plans.dashboard_refresh: plans_sql.CHART_POINTS_SQL,
    quality.export_schema_inference: quality_sql.INFERRED_FIELD_TYPES_SQL,
    quality.export_quarantine: quality_sql.QUARANTINED_RECORDS_SQL,
    quality.branch_header_drift: quality_sql.HEADER_DRIFT_SQL,
    quality.branch_export_standardize: quality_sql.STANDARDIZED_BRANCH_LINES_SQL,
    quality.silver_quality_report: quality_sql.QUALITY_REPORT_SQL,
    quality.duplicate_key_conflicts: quality_sql.KEY_CONFLICTS_SQL,
    quality.bronze_column_profile: quality_sql.COLUMN_PROFILE_SQL,
    quality.layer_reconciliation: quality_sql.LAYER_RECONCILIATION_SQL,
    quality.late_arrival_audit: quality_sql.LATE_ARRIVALS_SQL,
    quality.line_rule_checks: quality_sql.RULE_FAILURES_SQL,
    quality.double_entered_lines: quality_sql.DUPLICATE_ENTRIES_SQL,
    quality.label_spelling_variants: quality_sql.LABEL_VARIANTS_SQL,
    maintenance.silver_merge_changes: maintenance_sql.MERGED_LINES_SQL,
    maintenance.silver_reload_dates: maintenance_sql.RELOADED_DAYS_SQL,
    maintenance.gold_incremental_refresh: maintenance_sql.CATEGORIES_AFTER_CHANGES_SQL,
    maintenance.gold_restatement_diff: maintenance_sql.RESTATEMENT_DIFF_SQL,
    maintenance.line_status_history: maintenance_sql.STATUS_HISTORY_SQL,
    maintenance.customer_erasure: maintenance_sql.ERASURE_AUDIT_SQL,
    maintenance.silver_share_export: maintenance_sql.SHARED_LINES_SQL,
    delivery.delivery_for_date_range: delivery_sql.PERFORMANCE_IN_PERIOD,
    delivery.shipping_mode_summary_exact: delivery_sql.EXACT_MODE_SUMMARY,
    delivery.delivery_cube: delivery_sql.DELIVERY_CUBE,
    delivery.shipping_days_percentiles: delivery_sql.SHIPPING_DAY_PERCENTILES,
    delivery.worst_destinations: delivery_sql.WORST_DESTINATIONS,
    delivery.monthly_delivery_trend: delivery_sql.MONTHLY_TREND,
    delivery.late_rate_anomalies: delivery_sql.LATE_RATE_ANOMALIES,
    delivery.rolling_late_rate: delivery_sql.ROLLING_LATE_RATE,
    delivery.open_order_backlog: delivery_sql.OPEN_BACKLOG,
    delivery.lateness_associations: delivery_sql.LATENESS_ASSOCIATIONS,
    delivery.reorder_after_late_delivery: delivery_sql.REORDERS_AFTER_DELIVERY,
    delivery.order_facts: delivery_sql.ORDER_FACTS,
    delivery.late_rate_mode_mix: delivery_sql.MODE_MIX_EFFECTS,
    products.top_products_per_market: products_sql.TOP_PRODUCTS_SQL,
    products.category_revenue_growth: products_sql.CATEGORY_GROWTH_SQL,
    products.product_abc_classes: products_sql.ABC_CLASSES_SQL,
    products.discount_band_profit: products_sql.DISCOUNT_BANDS_SQL,
    products.category_return_rates: products_sql.CATEGORY_RETURNS_SQL,
    products.product_price_history: products_sql.PRICE_HISTORY_SQL,
    products.product_pair_affinity: products_sql.PAIR_AFFINITY_SQL,
    products.frequent_product_sets: products_sql.FREQUENT_ITEMSETS_SQL,
    customers.customer_dimension: customers_sql.CURRENT_RECORDS,
    customers.customer_value_scores: customers_sql.VALUE_SCORES,
    customers.customer_cohort_retention: customers_sql.COHORT_RETENTION,
    customers.customer_identity_clusters: customers_sql.IDENTITY_CLUSTERS,
    streaming.stream_bronze_ingest: streaming_sql.LOADED_FILE_TOTALS_SQL,
    streaming.stream_silver_transform: streaming_sql.FIRST_LOADED_LINES_SQL,
    streaming.stream_silver_merge: streaming_sql.MERGED_LINE_STATUSES_SQL,
    streaming.stream_gold_shipping_analysis: streaming_sql.FINAL_SHIPPING_ANALYSIS_SQL,
    streaming.stream_daily_market_sales: streaming_sql.DAILY_SALES_SQL,
    streaming.stream_overdue_shipments: streaming_sql.OVERDUE_ALERTS_SQL,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, datasets):
    """Yield a future per selected test. Comparisons run concurrently because query planning dominates their runtime."""

    def compare(query, dataset):
        assert_matches_sql(
            query(spark, datasets[dataset]), datasets[dataset], REFERENCE_SQL[query]
        )

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        test.name: pool.submit(compare, **test.callspec.params)
        for test in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
@pytest.mark.parametrize("dataset", ["sample", "tangled", "empty"])
def test_query_matches_sql(request, comparisons, dataset, query):
    comparisons[request.node.name].result()
