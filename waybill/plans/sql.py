"""DuckDB reference SQL defining the expected results of this package's queries on the dataset tables."""

from waybill.functions.sql import (
    IS_COMPLETE,
    to_decimal,
    count_orders_with_status,
    parse_day,
    parse_value,
    row_number,
    rounded_mean,
    rounded_percent,
    split_record,
)
from waybill.schema import (
    CANCELED,
    EARLY,
    FIELDS,
    NON_PRIVATE_FIELDS,
    LATE,
    LINE_COLUMNS,
    ON_TIME,
    order_key_fields_first,
)

EXPORT_RECORDS_SQL = f"""
SELECT file_name, line_no, {split_record("line_text")} AS fields
FROM export_lines
WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
"""

TYPED_FIELDS = ", ".join(
    f"{parse_value(f'fields[{FIELDS.index(field) + 1}]', field.type)} AS {field.slug}"
    for field in order_key_fields_first(FIELDS)
)

BRONZE_INGEST_SQL = f"""
WITH records AS MATERIALIZED ({EXPORT_RECORDS_SQL})
SELECT *, 'orders.csv' AS source_file_name, {parse_day("order_date_dateorders")} AS order_date
FROM (SELECT {TYPED_FIELDS} FROM records)
"""

COMPLETE_LINES_SQL = f"""
SELECT {", ".join(f"{field.slug} AS {field.name}" for field in order_key_fields_first(NON_PRIVATE_FIELDS))},
       order_date, {parse_day("shipping_date_dateorders")} AS shipping_date,
       ingestion_timestamp, source_file_name
FROM bronze_lines
WHERE {IS_COMPLETE}
"""

DEDUP_ORDER_BY = ", ".join(
    f"{name} NULLS LAST"
    for name in (*LINE_COLUMNS, "ingestion_timestamp", "source_file_name")
)

SILVER_TRANSFORM_SQL = f"""
SELECT * FROM ({COMPLETE_LINES_SQL})
QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY {DEDUP_ORDER_BY}) = 1
"""

_DELAY = "CAST(days_shipping_real AS BIGINT) - days_shipping_scheduled"

DELIVERY_MEASURES = f"""
       count(DISTINCT order_id) AS total_orders,
       {count_orders_with_status(LATE)} AS late_deliveries,
       {count_orders_with_status(ON_TIME)} AS on_time_deliveries,
       {count_orders_with_status(EARLY)} AS advance_deliveries,
       {count_orders_with_status(CANCELED)} AS canceled_deliveries,
       {rounded_mean("days_shipping_real")} AS avg_days_shipping_real,
       {rounded_mean("days_shipping_scheduled")} AS avg_days_shipping_scheduled,
       {rounded_mean(_DELAY)} AS avg_shipping_delay_days,
       {rounded_percent("late_deliveries", "total_orders")} AS late_delivery_rate_pct
"""

DELIVERY_PERFORMANCE_SQL = f"""
SELECT market, order_region, {DELIVERY_MEASURES}
FROM silver_lines
GROUP BY market, order_region
"""

SUPPLIER_MEASURES = f"""
       count(DISTINCT order_id) AS total_orders,
       CAST(sum(order_item_quantity) AS BIGINT) AS total_units_sold,
       CAST(round(sum({to_decimal("sales")}), 2) AS DOUBLE) AS total_revenue,
       CAST(round(sum({to_decimal("order_profit_per_order")}), 2) AS DOUBLE) AS total_profit,
       {rounded_mean("order_item_discount_rate", 4)} AS avg_discount_rate,
       {rounded_mean("order_item_profit_ratio", 4)} AS avg_profit_ratio,
       {rounded_mean("product_price")} AS avg_product_price,
       {rounded_percent(to_decimal("total_profit"), to_decimal("total_revenue"))} AS profit_margin_pct
"""

SUPPLIER_PERFORMANCE_SQL = f"""
SELECT department_name, category_name, {SUPPLIER_MEASURES}
FROM silver_lines
GROUP BY department_name, category_name
"""

SHIPPING_ANALYSIS_SQL = f"""
SELECT shipping_mode, market,
       count(DISTINCT order_id) AS total_orders,
       {rounded_mean("days_shipping_real")} AS avg_days_shipping_real,
       {rounded_mean("days_shipping_scheduled")} AS avg_days_shipping_scheduled,
       {rounded_mean(_DELAY)} AS avg_delay_days,
       {count_orders_with_status(LATE)} AS late_orders,
       {count_orders_with_status(ON_TIME)} AS on_time_orders,
       {count_orders_with_status(EARLY)} AS early_orders,
       {rounded_percent("on_time_orders", "total_orders")} AS on_time_rate_pct,
       {rounded_percent("late_orders", "total_orders")} AS late_rate_pct,
       {rounded_percent("early_orders", "total_orders")} AS early_rate_pct
FROM silver_lines
GROUP BY shipping_mode, market
"""

LAYERS_FROM_EXPORTS_CTES = f"""
WITH bronze_lines AS MATERIALIZED (SELECT *, 0 AS ingestion_timestamp FROM ({BRONZE_INGEST_SQL})),
     silver_lines AS MATERIALIZED ({SILVER_TRANSFORM_SQL}),
     delivery_performance AS ({DELIVERY_PERFORMANCE_SQL}),
     supplier_performance AS ({SUPPLIER_PERFORMANCE_SQL}),
     shipping_analysis AS ({SHIPPING_ANALYSIS_SQL})
"""

DAILY_RUN_DIGEST_SQL = f"""
{LAYERS_FROM_EXPORTS_CTES}
SELECT 'delivery_performance' AS gold_table, market AS group_1, order_region AS group_2, total_orders,
       avg_shipping_delay_days AS mean_value, late_delivery_rate_pct AS rate_pct
FROM delivery_performance
UNION ALL
SELECT 'supplier_performance', department_name, category_name, total_orders,
       avg_product_price, profit_margin_pct
FROM supplier_performance
UNION ALL
SELECT 'shipping_analysis', shipping_mode, market, total_orders, avg_days_shipping_real, on_time_rate_pct
FROM shipping_analysis
"""

DELIVERIES_BY_REGION_SQL = f"""
SELECT {row_number("market NULLS LAST, order_region NULLS LAST")} AS sort_position, *
FROM ({DELIVERY_PERFORMANCE_SQL})
"""

CATEGORIES_BY_REVENUE_SQL = f"""
SELECT {row_number("total_revenue DESC NULLS LAST, department_name NULLS LAST, category_name NULLS LAST")}
       AS sort_position, *
FROM ({SUPPLIER_PERFORMANCE_SQL})
"""

SHIPPING_BY_MODE_SQL = f"""
SELECT {row_number("shipping_mode NULLS LAST, market NULLS LAST")} AS sort_position, *
FROM ({SHIPPING_ANALYSIS_SQL})
"""

DELIVERY_SUMMARY_SQL = f"""
SELECT {row_number("late_rate_pct DESC, market NULLS LAST")} AS sort_position, *
FROM (
    SELECT market,
           CAST(sum(gold.total_orders) AS BIGINT) AS total_orders,
           CAST(sum(gold.late_deliveries) AS BIGINT) AS late_deliveries,
           {rounded_percent("sum(gold.late_deliveries)", "sum(gold.total_orders)")} AS late_rate_pct
    FROM ({DELIVERY_PERFORMANCE_SQL}) AS gold
    GROUP BY market
)
"""

TOP_CATEGORIES_SQL = f"""
SELECT sort_position, department_name, category_name, total_revenue, total_profit, profit_margin_pct
FROM ({CATEGORIES_BY_REVENUE_SQL})
WHERE sort_position <= 10
"""

SHIPPING_MODE_SUMMARY_SQL = f"""
SELECT {row_number("late_rate_pct DESC, shipping_mode NULLS LAST")} AS sort_position, *
FROM (
    SELECT shipping_mode,
           CAST(sum(gold.total_orders) AS BIGINT) AS total_orders,
           {rounded_mean("avg_days_shipping_real")} AS avg_days_real,
           {rounded_mean("avg_days_shipping_scheduled")} AS avg_days_scheduled,
           {rounded_percent("sum(late_orders)", "sum(gold.total_orders)")} AS late_rate_pct,
           {rounded_percent("sum(on_time_orders)", "sum(gold.total_orders)")} AS on_time_rate_pct
    FROM ({SHIPPING_ANALYSIS_SQL}) AS gold
    GROUP BY shipping_mode
)
"""

KPI_OVERVIEW_SQL = f"""
SELECT CAST(coalesce(sum(markets.total_orders), 0) AS BIGINT) AS total_orders,
       CAST(coalesce(sum(markets.late_deliveries), 0) AS BIGINT) AS late_deliveries,
       {rounded_percent("sum(markets.late_deliveries)", "sum(markets.total_orders)")} AS late_rate_pct,
       (SELECT shipping_mode FROM ({SHIPPING_MODE_SUMMARY_SQL})
        ORDER BY late_rate_pct, shipping_mode NULLS LAST LIMIT 1) AS best_shipping_mode
FROM ({DELIVERY_SUMMARY_SQL}) AS markets
"""

REPORT_LINES_SQL = f"""
SELECT 'markets' AS report_section, sort_position, CAST(NULL AS VARCHAR) AS parent_label,
       market AS line_label, late_rate_pct AS metric_value
FROM ({DELIVERY_SUMMARY_SQL})
UNION ALL
SELECT 'categories', sort_position, department_name, category_name, total_revenue FROM ({TOP_CATEGORIES_SQL})
UNION ALL
SELECT 'modes', sort_position, NULL, shipping_mode, late_rate_pct FROM ({SHIPPING_MODE_SUMMARY_SQL})
"""

CHART_POINTS_SQL = f"""
WITH markets AS ({DELIVERY_SUMMARY_SQL}), regions AS ({DELIVERY_PERFORMANCE_SQL}),
     best_sellers AS ({TOP_CATEGORIES_SQL}), categories AS ({SUPPLIER_PERFORMANCE_SQL}),
     modes AS ({SHIPPING_MODE_SUMMARY_SQL})
SELECT 'late_rate_by_market' AS chart_name, CAST(NULL AS VARCHAR) AS parent_label, market AS point_label,
       'late_rate_pct' AS series_name, late_rate_pct AS metric_value
FROM markets
UNION ALL
SELECT 'orders_by_region', market, order_region, unnest(['total_orders', 'late_delivery_rate_pct']),
       unnest([total_orders, late_delivery_rate_pct])
FROM regions
UNION ALL
SELECT 'top_categories', department_name, category_name, unnest(['total_revenue', 'profit_margin_pct']),
       unnest([total_revenue, profit_margin_pct])
FROM best_sellers
UNION ALL
SELECT 'revenue_vs_margin', department_name, category_name,
       unnest(['total_revenue', 'profit_margin_pct', 'total_orders']),
       unnest([total_revenue, profit_margin_pct, total_orders])
FROM categories
UNION ALL
SELECT 'mode_rates', NULL, shipping_mode, unnest(['Late Rate %', 'On Time Rate %']),
       unnest([late_rate_pct, on_time_rate_pct])
FROM modes
UNION ALL
SELECT 'mode_days', NULL, shipping_mode, unnest(['Actual Days', 'Scheduled Days']),
       unnest([avg_days_real, avg_days_scheduled])
FROM modes
"""
