"""DuckDB reference queries for the expected output of each stream once all input has been processed."""

from waybill.functions.sql import money, parse_day, null_safe_join_condition, utc_day
from waybill.maintenance.sql import MERGED_LINES_SQL
from waybill.plans.sql import (
    COMPLETE_LINES_SQL,
    EXPORT_RECORDS_SQL,
    DEDUP_ORDER_BY,
    SHIPPING_ANALYSIS_SQL,
    TYPED_FIELDS,
)
from waybill.schema import LINE_KEY

LOADED_FILE_TOTALS_SQL = f"""
WITH records AS MATERIALIZED ({EXPORT_RECORDS_SQL})
SELECT file_name AS source_file_name, {parse_day("order_date_dateorders")} AS order_date,
       count(*) AS row_count, count(DISTINCT order_id) AS order_count, {money("sales")} AS revenue
FROM (SELECT file_name, {TYPED_FIELDS} FROM records)
GROUP BY source_file_name, order_date
"""

FIRST_LOADED_LINES_SQL = f"""
SELECT * FROM ({COMPLETE_LINES_SQL})
QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id
                           ORDER BY ingestion_timestamp, {DEDUP_ORDER_BY}) = 1
"""

MERGED_LINE_STATUSES_SQL = f"""
SELECT order_id, order_item_id, customer_id, order_date, shipping_date, market, shipping_mode, order_status,
       delivery_status, order_item_quantity, sales, last_change_id
FROM ({MERGED_LINES_SQL})
"""

FINAL_SHIPPING_ANALYSIS_SQL = SHIPPING_ANALYSIS_SQL

DAILY_SALES_SQL = f"""
SELECT order_date, market, count(*) FILTER (is_accepted) AS line_count,
       CAST(coalesce(sum(order_item_quantity) FILTER (is_accepted), 0) AS BIGINT) AS units,
       {money("CASE WHEN is_accepted THEN sales END")} AS revenue,
       count(*) FILTER (NOT is_accepted) AS too_late_lines
FROM (SELECT *, {utc_day("silver_timestamp")} - order_date <= 30 AS is_accepted FROM silver_lines)
GROUP BY order_date, market
"""

OVERDUE_ALERTS_SQL = f"""
WITH changes AS (
         SELECT *, is_deletion OR shipping_date IS NOT NULL OR delivery_status IS NOT NULL AS closes
         FROM line_changes
     ),
     placements AS (
         SELECT order_id, order_item_id, shipping_mode, changed_at AS placed_at,
                changed_at + to_hours(24 * (days_shipping_scheduled + 1)) AS due_at
         FROM changes
         WHERE NOT closes AND order_status = 'OPEN' AND days_shipping_scheduled BETWEEN 0 AND 365
         QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY changed_at, change_id) = 1
     ),
     promises AS (
         SELECT *, (SELECT min(changed_at) FROM changes
                    WHERE closes AND {null_safe_join_condition("changes", "placements", *LINE_KEY)} AND changed_at >= placed_at)
                   AS closed_at
         FROM placements
     )
SELECT * FROM promises
WHERE closed_at > due_at OR (closed_at IS NULL AND due_at < (SELECT max(changed_at) FROM line_changes))
"""
