"""DuckDB SQL equivalents of this package's queries, written against the dataset's tables."""

from waybill.functions.sql import (
    IS_COMPLETE,
    money,
    count_orders_with_status,
    row_number,
    null_safe_join_condition,
)
from waybill.plans.sql import SILVER_TRANSFORM_SQL, SUPPLIER_MEASURES
from waybill.schema import LATE, LINE_COLUMNS, LINE_KEY

MERGED_LINES_SQL = f"""
WITH deciding AS (
    SELECT * FROM line_changes
    WHERE is_deletion OR ({IS_COMPLETE})
    QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id
                               ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT {", ".join(LINE_COLUMNS)}, change_id AS last_change_id FROM deciding WHERE NOT is_deletion
UNION ALL
SELECT {", ".join(LINE_COLUMNS)}, NULL
FROM silver_lines ANTI JOIN deciding ON {null_safe_join_condition("silver_lines", "deciding", *LINE_KEY)}
"""

CONTROL_TOTALS = f"count(*) AS line_count, count(DISTINCT order_id) AS order_count, {money('sales')} AS revenue"

_IN_PERIOD = "order_date BETWEEN DATE '2024-06-01' AND DATE '2024-12-31'"

RELOADED_DAYS_SQL = f"""
WITH all_loads AS (SELECT * FROM bronze_lines),
     first_build AS (
         WITH bronze_lines AS (FROM all_loads WHERE epoch(ingestion_timestamp) < epoch(DATE '2024-07-01'))
         {SILVER_TRANSFORM_SQL}
     ),
     reloaded AS (WITH bronze_lines AS (FROM all_loads WHERE {_IN_PERIOD}) {SILVER_TRANSFORM_SQL})
SELECT order_date, {CONTROL_TOTALS}, {_IN_PERIOD} AS is_reloaded
FROM (SELECT * FROM first_build WHERE NOT {_IN_PERIOD} UNION ALL SELECT * FROM reloaded)
GROUP BY order_date
"""

CATEGORIES_AFTER_CHANGES_SQL = f"""
SELECT department_name, category_name, {SUPPLIER_MEASURES}
FROM ({MERGED_LINES_SQL})
GROUP BY department_name, category_name
"""

_REGION_COUNTS = f"market, order_region, count(DISTINCT order_id) AS orders, {count_orders_with_status(LATE)} AS late"

RESTATEMENT_DIFF_SQL = f"""
WITH published AS (SELECT {_REGION_COUNTS} FROM silver_lines GROUP BY market, order_region),
     restated AS (SELECT {_REGION_COUNTS} FROM ({MERGED_LINES_SQL}) GROUP BY market, order_region)
SELECT coalesce(published.market, restated.market) AS market,
       coalesce(published.order_region, restated.order_region) AS order_region,
       coalesce(published.orders, 0) AS orders_before, coalesce(restated.orders, 0) AS orders_after,
       coalesce(published.late, 0) AS late_before, coalesce(restated.late, 0) AS late_after,
       100 * published.late / published.orders AS rate_before_pct,
       100 * restated.late / restated.orders AS rate_after_pct,
       CASE WHEN published.orders IS NULL THEN 'added'
            WHEN restated.orders IS NULL THEN 'removed'
            WHEN published.orders = restated.orders AND published.late = restated.late THEN 'same'
            ELSE 'changed' END AS change_kind
FROM published FULL JOIN restated ON {null_safe_join_condition("published", "restated", "market", "order_region")}
"""

STATUS_HISTORY_SQL = f"""
WITH instants AS (
         SELECT * FROM line_changes
         QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id, changed_at
                                    ORDER BY change_id DESC) = 1
     ),
     turns AS (
         SELECT * FROM instants
         WINDOW in_order AS (PARTITION BY order_id, order_item_id ORDER BY changed_at)
         QUALIFY is_deletion OR lag(is_deletion, 1, true) OVER in_order
              OR order_status IS DISTINCT FROM lag(order_status) OVER in_order
              OR delivery_status IS DISTINCT FROM lag(delivery_status) OVER in_order
     ),
     periods AS (
         SELECT *, lead(changed_at) OVER (PARTITION BY order_id, order_item_id ORDER BY changed_at)
                   AS valid_to
         FROM turns
     )
SELECT order_id, order_item_id, {row_number("changed_at", "order_id, order_item_id")} AS version_no,
       order_status, delivery_status, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM periods
WHERE NOT is_deletion
"""

ERASURE_AUDIT_SQL = """
WITH requested AS (SELECT customer_id FROM erasure_requests),
     layers AS (
         SELECT 'bronze' AS layer_name, order_date, customer_id, order_customer_id FROM bronze_lines
         UNION ALL
         SELECT 'silver', order_date, customer_id, order_customer_id FROM silver_lines
     )
SELECT layer_name, order_date, count(*) AS rows_before, count(*) FILTER (is_erased) AS rows_erased,
       count(*) FILTER (is_erased IS NOT TRUE) AS rows_after
FROM (SELECT *, customer_id IN (FROM requested) OR order_customer_id IN (FROM requested) AS is_erased
      FROM layers)
GROUP BY layer_name, order_date
"""

SHARED_LINES_SQL = """
SELECT order_id, order_item_id, sha256('demo-salt:' || customer_id) AS customer_token,
       CASE WHEN length(customer_zipcode) >= 3
                 AND count(DISTINCT customer_id) OVER (PARTITION BY left(customer_zipcode, 3)) >= 5
            THEN left(customer_zipcode, 3) END AS zip_area,
       customer_segment, order_date, market, shipping_mode, delivery_status, product_name,
       order_item_quantity, sales
FROM silver_lines
"""
