"""DuckDB reference SQL defining the expected results of the customer queries on the dataset's tables."""

from waybill.customers.profiles import ATTRIBUTES
from waybill.functions.sql import money

_LAST_VALUES = ", ".join(
    f"last({name} ORDER BY order_date, order_id, order_item_id NULLS FIRST) FILTER ({name} IS NOT NULL)"
    f" AS {name}"
    for name in ATTRIBUTES
)

CURRENT_RECORDS = f"""
SELECT customer_id, {_LAST_VALUES}, count(DISTINCT silver_lines.customer_zipcode) AS zipcode_count,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(DISTINCT order_id) AS order_count
FROM silver_lines
GROUP BY customer_id
"""

RECENCY_FREQUENCY_REVENUE = f"""
SELECT customer_id, CAST(max(max(order_date)) OVER () - max(order_date) AS INTEGER) AS recency_days,
       count(DISTINCT order_id) AS order_count, {money("sales")} AS revenue
FROM silver_lines
GROUP BY customer_id
"""

VALUE_SCORES = f"""
SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER)
       AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS INTEGER)
       AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INTEGER) AS revenue_score
FROM ({RECENCY_FREQUENCY_REVENUE})
"""

COHORT_RETENTION = f"""
WITH lines AS (
    SELECT *, CAST(date_trunc('month', min(order_date) OVER (PARTITION BY customer_id)) AS DATE)
              AS cohort_month
    FROM silver_lines
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, order_date) AS INTEGER) AS month_offset,
       cohort_size, count(DISTINCT customer_id) AS active_customers,
       100 * active_customers / cohort_size AS retention_pct, {money("sales")} AS revenue
FROM lines
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM lines GROUP BY cohort_month)
     USING (cohort_month)
GROUP BY cohort_month, month_offset, cohort_size
"""

IDENTITY_CLUSTERS = """
WITH RECURSIVE accounts AS (
         SELECT DISTINCT customer_id, lower(trim(customer_email, ' ')) AS email,
                lower(trim(customer_street, ' ')) AS street, lower(trim(customer_zipcode, ' ')) AS zipcode
         FROM bronze_lines
         WHERE customer_id IS NOT NULL
     ),
     links AS (
         SELECT a.customer_id AS one, b.customer_id AS other
         FROM accounts AS a JOIN accounts AS b USING (email)
         WHERE contains(email, '@')
         UNION
         SELECT a.customer_id, b.customer_id
         FROM accounts AS a JOIN accounts AS b USING (street, zipcode)
         WHERE street <> '' AND zipcode <> ''
     ),
     reachable AS (
         SELECT customer_id, customer_id AS one FROM accounts
         UNION
         SELECT customer_id, other FROM reachable JOIN links USING (one)
     )
SELECT customer_id, min(one) AS cluster_id, count(DISTINCT one) AS cluster_size
FROM reachable
GROUP BY customer_id
"""
