"""DuckDB reference SQL defining the expected results of this package's queries on the dataset tables."""

from waybill.functions.sql import (
    IS_LATE,
    money,
    count_orders_with_status,
    row_number,
    null_safe_join_condition,
)
from waybill.plans.sql import DELIVERY_MEASURES
from waybill.schema import EARLY, LATE, ON_TIME

_ORDER_COUNTS = f"count(DISTINCT order_id) AS total_orders, {count_orders_with_status(LATE)} AS late_orders"
_LATE_RATE = "100 * late_orders / total_orders AS late_rate_pct"

PERFORMANCE_IN_PERIOD = f"""
SELECT market, order_region, {DELIVERY_MEASURES}
FROM silver_lines
WHERE order_date BETWEEN DATE '2024-10-01' AND DATE '2024-12-31'
GROUP BY market, order_region
"""

EXACT_MODE_SUMMARY = f"""
SELECT shipping_mode, {_ORDER_COUNTS}, {_LATE_RATE},
       avg(days_shipping_real) AS avg_days_real, avg(days_shipping_scheduled) AS avg_days_scheduled,
       count(DISTINCT (order_id, market)) AS summed_orders, summed_orders - total_orders AS overcount
FROM silver_lines
GROUP BY shipping_mode
"""

DELIVERY_CUBE = f"""
SELECT CAST(grouping(market, shipping_mode, customer_segment) AS INTEGER) AS rollup_level,
       market, shipping_mode, customer_segment, count(*) AS line_count,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS total_customers,
       {count_orders_with_status(LATE)} AS late_orders, {_LATE_RATE}
FROM silver_lines
GROUP BY CUBE (market, shipping_mode, customer_segment)
HAVING count(*) > 0
"""

SHIPPING_DAY_PERCENTILES = """
SELECT shipping_mode, market, order_region, len(days) AS line_count,
       days[(50 * line_count + 99) // 100] AS p50_days, days[(90 * line_count + 99) // 100] AS p90_days,
       days[(95 * line_count + 99) // 100] AS p95_days, days[(99 * line_count + 99) // 100] AS p99_days,
       days[-1] AS max_days, within_schedule_pct
FROM (
    SELECT shipping_mode, market, order_region, list_sort(list(days_shipping_real)) AS days,
           100 * avg(CAST(days_shipping_real <= days_shipping_scheduled AS INTEGER)) AS within_schedule_pct
    FROM silver_lines
    WHERE days_shipping_real IS NOT NULL
    GROUP BY shipping_mode, market, order_region
)
"""

WORST_DESTINATIONS = f"""
WITH cities AS (
    SELECT market, lower(trim(order_country, ' ')) AS country, lower(trim(order_city, ' ')) AS city,
           {_ORDER_COUNTS},
           (late_orders + 1.96 * 1.96 / 2
            - 1.96 * sqrt(late_orders * (total_orders - late_orders) / total_orders + 1.96 * 1.96 / 4))
           / (total_orders + 1.96 * 1.96) AS late_rate_floor
    FROM silver_lines
    WHERE country <> '' AND city <> ''
    GROUP BY market, country, city
    HAVING late_orders > 0
)
SELECT market, {row_number("late_rate_floor DESC, country, city", "market")} AS sort_position,
       country, city, total_orders, late_orders, late_rate_floor
FROM cities
QUALIFY sort_position <= 10
"""

MONTHLY_TREND = f"""
WITH months AS (
    SELECT market, order_region, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
           {_ORDER_COUNTS}, {_LATE_RATE},
           avg(CAST(days_shipping_real AS BIGINT) - days_shipping_scheduled) AS avg_delay_days
    FROM silver_lines
    GROUP BY market, order_region, order_month
)
SELECT months.*, month_ago.late_rate_pct AS prior_month_rate_pct,
       year_ago.late_rate_pct AS prior_year_rate_pct
FROM months
LEFT JOIN months AS month_ago ON {null_safe_join_condition("months", "month_ago", "market", "order_region")}
     AND month_ago.order_month = months.order_month - INTERVAL 1 MONTH
LEFT JOIN months AS year_ago ON {null_safe_join_condition("months", "year_ago", "market", "order_region")}
     AND year_ago.order_month = months.order_month - INTERVAL 12 MONTH
"""

LATE_RATE_ANOMALIES = f"""
WITH weeks AS (
         SELECT market, order_region, CAST(date_trunc('week', order_date) AS DATE) AS week_start,
                {_ORDER_COUNTS}
         FROM silver_lines
         GROUP BY market, order_region, week_start
     ),
     baselines AS (
         SELECT weeks.*, sum(past.late_orders) / sum(past.total_orders) AS baseline_rate
         FROM weeks
         LEFT JOIN weeks AS past ON {null_safe_join_condition("weeks", "past", "market", "order_region")}
              AND weeks.week_start - past.week_start BETWEEN 7 AND 56
         GROUP BY ALL
     )
SELECT *,
       CASE WHEN baseline_rate NOT IN (0, 1)
            THEN round((late_orders - total_orders * baseline_rate)
                       / sqrt(total_orders * baseline_rate * (1 - baseline_rate)), 6) END AS z_score,
       coalesce(z_score >= 3, false) AS is_anomaly
FROM baselines
"""

ROLLING_LATE_RATE = f"""
SELECT days.market, days.order_date, count(DISTINCT order_id) AS orders_28d,
       count(DISTINCT customer_id) AS customers_28d, {count_orders_with_status(LATE)} AS late_orders_28d,
       100 * late_orders_28d / orders_28d AS late_rate_pct
FROM (SELECT DISTINCT market, order_date FROM silver_lines) AS days
JOIN silver_lines AS lines ON {null_safe_join_condition("days", "lines", "market")}
     AND lines.order_date BETWEEN days.order_date - 27 AND days.order_date
GROUP BY days.market, days.order_date
"""

OPEN_BACKLOG = f"""
WITH lines AS (SELECT * FROM silver_lines WHERE shipping_date >= order_date),
     days AS (
         SELECT market, CAST(unnest(generate_series(min(order_date), max(shipping_date), INTERVAL 1 DAY))
                             AS DATE) AS calendar_day
         FROM lines
         GROUP BY market
     )
SELECT days.market, calendar_day,
       count(*) FILTER (order_date = calendar_day) AS ordered_lines,
       count(*) FILTER (shipping_date = calendar_day) AS shipped_lines,
       count(*) FILTER (shipping_date > calendar_day) AS open_lines,
       count(*) FILTER (shipping_date > calendar_day AND calendar_day - order_date >= days_shipping_scheduled)
       AS overdue_lines
FROM days
LEFT JOIN lines ON {null_safe_join_condition("days", "lines", "market")} AND calendar_day BETWEEN order_date AND shipping_date
GROUP BY days.market, calendar_day
"""

LATENESS_ASSOCIATIONS = f"""
WITH observations AS (
         SELECT unnest(['market', 'order_region', 'order_country', 'shipping_mode', 'order_type',
                        'customer_segment', 'department_name', 'category_name', 'weekday', 'month_of_year'])
                AS attribute_name,
                unnest([market, order_region, order_country, shipping_mode, order_type, customer_segment,
                        department_name, category_name, dayname(order_date), monthname(order_date)]) AS label,
                {IS_LATE} AS is_late
         FROM silver_lines
         WHERE delivery_status IN {(LATE, ON_TIME, EARLY)}
     ),
     labels AS (
         SELECT attribute_name, label, count(*) AS label_lines, count(*) FILTER (is_late) AS late_lines
         FROM observations
         GROUP BY attribute_name, label
     ),
     outcomes AS (
         SELECT attribute_name, is_late, count(*) AS outcome_lines,
                sum(count(*)) OVER (PARTITION BY attribute_name) AS all_lines
         FROM observations
         GROUP BY attribute_name, is_late
     ),
     cells AS (
         SELECT *, if(is_late, late_lines, label_lines - late_lines) AS observed,
                label_lines * outcome_lines / all_lines AS expected
         FROM labels JOIN outcomes USING (attribute_name)
     )
SELECT attribute_name, count(DISTINCT [label]) AS value_count,
       sum(CASE WHEN observed > 0 THEN observed / all_lines * log2(observed / expected) END)
       AS information_bits,
       sum(pow(observed - expected, 2) / expected) AS chi_square
FROM cells
GROUP BY attribute_name
"""

REORDERS_AFTER_DELIVERY = f"""
WITH purchases AS (
         SELECT customer_id, min(order_date) AS day, bool_or({IS_LATE}) AS was_late
         FROM silver_lines
         GROUP BY customer_id, order_id
     ),
     gaps AS (
         SELECT this.day, this.was_late, later.day - this.day AS gap
         FROM purchases AS this
         ASOF LEFT JOIN purchases AS later ON this.customer_id = later.customer_id AND this.day < later.day
     )
SELECT CAST(date_trunc('month', day) AS DATE) AS order_month, was_late, count(*) AS purchases,
       count(*) FILTER (gap <= 90) AS reordered, 100 * reordered / count(*) AS reorder_rate_pct,
       avg(gap) FILTER (gap <= 90) AS avg_gap_days
FROM gaps
WHERE day + 90 <= (SELECT max(order_date) FROM silver_lines)
GROUP BY order_month, was_late
"""

ORDER_FACTS = f"""
SELECT order_id, min(order_date) AS order_date, max(shipping_date) AS last_shipping_date,
       count(*) AS line_count, CAST(coalesce(sum(order_item_quantity), 0) AS BIGINT) AS units,
       {money("sales")} AS revenue, {money("order_profit_per_order")} AS profit,
       count(DISTINCT market) AS market_count, count(DISTINCT shipping_mode) AS mode_count,
       bool_or({IS_LATE}) AS is_late,
       count(*) FILTER (delivery_status IN {(ON_TIME, EARLY)}) = count(*) AS is_perfect
FROM silver_lines
GROUP BY order_id
"""

MODE_MIX_EFFECTS = f"""
WITH modes AS (
         SELECT market, CAST(date_trunc('month', order_date) AS DATE) AS order_month, shipping_mode,
                count(*) AS lines, count(*) FILTER ({IS_LATE}) AS late
         FROM silver_lines
         GROUP BY ALL
     ),
     months AS (
         SELECT market, order_month, sum(lines) AS lines, 100 * sum(late) / sum(lines) AS rate
         FROM modes
         GROUP BY market, order_month
     ),
     changes AS (
         SELECT new.market, new.order_month, new.rate AS late_lines_pct, old.rate AS prior_late_lines_pct,
                (SELECT coalesce(sum(50 * (b.late / b.lines - a.late / a.lines)
                                     * (b.lines / new.lines + a.lines / old.lines)), 0)
                 FROM modes AS a JOIN modes AS b ON {null_safe_join_condition("a", "b", "market", "shipping_mode")}
                 WHERE {null_safe_join_condition("a", "old", "market", "order_month")} AND b.order_month = new.order_month)
                AS rate_effect
         FROM months AS new
         JOIN months AS old ON {null_safe_join_condition("new", "old", "market")} AND new.order_month = old.order_month + INTERVAL 1 MONTH
     )
SELECT market, order_month, late_lines_pct, prior_late_lines_pct,
       late_lines_pct - prior_late_lines_pct - rate_effect AS mix_effect, rate_effect
FROM changes
"""
