"""DuckDB reference SQL defining the expected results of this package's queries on the dataset tables."""

from waybill.functions.sql import money_sum, money, row_number, null_safe_join_condition

TOP_PRODUCTS_SQL = f"""
WITH lines AS (
         SELECT *, CAST(year(order_date) AS INTEGER) AS order_year,
                count(product_name) OVER (PARTITION BY market, year(order_date), product_card_id, product_name)
                AS name_lines
         FROM silver_lines
         WHERE product_card_id IS NOT NULL
     ),
     products AS (
         SELECT market, order_year, product_card_id, {money_sum("sales")} AS amount,
                first(product_name ORDER BY name_lines DESC, product_name) AS product_name,
                CAST(coalesce(sum(order_item_quantity), 0) AS BIGINT) AS units,
                count(DISTINCT order_id) AS order_count
         FROM lines
         GROUP BY market, order_year, product_card_id
     )
SELECT market, order_year, {row_number("amount DESC, product_card_id", "market, order_year")} AS sort_position,
       product_card_id, product_name, CAST(amount AS DOUBLE) AS revenue, units, order_count,
       100 * revenue / nullif(sum(amount) OVER (PARTITION BY market, order_year), 0) AS revenue_share_pct
FROM products
QUALIFY sort_position <= 5
"""

CATEGORY_GROWTH_SQL = f"""
WITH months AS (
    SELECT department_name, category_name, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
           {money("sales")} AS revenue, {money("order_profit_per_order")} AS profit,
           CAST(sum({money_sum("sales")}) OVER (PARTITION BY department_name, category_name, year(order_month)
                                            ORDER BY order_month) AS DOUBLE) AS revenue_ytd
    FROM silver_lines
    GROUP BY department_name, category_name, order_month
)
SELECT months.*, year_ago.revenue AS prior_year_revenue,
       CASE WHEN year_ago.revenue > 0 THEN months.revenue / year_ago.revenue END AS growth_factor
FROM months
LEFT JOIN months AS year_ago ON {null_safe_join_condition("months", "year_ago", "department_name", "category_name")}
     AND year_ago.order_month = months.order_month - INTERVAL 12 MONTH
"""

ABC_CLASSES_SQL = f"""
WITH lines AS (SELECT *, date_trunc('week', order_date) AS week FROM silver_lines),
     weeks AS (SELECT unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS week FROM lines),
     products AS (
         SELECT product_card_id, {money_sum("sales")} AS amount
         FROM lines
         WHERE product_card_id IS NOT NULL
         GROUP BY product_card_id
     ),
     weekly AS (
         SELECT product_card_id, coalesce(sum(order_item_quantity), 0) AS units
         FROM (SELECT product_card_id, unnest((SELECT list(week) FROM weeks)) AS week FROM products)
         LEFT JOIN lines USING (product_card_id, week)
         GROUP BY product_card_id, week
     ),
     demand AS (
         SELECT product_card_id, avg(units) AS mean_weekly_units,
                CASE WHEN avg(units) > 0 THEN stddev_pop(units) / avg(units) END AS demand_variation
         FROM weekly
         GROUP BY product_card_id
     ),
     ranked AS (
         SELECT *, {row_number("amount DESC, product_card_id")} AS sort_position,
                sum(amount) OVER (ORDER BY amount DESC, product_card_id) - amount AS held_before,
                sum(greatest(amount, 0)) OVER () AS total
         FROM products
     )
SELECT product_card_id, sort_position, CAST(amount AS DOUBLE) AS revenue,
       CASE WHEN amount > 0 AND held_before < 0.8 * total THEN 'A'
            WHEN amount > 0 AND held_before < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class,
       mean_weekly_units, demand_variation
FROM ranked JOIN demand USING (product_card_id)
"""

DISCOUNT_BANDS_SQL = f"""
SELECT department_name,
       CASE WHEN order_item_discount_rate < 0 THEN 'unknown'
            WHEN order_item_discount_rate = 0 THEN 'none'
            WHEN order_item_discount_rate <= 0.05 THEN 'low'
            WHEN order_item_discount_rate <= 0.15 THEN 'medium'
            WHEN order_item_discount_rate <= 1 THEN 'high'
            ELSE 'unknown' END AS discount_band,
       count(*) AS line_count, count(*) FILTER (order_profit_per_order < 0) AS loss_lines,
       avg(order_item_quantity) AS avg_units, {money("sales")} AS revenue,
       {money("order_item_discount")} AS discount_given, {money("order_profit_per_order")} AS profit,
       100 * profit / nullif(revenue, 0) AS profit_margin_pct
FROM silver_lines
GROUP BY department_name, discount_band
"""

PRICE_HISTORY_SQL = f"""
WITH days AS (
         SELECT product_card_id, order_date, product_price,
                sum(count(*)) OVER (PARTITION BY product_card_id, order_date) AS lines
         FROM silver_lines
         WHERE product_card_id IS NOT NULL AND product_price IS NOT NULL
         GROUP BY product_card_id, order_date, product_price
         QUALIFY {row_number("count(*) DESC, product_price", "product_card_id, order_date")} = 1
     ),
     periods AS (
         SELECT product_card_id, product_price, min(order_date) AS valid_from, count(*) AS observed_days,
                CAST(sum(lines) AS BIGINT) AS line_count
         FROM (SELECT *, {row_number("order_date", "product_card_id")}
                         - {row_number("order_date", "product_card_id, product_price")} AS run
               FROM days)
         GROUP BY product_card_id, product_price, run
     )
SELECT product_card_id, {row_number("valid_from", "product_card_id")} AS period_no, product_price, valid_from,
       lead(valid_from) OVER (PARTITION BY product_card_id ORDER BY valid_from) AS valid_to,
       observed_days, line_count
FROM periods
"""

_BASKET_ITEMS_SQL = "SELECT DISTINCT order_id, product_card_id FROM silver_lines WHERE product_card_id IS NOT NULL"

PAIR_AFFINITY_SQL = f"""
WITH items AS (SELECT *, count(*) OVER (PARTITION BY product_card_id) AS orders FROM ({_BASKET_ITEMS_SQL}))
SELECT a.product_card_id AS product_a, b.product_card_id AS product_b, count(*) AS pair_orders,
       a.orders AS orders_a, b.orders AS orders_b,
       pair_orders / orders_a AS confidence_a_to_b, pair_orders / orders_b AS confidence_b_to_a,
       pair_orders * (SELECT count(DISTINCT order_id) FROM items) / (orders_a * orders_b) AS lift
FROM items AS a
JOIN items AS b ON a.order_id = b.order_id AND a.product_card_id < b.product_card_id
GROUP BY product_a, product_b, orders_a, orders_b
HAVING pair_orders >= 3
"""

FREQUENT_ITEMSETS_SQL = f"""
WITH RECURSIVE items AS ({_BASKET_ITEMS_SQL}),
     baskets AS (SELECT count(DISTINCT order_id) AS total FROM items),
     holders AS (
         SELECT DISTINCT order_id, CAST([] AS BIGINT[]) AS chosen FROM items
         UNION ALL
         SELECT order_id, list_append(chosen, product_card_id)
         FROM holders JOIN items USING (order_id)
         WHERE len(chosen) = 0 OR product_card_id > chosen[-1]
         QUALIFY count(*) OVER (PARTITION BY chosen, product_card_id)
                 >= (SELECT greatest(5, ceil(total / 1000)) FROM baskets)
     )
SELECT array_to_string(chosen, ',') AS product_set, CAST(len(chosen) AS INTEGER) AS set_size,
       count(*) AS order_count, order_count / (SELECT total FROM baskets) AS support
FROM holders
WHERE len(chosen) > 0
GROUP BY chosen
"""

CATEGORY_RETURNS_SQL = f"""
SELECT department_name, category_name, CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(coalesce(sum(order_item_quantity) FILTER (order_item_quantity > 0), 0) AS BIGINT) AS units_sold,
       CAST(coalesce(-sum(order_item_quantity) FILTER (order_item_quantity < 0), 0) AS BIGINT) AS units_returned,
       100 * units_returned / nullif(units_sold, 0) AS return_rate_pct,
       {money("CASE WHEN order_item_quantity < 0 THEN -sales END")} AS refunds
FROM silver_lines
GROUP BY department_name, category_name, order_year
"""
