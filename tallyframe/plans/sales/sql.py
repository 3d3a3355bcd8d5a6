"""Reference SQL for the sales reports."""

from tallyframe.plans.sql_terms import divide_half_away, month, percent

SALES = """(
    SELECT o.*, i.product_id, i.quantity, i.quantity * i.unit_price::DECIMAL(24,2) AS amount
    FROM shop_orders o JOIN order_items i USING (order_id)
    WHERE o.status = 'completed'
)"""

PROFIT = "sum(amount - quantity * cost_price::DECIMAL(24,2))"

MONTHLY_REVENUE = f"""
SELECT {month("order_date")} AS month, count(DISTINCT order_id) AS total_orders,
       sum(amount)::DOUBLE AS gross_revenue,
       {divide_half_away("sum(amount)", "count(DISTINCT order_id)", 2)} AS avg_order_value
FROM {SALES} GROUP BY 1
"""

REVENUE_GROWTH = f"""
SELECT month, revenue::DOUBLE AS revenue, previous::DOUBLE AS prev_month_revenue, mom_growth_pct,
       CASE WHEN mom_growth_pct >= 0 THEN 'up' WHEN mom_growth_pct < 0 THEN 'down' END AS direction
FROM (
    SELECT *, {percent("revenue - previous", "previous")} AS mom_growth_pct
    FROM (
        SELECT *, lag(revenue) OVER (ORDER BY month) AS previous
        FROM (SELECT {month("order_date")} AS month, sum(amount) AS revenue FROM {SALES} GROUP BY 1)
    )
)
"""

CATEGORY_REVENUE = f"""
SELECT category_name, count(DISTINCT order_id) AS orders, sum(amount)::DOUBLE AS category_revenue,
       {PROFIT}::DOUBLE AS gross_profit,
       {percent("sum(amount)", "sum(sum(amount)) OVER ()")} AS revenue_pct
FROM {SALES} JOIN products USING (product_id) GROUP BY 1
"""

TOP_SKUS = f"""
SELECT product_id, sku, product_name, category_name, sum(quantity)::BIGINT AS units_sold,
       sum(amount)::DOUBLE AS total_revenue, {PROFIT}::DOUBLE AS gross_profit,
       {percent(PROFIT, "sum(amount)")} AS margin_pct
FROM {SALES} JOIN products USING (product_id)
GROUP BY 1, 2, 3, 4 ORDER BY sum(amount) DESC, product_id LIMIT 10
"""

REGION_REVENUE = f"""
SELECT region_name, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers, sum(amount)::DOUBLE AS total_revenue,
       {divide_half_away("sum(amount)", "count(DISTINCT order_id)", 2)} AS avg_order_value
FROM {SALES} JOIN shop_customers USING (customer_id) GROUP BY 1
"""

REFUND_RATE = f"""
SELECT category_name, total_orders, lines AS refunded_orders,
       {percent("lines", "total_orders")} AS refund_rate_pct, refunds AS refunded_distinct_orders,
       {percent("refunds", "total_orders")} AS order_refund_rate_pct,
       coalesce(amount, 0)::DOUBLE AS refunded_revenue
FROM (
    SELECT category_name, count(DISTINCT order_id) AS total_orders,
           count(*) FILTER (status = 'refunded') AS lines,
           count(DISTINCT order_id) FILTER (status = 'refunded') AS refunds,
           sum(quantity * i.unit_price) FILTER (status = 'refunded') AS amount
    FROM order_items i JOIN shop_orders USING (order_id) JOIN products USING (product_id)
    GROUP BY 1
)
"""

REPEAT_PURCHASE_RATE = f"""
SELECT count(*) AS total_customers, count(*) FILTER (placed >= 2) AS repeat_customers,
       {percent("count(*) FILTER (placed >= 2)", "count(*)")} AS repeat_rate_pct,
       {divide_half_away("sum(placed)", "count(*)", 2)} AS avg_orders_per_customer
FROM (SELECT count(*) AS placed FROM shop_orders WHERE status = 'completed' GROUP BY customer_id)
"""

CUSTOMER_LIFETIME_VALUE = f"""
SELECT customer_id, full_name, region_name, registered_at AS first_registered,
       count(DISTINCT order_id) AS total_orders, sum(amount)::DOUBLE AS lifetime_revenue,
       min(order_date) AS first_order, max(order_date) AS last_order,
       (max(order_date) - min(order_date))::INT AS days_active
FROM {SALES} JOIN shop_customers USING (customer_id) GROUP BY 1, 2, 3, 4
"""

CUSTOMER_COHORT_RETENTION = f"""
WITH placed AS (
    SELECT customer_id, order_date, min(order_date) OVER (PARTITION BY customer_id) AS first_order
    FROM shop_orders WHERE status = 'completed'
), cohorts AS (
    SELECT {month("first_order")} AS cohort_month, count(DISTINCT customer_id) AS cohort_size
    FROM placed GROUP BY 1
), activity AS (
    SELECT {month("first_order")} AS cohort_month,
           date_diff('month', first_order, order_date)::INT AS month_offset,
           count(DISTINCT customer_id) AS active_customers
    FROM placed GROUP BY 1, 2
)
SELECT *, {percent("active_customers", "cohort_size")} AS retention_pct
FROM activity JOIN cohorts USING (cohort_month)
"""

REORDER_ALERTS = f"""
SELECT product_id, sku, product_name, category_name, stock_on_hand, threshold AS reorder_point,
       {divide_half_away("units", "90", 2)} AS avg_daily_units,
       {divide_half_away("stock_on_hand::BIGINT * 90", "units", 0)}::BIGINT AS days_of_stock,
       CASE WHEN stock_on_hand <= threshold THEN '⚠ REORDER NOW'
            WHEN units > 0 AND stock_on_hand::BIGINT * 90 <= 14 * units THEN '⚡ LOW — MONITOR'
            ELSE 'OK' END AS stock_status
FROM (
    SELECT *, coalesce(reorder_point, 20) AS threshold, (
        SELECT coalesce(sum(quantity), 0) FROM {SALES} s
        WHERE s.product_id = p.product_id AND order_date >= DATE '2024-04-01'
    ) AS units
    FROM products p WHERE stock_on_hand IS NOT NULL
)
"""

SLOW_MOVERS = f"""
SELECT product_id,
       row_number() OVER (
           ORDER BY coalesce(units, 0), stock_on_hand DESC NULLS LAST, product_id
       )::INT AS slow_rank,
       sku, product_name, category_name, coalesce(units, 0)::BIGINT AS units_sold, stock_on_hand,
       (stock_on_hand * cost_price::DECIMAL(24,2))::DOUBLE AS stock_value, last_sold
FROM products LEFT JOIN (
    SELECT product_id, sum(quantity) AS units, max(order_date) AS last_sold FROM {SALES} GROUP BY 1
) USING (product_id)
QUALIFY slow_rank <= 10
"""

MOVING_DAILY_DEMAND = f"""
WITH days AS (
    SELECT product_id, order_date, sum(quantity)::BIGINT AS units FROM {SALES} GROUP BY 1, 2
)
SELECT d.*, sum(e.units)::BIGINT AS units_90d,
       {divide_half_away("sum(e.units)", "90", 2)} AS avg_daily_units
FROM days d
JOIN days e ON e.product_id = d.product_id AND d.order_date - e.order_date BETWEEN 0 AND 89
GROUP BY 1, 2, 3
"""

STOCKOUT_LOST_REVENUE = f"""
WITH moves AS (
    SELECT product_id, loaded_at, order_date, sum(quantity) AS units
    FROM {SALES} JOIN products USING (product_id)
    WHERE last_updated IS NULL OR last_updated < loaded_at GROUP BY ALL
), levels AS (
    SELECT product_id, sku, product_name, category_name, last_updated,
           (stock_on_hand - coalesce(sum(units), 0))::BIGINT AS stock_left,
           last(units ORDER BY loaded_at, order_date) FILTER (units > 0) AS last_units,
           max(loaded_at) FILTER (units > 0) AS last_sale
    FROM products LEFT JOIN moves USING (product_id) WHERE stock_on_hand IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5, stock_on_hand
), outages AS (
    SELECT * EXCLUDE (last_updated, last_units, last_sale),
           CASE WHEN stock_left > 0 THEN 'in stock' WHEN last_units <= -stock_left
                THEN 'unconfirmed' ELSE 'out of stock' END AS stock_status,
           if(stock_status = 'out of stock', coalesce(last_sale, last_updated)::DATE, NULL)
               AS out_since,
           greatest(DATE '2024-06-30' - out_since, 0)::INT AS days_out
    FROM levels
), demand AS (
    SELECT o.*,
           greatest(sum(quantity) FILTER (out_since - order_date BETWEEN 0 AND 89), 0) AS units,
           greatest(sum(amount) FILTER (out_since - order_date BETWEEN 0 AND 89), 0) AS revenue
    FROM outages o LEFT JOIN {SALES} USING (product_id) GROUP BY ALL
)
SELECT * EXCLUDE (units, revenue), {divide_half_away("units * days_out", "90", 2)} AS lost_units,
       {divide_half_away("revenue * days_out", "90", 2)} AS lost_revenue
FROM demand
"""

EXACT_UNIQUE_CUSTOMERS = f"""
SELECT region_name, month, count(*) AS orders, count(DISTINCT customer_id) AS unique_customers
FROM (SELECT *, {month("order_date")} AS month FROM shop_orders WHERE status = 'completed')
JOIN shop_customers USING (customer_id) GROUP BY CUBE (region_name, month)
"""

LINES_PER_PRODUCT = "SELECT product_id, count(*) AS lines FROM order_items GROUP BY 1"

STOCK_LEDGER = f"""
WITH moves AS (
    SELECT product_id, logged_at AS moment, kind, entry_id, units FROM stock_log
    WHERE kind IN ('count', 'delivery') AND units IS NOT NULL
    UNION ALL SELECT product_id, loaded_at, 'sale', NULL, -quantity::INT FROM {SALES}
), numbered AS (
    SELECT *, row_number() OVER in_turn AS turn,
           count(*) FILTER (kind = 'count') OVER in_turn AS era
    FROM moves SEMI JOIN products USING (product_id) WHERE moment < DATE '2024-07-01'
    WINDOW in_turn AS (PARTITION BY product_id ORDER BY moment, kind = 'count', entry_id)
), levels AS (
    SELECT *, sum(units) OVER (PARTITION BY product_id, era ORDER BY turn) AS stock
    FROM numbered WHERE era > 0
), changes AS (
    SELECT *, date_trunc('month', moment) AS first_day,
           stock - lag(stock) OVER (PARTITION BY product_id ORDER BY turn) AS change
    FROM levels
), calendar AS (
    SELECT product_id, arg_min(units, turn) AS initial,
           unnest(generate_series(min(first_day), TIMESTAMP '2024-06-01', INTERVAL 1 MONTH))
               AS first_day
    FROM changes GROUP BY 1
), months AS (
    SELECT product_id, first_day, initial, coalesce(sum(change), 0) AS net,
           coalesce(sum(units) FILTER (kind = 'delivery'), 0)::BIGINT AS delivered,
           coalesce(-sum(units) FILTER (kind = 'sale'), 0)::BIGINT AS sold,
           coalesce(sum(change) FILTER (kind = 'count'), 0)::BIGINT AS count_adjustment
    FROM calendar LEFT JOIN changes USING (product_id, first_day) GROUP BY 1, 2, 3
)
SELECT product_id, {month("first_day")} AS month,
       (initial + sum(net) OVER so_far - net)::BIGINT AS opening_stock, delivered, sold,
       count_adjustment, (initial + sum(net) OVER so_far)::BIGINT AS closing_stock
FROM months WINDOW so_far AS (PARTITION BY product_id ORDER BY first_day)
"""
