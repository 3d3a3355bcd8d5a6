"""Reference SQL for the dashboard panels."""

from tallyframe.plans.sales.sql import (
    PROFIT,
    REFUND_RATE,
    REORDER_ALERTS,
    SALES,
    TOP_SKUS,
)
from tallyframe.plans.sql_terms import divide_half_away, month, percent

_REGIONAL_SALES = f"{SALES} JOIN shop_customers USING (customer_id)"

REGION_MONTH_TREND = f"""
SELECT region_name AS region, false AS is_total, {month("order_date")} AS month,
       sum(amount)::DOUBLE AS revenue, count(DISTINCT order_id) AS orders
FROM {_REGIONAL_SALES} GROUP BY 1, 3
UNION ALL
SELECT 'all', true, {month("order_date")}, sum(amount)::DOUBLE, count(DISTINCT order_id)
FROM {_REGIONAL_SALES} GROUP BY 3
"""

REGION_KPIS = f"""
SELECT region, is_total, amount::DOUBLE AS revenue, orders,
       {divide_half_away("amount", "orders", 2)} AS avg_order_value,
       '€ ' || rtrim(rtrim(format('{{:,.2f}}', amount::DOUBLE), '0'), '.') AS revenue_label,
       format('{{:,}}', orders) AS orders_label,
       '€ ' || printf('%.2f', avg_order_value) AS aov_label
FROM (
    SELECT region_name AS region, false AS is_total, sum(amount) AS amount,
           count(DISTINCT order_id) AS orders
    FROM {_REGIONAL_SALES} GROUP BY 1
    UNION ALL
    SELECT 'all', true, coalesce(sum(amount), 0), count(DISTINCT order_id) FROM {_REGIONAL_SALES}
)
"""

REGION_TOTALS = f"""
SELECT region_name AS region, sum(amount)::DOUBLE AS revenue, count(DISTINCT order_id) AS orders,
       {percent("sum(amount)", "sum(sum(amount)) OVER ()")} AS share_pct
FROM {_REGIONAL_SALES} GROUP BY 1
"""

GROWTH_DIRECTION = f"""
SELECT month, amount::DOUBLE AS revenue, previous::DOUBLE AS prev_month_revenue,
       {percent("amount - previous", "previous")} AS mom_growth_pct,
       CASE WHEN mom_growth_pct >= 0 THEN 'up' WHEN mom_growth_pct < 0 THEN 'down' END AS direction,
       printf(if(mom_growth_pct > 0, '+%.1f%%', '%.1f%%'), mom_growth_pct) AS growth_label
FROM (
    SELECT *, lag(amount) OVER (ORDER BY month) AS previous
    FROM (
        SELECT {month("order_date")} AS month, sum(amount) AS amount
        FROM {_REGIONAL_SALES} GROUP BY 1
    )
)
"""

KPI_PERIOD_COMPARISON = f"""
WITH periods(is_current, first_day, last_day) AS (
    VALUES (true, DATE '2024-01-01', DATE '2024-06-30'),
           (false, DATE '2023-07-03', DATE '2023-12-31')
), totals AS (
    SELECT * FROM periods, LATERAL (
        SELECT coalesce(sum(amount), 0) AS revenue, count(DISTINCT order_id) AS sold
        FROM {SALES} WHERE order_date BETWEEN first_day AND last_day
    ), LATERAL (
        SELECT count(*) AS buyers, count(*) FILTER (placed > 1) AS repeaters
        FROM (
            SELECT count(*) AS placed FROM shop_orders
            WHERE status = 'completed' AND order_date BETWEEN first_day AND last_day
            GROUP BY customer_id
        )
    )
), fractions AS (
    SELECT is_current, 'revenue' AS kpi, revenue AS n, 1 AS d FROM totals
    UNION ALL SELECT is_current, 'orders', sold, 1 FROM totals
    UNION ALL SELECT is_current, 'avg_order_value', revenue, sold FROM totals
    UNION ALL SELECT is_current, 'repeat_rate', repeaters, buyers FROM totals
)
SELECT kpi,
       if(kpi = 'repeat_rate', {percent("c.n", "c.d")}, {divide_half_away("c.n", "c.d", 2)})
           AS current_value,
       if(kpi = 'repeat_rate', {percent("p.n", "p.d")}, {divide_half_away("p.n", "p.d", 2)})
           AS prior_value,
       {percent("c.n * p.d - p.n * c.d", "c.d * if(kpi = 'repeat_rate', p.d, p.n)")} AS delta
FROM fractions c JOIN fractions p USING (kpi) WHERE c.is_current AND NOT p.is_current
"""

CATEGORY_SCORECARD = f"""
SELECT category_name, sum(amount)::DOUBLE AS revenue,
       {percent("sum(amount)", "sum(sum(amount)) OVER ()")} AS share_pct,
       {percent(PROFIT, "sum(amount)", 0)} AS margin_pct, refund_rate_pct AS refund_pct
FROM {SALES} JOIN products USING (product_id) JOIN ({REFUND_RATE}) USING (category_name)
GROUP BY category_name, refund_rate_pct
"""

CATEGORY_MIX = f"""
SELECT category_name, row_number() OVER best AS revenue_rank, amount::DOUBLE AS revenue,
       {percent("amount", "sum(amount) OVER ()")} AS share_pct,
       {percent("sum(amount) OVER best", "sum(amount) OVER ()")} AS cumulative_share_pct
FROM (
    SELECT category_name, sum(amount) AS amount
    FROM {SALES} JOIN products USING (product_id) GROUP BY 1
)
WINDOW best AS (ORDER BY amount DESC, category_name)
"""

SKU_LEADERBOARD = f"""
SELECT product_id, row_number() OVER (ORDER BY total_revenue DESC, product_id)::INT AS revenue_rank,
       product_name, total_revenue AS revenue, {percent("profit", "amount", 0)} AS margin_pct,
       {percent("amount", "max(amount) OVER ()", 0)} AS pct_of_leader
FROM (
    SELECT *, total_revenue::DECIMAL(24,2) AS amount, gross_profit::DECIMAL(24,2) AS profit
    FROM ({TOP_SKUS})
)
QUALIFY revenue_rank <= 6
"""

INVENTORY_STATUS_PANEL = f"""
SELECT product_id, sku, product_name,
       CASE stock_status WHEN '⚠ REORDER NOW' THEN 'alert' WHEN 'OK' THEN 'ok' ELSE 'warn' END
           AS status_code,
       CASE status_code WHEN 'alert' THEN '⚠ Reorder' WHEN 'warn' THEN '⚡ Low' ELSE 'OK' END
           AS status_label,
       stock_on_hand || ' / ' || reorder_point || ' rp' AS stock_label
FROM ({REORDER_ALERTS})
"""
