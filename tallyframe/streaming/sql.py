"""Batch SQL equivalents of each stream's result after all input has been processed."""

from tallyframe.plans.sales.sql import SALES
from tallyframe.plans.sql_terms import divide_half_even
from tallyframe.plans.support.sql import CLEAN_TICKETS

DAILY_SUPPORT_KPIS = f"""
SELECT created_date, channel, count(*) AS tickets, sum(fcr_flag)::BIGINT AS resolved_first,
       sum(sla_breach)::BIGINT AS breaches, avg(handle_time_min) AS avg_handle_time,
       avg(csat_score) AS avg_csat
FROM ({CLEAN_TICKETS}) GROUP BY 1, 2
"""

AGENT_SLA_ALERTS = f"""
WITH on_time AS (
    SELECT * FROM support_tickets WHERE agent IS NOT NULL AND exported_at::DATE - created_date <= 7
), spanned AS (
    SELECT *, date_trunc('week', created_date)::DATE - unnest([0, 7, 14, 21]) AS span_start
    FROM (WITH support_tickets AS (FROM on_time) {CLEAN_TICKETS})
)
SELECT agent, span_start, count(*) AS tickets, sum(sla_breach)::BIGINT AS breaches,
       {divide_half_even("100 * sum(sla_breach)", "count(*)", 1)} AS breach_pct
FROM spanned GROUP BY 1, 2 HAVING tickets >= 5 AND breach_pct > 35
"""

DAILY_REGION_REVENUE = f"""
SELECT region_name, order_date, sum(amount)::DOUBLE AS revenue, count(*) AS line_count,
       count(DISTINCT order_id) AS orders
FROM {SALES} JOIN shop_customers USING (customer_id) GROUP BY 1, 2
"""

STOCK_ALERTS = f"""
WITH levels AS (
    SELECT product_id, order_id, loaded_at AS alerted_at,
           (stock_on_hand - sum(quantity) OVER (
               PARTITION BY product_id ORDER BY loaded_at, order_id
           ))::BIGINT AS stock_after,
           coalesce(p.reorder_point, 20) AS reorder_point
    FROM {SALES} JOIN products p USING (product_id)
    WHERE stock_on_hand > coalesce(p.reorder_point, 20)
      AND (last_updated IS NULL OR last_updated < loaded_at)
)
SELECT * FROM levels WHERE stock_after <= reorder_point
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY alerted_at, order_id) = 1
"""
