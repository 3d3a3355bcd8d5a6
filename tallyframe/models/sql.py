"""Reference SQL for each model's output rows, excluding the prediction columns."""

from tallyframe.plans.sales.sql import SALES

STAFF_AT_CUT_OFF = """
SELECT emp_id,
       coalesce(bool_or(sep_type = 'voluntary' AND sep_date <= '2024-06-30'), false)::INT
           AS left_voluntarily
FROM employees LEFT JOIN separations USING (emp_id) WHERE hire_date < '2023-07-01'
GROUP BY 1 HAVING count(*) FILTER (sep_date < '2023-07-01') = 0
"""

BUYERS_AT_CUT_OFF = """
SELECT customer_id, min(ago) FILTER (ago > 0) AS recency_days,
       bool_or(ago BETWEEN -90 AND 0)::INT AS bought_again
FROM (SELECT *, (DATE '2024-04-01' - order_date)::INT AS ago FROM shop_orders)
WHERE status = 'completed' GROUP BY 1 HAVING max(ago) > 0
"""

BASELINE_AND_ACTUAL_DEMAND = f"""
SELECT product_id,
       coalesce(sum(quantity) FILTER (ago BETWEEN 1 AND 90), 0) * 14 / 90 AS baseline_units,
       coalesce(sum(quantity) FILTER (ago BETWEEN -13 AND 0), 0)::BIGINT AS actual_units
FROM products LEFT JOIN (SELECT *, DATE '2024-06-17' - order_date AS ago FROM {SALES})
USING (product_id) GROUP BY 1
"""

BUYER_MEASURES = f"""
SELECT customer_id, (DATE '2024-06-30' - max(order_date))::INT AS recency_days,
       count(DISTINCT order_id) AS orders, sum(amount)::DOUBLE AS revenue
FROM {SALES} WHERE order_date <= '2024-06-30' GROUP BY 1
"""

NEW_PROJECTS = """
WITH projects AS (
    SELECT project_id, max(budget) AS allowed, min(spend_date) AS started FROM cost_lines GROUP BY 1
)
SELECT project_id,
       coalesce(sum(base_estimate) FILTER (spend_date < started + 28), 0) / allowed AS early_share,
       (coalesce(sum(base_estimate) FILTER (spend_date IS NOT NULL), 0) > allowed)::INT AS overran
FROM cost_lines JOIN projects USING (project_id)
WHERE allowed > 0 AND started BETWEEN '2023-07-01' AND '2023-12-31' GROUP BY project_id, allowed
"""
