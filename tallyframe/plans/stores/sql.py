"""SQL implementations of the store reports."""

from tallyframe.plans.sql_terms import divide_half_away, percent

_MIX = """(
    SELECT plan_id, coalesce(lower(trim(category, ' ')), 'unknown') AS category,
           coalesce(lower(trim(source, ' ')), 'unknown') AS source,
           coalesce(sum(monthly_units * unit_price::DECIMAL(24,2)), 0) AS sales,
           coalesce(sum(monthly_units * unit_cost::DECIMAL(24,2)), 0) AS goods,
           coalesce(sum(monthly_units * unit_freight::DECIMAL(24,2)), 0) AS freight,
           sales - goods - freight AS earned
    FROM store_plan_lines JOIN store_plans USING (plan_id) GROUP BY 1, 2, 3
)"""

STORE_PRODUCT_MIX = f"""
WITH categories AS (
    SELECT plan_id, category, sum(sales) AS whole, sum(earned) AS part
    FROM {_MIX} GROUP BY 1, 2 HAVING whole > 0
), totals AS (SELECT plan_id, sum(sales) AS total FROM {_MIX} GROUP BY 1)
SELECT plan_id, category, source, sales::DOUBLE AS revenue, goods::DOUBLE AS goods_cost,
       freight::DOUBLE AS freight_cost, earned::DOUBLE AS gross_profit,
       {percent("earned", "greatest(sales, 0)")} AS margin_pct,
       {percent("part", "whole")} AS category_margin_pct,
       {percent("sales", "greatest(total, 0)")} AS revenue_share_pct,
       whole IS NOT NULL AND NOT EXISTS (
           FROM categories o WHERE o.plan_id = c.plan_id AND o.part * c.whole > c.part * o.whole
       ) AS best_category
FROM {_MIX} JOIN totals USING (plan_id) LEFT JOIN categories c USING (plan_id, category)
"""

STORE_BREAK_EVEN = f"""
WITH stores AS (
    SELECT plan_id, ramp_pct, coalesce(startup_cost, 0) AS startup, coalesce(capital, 0) AS cash,
           coalesce(monthly_fixed_cost, 0) AS fixed,
           coalesce(sum(sales), 0) AS full_sales, coalesce(sum(earned), 0) AS full_margin
    FROM store_plans LEFT JOIN {_MIX} USING (plan_id) GROUP BY ALL
), months AS (
    SELECT *, factor * coalesce(ramp_pct[n], 100) * 0.01 AS level,
           level * full_margin - fixed AS result
    FROM stores, range(1, 37) m(n),
         (VALUES ('optimistic', 1.2), ('base', 1.0), ('pessimistic', 0.8)) s(scenario, factor)
), running AS (
    SELECT *, sum(result) OVER (PARTITION BY plan_id, scenario ORDER BY n) - startup AS so_far
    FROM months
)
SELECT plan_id, scenario, n::INT AS month_no, round(level * full_sales, 2)::DOUBLE AS revenue,
       round(result, 2)::DOUBLE AS profit, round(so_far, 2)::DOUBLE AS cumulative_profit,
       round(so_far + cash, 2)::DOUBLE AS cash_position,
       (min(n) FILTER (result >= 0) OVER course)::INT AS break_even_month,
       (min(n) FILTER (so_far >= 0) OVER course)::INT AS payback_month,
       round(greatest(0, startup, max(-so_far) OVER course), 2)::DOUBLE AS capital_needed,
       if(full_sales > 0 AND full_margin > 0,
          {divide_half_away("fixed * full_sales", "30 * full_margin", 2)}, NULL) AS daily_target
FROM running WINDOW course AS (PARTITION BY plan_id, scenario)
"""
