"""Reference SQL for the project reports."""

from tallyframe.plans.sql_terms import percent

PROJECT_SCENARIO_COSTS = """
WITH scenarios(scenario, multiplier, contingency, waste) AS (
    VALUES ('optimistic', 0.92, 0.05, 0.03), ('base', 1.00, 0.10, 0.05),
           ('pessimistic', 1.15, 0.15, 0.08)
), lines AS (
    SELECT *, lower(trim(cost_type, ' ')) AS kind,
           coalesce(base_estimate, 0)::DECIMAL(24,2) AS estimate
    FROM cost_lines WHERE project_id IS NOT NULL
), totals AS (
    SELECT project_id, scenario, sum(estimate) AS base,
           sum(estimate * (1 + contingency) * if(kind = 'labour', multiplier, 1.00)) AS costs,
           sum(if(kind = 'materials', estimate * waste, 0)) AS wasted,
           coalesce(max(change_orders), 0) AS changes, max(budget) AS allowed,
           costs + wasted + changes AS total
    FROM lines, scenarios GROUP BY 1, 2
)
SELECT project_id, scenario, base::DOUBLE AS base_total, round(costs, 2)::DOUBLE AS scenario_cost,
       round(wasted, 2)::DOUBLE AS waste_allowance, changes::DOUBLE AS change_orders,
       round(total, 2)::DOUBLE AS grand_total, allowed::DOUBLE AS budget,
       round(allowed - total, 2)::DOUBLE AS headroom, allowed < total AS over_budget
FROM totals
"""

PROJECT_CUMULATIVE_SPEND = """
WITH lines AS (
    SELECT *, date_trunc('week', spend_date) AS monday FROM cost_lines WHERE project_id IS NOT NULL
), calendar AS (
    SELECT project_id, max(budget) AS allowed,
           unnest(generate_series(min(monday), max(monday), INTERVAL 7 DAY)) AS monday
    FROM lines GROUP BY 1
), weeks AS (
    SELECT project_id, monday, allowed, coalesce(sum(base_estimate), 0) AS spent
    FROM calendar LEFT JOIN lines USING (project_id, monday) GROUP BY 1, 2, 3
)
SELECT project_id, monday::DATE AS week_start, spent::DOUBLE AS weekly_spend,
       (sum(spent) OVER so_far)::DOUBLE AS cumulative_spend,
       (allowed - sum(spent) OVER so_far)::DOUBLE AS budget_left
FROM weeks WINDOW so_far AS (PARTITION BY project_id ORDER BY monday)
"""

PROJECT_BUDGET_OVERRUNS = f"""
SELECT project_id, min(week_start) FILTER (budget_left < 0) AS first_week_over,
       count(*) FILTER (budget_left < 0) AS weeks_over, count(*) AS weeks,
       -min(budget_left) AS peak_overrun, -last(budget_left ORDER BY week_start) AS final_overrun
FROM ({PROJECT_CUMULATIVE_SPEND}) GROUP BY 1 HAVING min(budget_left) < 0
"""

PROJECT_OVERRUN_BY_COST_TYPE = f"""
WITH budgets AS (SELECT project_id, max(budget) AS allowed FROM cost_lines GROUP BY 1),
lines AS (
    SELECT *, coalesce(base_estimate, 0) AS amount,
           greatest(sum(amount) OVER in_turn - allowed, 0) AS excess
    FROM cost_lines JOIN budgets USING (project_id)
    WHERE spend_date IS NOT NULL AND allowed IS NOT NULL
    WINDOW in_turn AS (PARTITION BY project_id ORDER BY spend_date, line_id)
), changes AS (
    SELECT *, excess - lag(excess, 1, 0) OVER (PARTITION BY project_id ORDER BY spend_date, line_id)
              AS change
    FROM lines QUALIFY max(excess) OVER (PARTITION BY project_id) > 0
), types AS (
    SELECT project_id, coalesce(lower(trim(cost_type, ' ')), 'unknown') AS cost_type,
           sum(amount) AS spent, sum(change) AS added,
           min(spend_date) FILTER (change > 0) AS first_over_date,
           sum(sum(change)) OVER (PARTITION BY project_id) AS final
    FROM changes GROUP BY 1, 2
)
SELECT project_id, cost_type, spent::DOUBLE AS spend, added::DOUBLE AS overrun,
       {percent("added", "final")} AS overrun_pct, first_over_date
FROM types
"""
