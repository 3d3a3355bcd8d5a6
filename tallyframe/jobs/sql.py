"""Single-query SQL equivalents of the results returned by the load, reporting and merge jobs."""

from collections.abc import Mapping

from tallyframe.plans.sales import sql as sales
from tallyframe.plans.sql_terms import month
from tallyframe.plans.support.sql import TYPED_TICKETS, VALID
from tallyframe.plans.workforce import sql as workforce

_SHOP_LOAD_PREDICATES = {
    "shop_customers": """
        length(full_name) <= 100 AND length(email) <= 120
        AND customer_id IN (SELECT min(customer_id) FROM shop_customers GROUP BY lower(email))
    """,
    "products": """
        length(sku) <= 20 AND length(product_name) <= 150
        AND product_id IN (SELECT min(product_id) FROM products GROUP BY lower(sku))
    """,
    "shop_orders": """
        status IN ('completed', 'refunded', 'pending')
        AND customer_id IN (SELECT customer_id FROM loaded_shop_customers)
    """,
    "order_items": """
        order_id IN (SELECT order_id FROM loaded_shop_orders)
        AND product_id IN (SELECT product_id FROM loaded_products)
    """,
}

_STAFF_LOAD_PREDICATES = {
    "departments": "length(dept_name) <= 60",
    "employees": """
        length(full_name) <= 100 AND employment_status IN ('active', 'on_leave', 'separated')
        AND gender IN ('M', 'F', 'Other') AND age_at_hire BETWEEN 0 AND 255
        AND dept_id IN (SELECT dept_id FROM loaded_departments)
    """,
    "performance_reviews": """
        score BETWEEN 1 AND 5 AND emp_id IN (SELECT emp_id FROM loaded_employees) AND review_id IN (
            SELECT min(review_id) FROM performance_reviews GROUP BY emp_id, review_year
        )
    """,
    "separations": """
        sep_type IN ('voluntary', 'involuntary', 'retirement', 'contract_end')
        AND coalesce(length(reason), 0) <= 120 AND emp_id IN (SELECT emp_id FROM loaded_employees)
    """,
}

_REQUIRED_COLUMNS = """COLUMNS(lambda name: name NOT IN (
    'stock_on_hand', 'reorder_point', 'last_updated', 'manager_id', 'reason'
))"""


def _build_load_ctes(predicates: Mapping[str, str]) -> str:
    return ", ".join(f"""loaded_{table} AS MATERIALIZED (
            SELECT * FROM {table} WHERE {_REQUIRED_COLUMNS} IS NOT NULL AND {predicate}
        )""" for table, predicate in predicates.items())


def _build_load_counts_sql(predicates: Mapping[str, str]) -> str:
    counts_sql = " UNION ALL ".join(f"""
        SELECT '{table}' AS table_name, count(*) AS rows_read,
               (SELECT count(*) FROM loaded_{table}) AS rows_loaded
        FROM {table}
        """ for table in predicates)
    rejected_expr = "rows_read - rows_loaded AS rows_rejected"
    return f"WITH {_build_load_ctes(predicates)} SELECT *, {rejected_expr} FROM ({counts_sql})"


def _build_control_totals_sql(
    predicates: Mapping[str, str], reports: Mapping[str, tuple[str, str]]
) -> str:
    alias_ctes = ", ".join(f"{table} AS (FROM loaded_{table})" for table in predicates)
    totals_sql = " UNION ALL ".join(f"""
        SELECT '{name}' AS report, count(*) AS row_count,
               coalesce(sum(r.{column}::DECIMAL(24,2)), 0)::DOUBLE AS control_total
        FROM ({query}) r
        """ for name, (query, column) in reports.items())
    return f"WITH {_build_load_ctes(predicates)} SELECT * FROM (WITH {alias_ctes} {totals_sql})"


SALES_DATABASE_LOAD = _build_load_counts_sql(_SHOP_LOAD_PREDICATES)

WORKFORCE_DATABASE_LOAD = _build_load_counts_sql(_STAFF_LOAD_PREDICATES)

SALES_CONTROL_TOTALS = _build_control_totals_sql(
    _SHOP_LOAD_PREDICATES,
    {
        "monthly_revenue": (sales.MONTHLY_REVENUE, "gross_revenue"),
        "category_revenue": (sales.CATEGORY_REVENUE, "gross_profit"),
        "top_skus": (sales.TOP_SKUS, "total_revenue"),
        "region_revenue": (sales.REGION_REVENUE, "unique_customers"),
        "repeat_purchase_rate": (sales.REPEAT_PURCHASE_RATE, "repeat_customers"),
        "customer_lifetime_value": (sales.CUSTOMER_LIFETIME_VALUE, "lifetime_revenue"),
        "reorder_alerts": (sales.REORDER_ALERTS, "days_of_stock"),
        "revenue_growth": (sales.REVENUE_GROWTH, "prev_month_revenue"),
        "refund_rate": (sales.REFUND_RATE, "refunded_revenue"),
    },
)

WORKFORCE_CONTROL_TOTALS = _build_control_totals_sql(
    _STAFF_LOAD_PREDICATES,
    {
        "headcount_vs_cap": (workforce.HEADCOUNT_VS_CAP, "vacancies"),
        "salary_benchmark": (workforce.SALARY_BENCHMARK, "vs_midpoint"),
        "attrition_by_department": (
            workforce.ATTRITION_BY_DEPARTMENT,
            "voluntary_exits",
        ),
        "attrition_by_tenure": (workforce.ATTRITION_BY_TENURE, "separations"),
        "performance_trend": (workforce.PERFORMANCE_TREND, "yoy_change"),
        "salary_quartiles": (workforce.SALARY_QUARTILES, "pay_quartile"),
        "hire_cohort_survival": (workforce.HIRE_COHORT_SURVIVAL, "still_active"),
        "gender_pay_gap": (workforce.GENDER_PAY_GAP, "female_count"),
        "exit_reasons": (workforce.EXIT_REASONS, "frequency"),
    },
)

DAILY_SALES = f"""
SELECT order_date, category_name, count(DISTINCT order_id) AS orders,
       sum(quantity)::BIGINT AS units,
       sum(amount)::DOUBLE AS revenue, {sales.PROFIT}::DOUBLE AS gross_profit,
       max(loaded_at) AS last_loaded_at
FROM {sales.SALES} JOIN products USING (product_id) GROUP BY 1, 2
"""

DEPLETED_INVENTORY = f"""
SELECT product_id, units AS units_deducted, counted - units AS stock_on_hand, reorder_point,
       last_updated, counted - units <= reorder_point AS needs_reorder
FROM (
    SELECT p.product_id, stock_on_hand AS counted, coalesce(sum(quantity), 0)::BIGINT AS units,
           coalesce(p.reorder_point, 20) AS reorder_point,
           coalesce(max(loaded_at), p.last_updated) AS last_updated
    FROM products p LEFT JOIN {sales.SALES} s
      ON s.product_id = p.product_id AND coalesce(p.last_updated, '-infinity') < loaded_at
    WHERE stock_on_hand IS NOT NULL
    GROUP BY p.product_id, stock_on_hand, p.reorder_point, p.last_updated
)
"""

MERGED_TICKET_EXPORTS = f"""
WITH judged AS (
    SELECT *, {month("exported_at")} AS export_month, coalesce({VALID}, false) AS valid
    FROM ({TYPED_TICKETS})
), placed AS (
    SELECT *, valid AND row_number() OVER (
        PARTITION BY ticket_id, valid ORDER BY export_month, row_id
    ) = 1 AS inserted
    FROM judged
)
SELECT export_month, count(*) AS rows_read, count(*) FILTER (NOT valid) AS rows_invalid,
       count(*) FILTER (valid AND NOT inserted) AS rows_repeated,
       count(*) FILTER (inserted) AS rows_inserted,
       count(*) FILTER (inserted AND {month("created_date")} < export_month) AS late_inserted,
       (sum(count(*) FILTER (inserted)) OVER (ORDER BY export_month))::BIGINT AS stored_total
FROM placed GROUP BY 1
"""
