"""SQL implementations of the data quality reports."""

from tallyframe.plans.sql_terms import percent

CHECK_KEYS = """
SELECT check_name, key_value, count(*) AS row_count, min(id) AS first_id
FROM (
    SELECT 'customer_email', lower(email), customer_id FROM shop_customers
    UNION ALL SELECT 'product_sku', lower(sku), product_id FROM products
    UNION ALL SELECT 'review_employee_year', emp_id || '|' || review_year, review_id
              FROM performance_reviews
    UNION ALL SELECT 'separation_employee', emp_id::VARCHAR, sep_id FROM separations
    UNION ALL SELECT 'ticket_id', ticket_id, row_id FROM support_tickets
) keyed(check_name, key_value, id)
WHERE key_value IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
"""

CHECK_REFERENCES = " UNION ALL ".join(
    f"""
    SELECT '{child}.{column}' AS relation, {child_id} AS child_id, {column} AS missing_key
    FROM {child} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT #1 FROM {parent})
    """
    for child, child_id, column, parent in [
        ("shop_orders", "order_id", "customer_id", "shop_customers"),
        ("order_items", "item_id", "order_id", "shop_orders"),
        ("order_items", "item_id", "product_id", "products"),
        ("employees", "emp_id", "dept_id", "departments"),
        ("departments", "dept_id", "manager_id", "employees"),
        ("performance_reviews", "review_id", "emp_id", "employees"),
        ("separations", "sep_id", "emp_id", "employees"),
    ]
)

CHECK_DOMAINS = " UNION ALL ".join(
    f"""
    SELECT '{rule}' AS rule_name, count(*) AS rows_checked, count(*) FILTER ({is_invalid}) AS violations
    FROM (SELECT {rule} AS v FROM {rule.split(".")[0]})
    """
    for rule, is_invalid in {
        "shop_orders.status": "v NOT IN ('completed', 'refunded', 'pending')",
        "employees.employment_status": "v NOT IN ('active', 'on_leave', 'separated')",
        "employees.gender": "v NOT IN ('M', 'F', 'Other')",
        "separations.sep_type": (
            "v NOT IN ('voluntary', 'involuntary', 'retirement', 'contract_end')"
        ),
        "performance_reviews.score": "v < 1 OR v > 5",
        "employees.age_at_hire": "v < 0 OR v > 255",
        "shop_customers.email": "length(v) > 120",
        "products.sku": "length(v) > 20",
        "products.product_name": "length(v) > 150",
        "departments.dept_name": "length(v) > 60",
        "separations.reason": "length(v) > 120",
        "products.stock_on_hand": "v IS NULL",
        "products.reorder_point": "v IS NULL",
    }.items()
)

_PROFILED_COLUMNS = {
    "support_tickets": {
        "ticket_id": "string",
        "created_date": "date",
        "issue_type": "string",
        "channel": "string",
        "agent": "string",
        "handle_time_min": "string",
        "reopened": "int",
        "csat_score": "string",
        "sla_target_min": "int",
    },
    "retail_export": {
        "product_id": "string",
        "category": "string",
        "supplier": "string",
        "unit_price": "double",
        "cost_price": "double",
        "discount_pct": "double",
        "sell_price": "double",
        "units_sold": "bigint",
        "week_no": "int",
    },
}


def _nan_to_null_sql(table: str) -> str:
    select_list = ", ".join(
        (
            f"if(isnan({column}), NULL, {column}) AS {column}"
            if data_type == "double"
            else column
        )
        for column, data_type in _PROFILED_COLUMNS[table].items()
    )
    return f"(SELECT {select_list} FROM {table})"


EXPORT_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{data_type}' AS data_type,
           count(*) - count({column}) AS null_count, count(*) AS row_count, 9 AS column_count,
           count(*) - count(DISTINCT whole_row) AS duplicate_rows
    FROM {_nan_to_null_sql(table)} whole_row
    """
    for table, columns in _PROFILED_COLUMNS.items()
    for column, data_type in columns.items()
)

EXPORT_VALUE_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, {column} AS raw_value, count(*) AS row_count,
           {percent(f"nullif(count({column}), 0)", f"sum(count({column})) OVER ()", 2)} AS share_pct
    FROM {table} GROUP BY {column}
    """
    for table, columns in [
        ("support_tickets", ["issue_type", "channel", "agent"]),
        ("retail_export", ["product_id", "category", "supplier"]),
    ]
    for column in columns
)
