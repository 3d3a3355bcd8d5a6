"""DDL schemas of the input tables. A table's ID column, if it has one, comes first."""

SCHEMAS = {
    "shop_customers": """
        customer_id BIGINT, full_name STRING, email STRING, region_name STRING, registered_at DATE
    """,
    "products": """
        product_id BIGINT, sku STRING, product_name STRING, category_name STRING,
        unit_price DECIMAL(10,2), cost_price DECIMAL(10,2),
        stock_on_hand INT, reorder_point INT, last_updated TIMESTAMP_NTZ
    """,
    "shop_orders": """
        order_id BIGINT, customer_id BIGINT, order_date DATE, status STRING, loaded_at TIMESTAMP_NTZ
    """,
    "order_items": """
        item_id BIGINT, order_id BIGINT, product_id BIGINT, quantity SMALLINT,
        unit_price DECIMAL(10,2)
    """,
    "departments": """
        dept_id BIGINT, dept_name STRING, manager_id BIGINT, headcount_cap SMALLINT
    """,
    "employees": """
        emp_id BIGINT, full_name STRING, dept_id BIGINT,
        grade_label STRING, salary_min DECIMAL(10,2), salary_max DECIMAL(10,2),
        hire_date DATE, salary DECIMAL(10,2), employment_status STRING, gender STRING,
        age_at_hire SMALLINT
    """,
    "performance_reviews": """
        review_id BIGINT, emp_id BIGINT, review_year INT, score SMALLINT, promoted INT
    """,
    "separations": """
        sep_id BIGINT, emp_id BIGINT, sep_date DATE, sep_type STRING, reason STRING
    """,
    "support_tickets": """
        row_id BIGINT, ticket_id STRING, created_date DATE, issue_type STRING, channel STRING,
        agent STRING, handle_time_min STRING, reopened INT, csat_score STRING, sla_target_min INT,
        exported_at TIMESTAMP_NTZ
    """,
    "retail_export": """
        product_id STRING, category STRING, supplier STRING, unit_price DOUBLE, cost_price DOUBLE,
        discount_pct DOUBLE, sell_price DOUBLE, units_sold BIGINT, week_no INT
    """,
    "booking_log": """
        entry_id BIGINT, booking_id BIGINT, logged_at TIMESTAMP_NTZ, site_id BIGINT, site_desks INT,
        booking_date DATE, tier STRING, cancelled BOOLEAN, units INT, amount DECIMAL(10,2)
    """,
    "cost_lines": """
        line_id BIGINT, project_id BIGINT, cost_type STRING, spend_date DATE,
        base_estimate DECIMAL(10,2), budget DECIMAL(14,2), change_orders DECIMAL(14,2)
    """,
    "stock_log": """
        entry_id BIGINT, product_id BIGINT, logged_at TIMESTAMP_NTZ, kind STRING, units INT
    """,
    "store_plans": """
        plan_id BIGINT, startup_cost DECIMAL(10,2), capital DECIMAL(10,2),
        monthly_fixed_cost DECIMAL(10,2), ramp_pct ARRAY<INT>
    """,
    "store_plan_lines": """
        line_id BIGINT, plan_id BIGINT, category STRING, source STRING, monthly_units INT,
        unit_price DECIMAL(10,2), unit_cost DECIMAL(10,2), unit_freight DECIMAL(10,2)
    """,
}


def id_column(table: str) -> str:
    """Return the name of the table's first column."""
    return SCHEMAS[table].split()[0]
