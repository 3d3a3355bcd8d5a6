"""Constraints on the shop and staff tables, enforced by loads and reported on by audits."""

from tallyframe.operators.constraints import Between, MaxLength, NotNull, OneOf, Unique
from tallyframe.plans.sales.facts import ORDER_STATUSES
from tallyframe.plans.sales.inventory import STOCK_COLUMNS
from tallyframe.plans.workforce.facts import (
    EMPLOYMENT_STATUSES,
    GENDERS,
    SEPARATION_TYPES,
)

# Allowed values, ranges and lengths, per table.
DOMAIN_RULES = {
    "shop_customers": [MaxLength("email", 120)],
    "products": [MaxLength("sku", 20), MaxLength("product_name", 150)],
    "shop_orders": [OneOf("status", ORDER_STATUSES)],
    "departments": [MaxLength("dept_name", 60)],
    "employees": [
        OneOf("employment_status", EMPLOYMENT_STATUSES),
        OneOf("gender", GENDERS),
        Between("age_at_hire", 0, 255),
    ],
    "performance_reviews": [Between("score", 1, 5)],
    "separations": [OneOf("sep_type", SEPARATION_TYPES), MaxLength("reason", 120)],
}

# Columns that are nullable at load time, per table.
OPTIONAL_COLUMNS = {
    "products": STOCK_COLUMNS,
    "departments": ("manager_id",),
    "separations": ("reason",),
}

# Enforced on customers and employees at load time.
FULL_NAME_LENGTH_RULE = MaxLength("full_name", 100)

# Audit only: a product without a stock record is still loaded.
STOCK_NOT_NULL_RULES = [NotNull("stock_on_hand"), NotNull("reorder_point")]

UNIQUE_CUSTOMER_EMAIL = Unique(("email",), ignore_case=True)
UNIQUE_PRODUCT_SKU = Unique(("sku",), ignore_case=True)
UNIQUE_YEARLY_REVIEW = Unique(("emp_id", "review_year"))

# Keys that the reports assume are unique, as check name -> (table, unique constraint).
UNIQUE_KEYS = {
    "customer_email": ("shop_customers", UNIQUE_CUSTOMER_EMAIL),
    "product_sku": ("products", UNIQUE_PRODUCT_SKU),
    "review_employee_year": ("performance_reviews", UNIQUE_YEARLY_REVIEW),
    "separation_employee": ("separations", Unique(("emp_id",))),
    "ticket_id": ("support_tickets", Unique(("ticket_id",))),
}

# Each entry is (child table, foreign key column, parent table).
FOREIGN_KEYS = [
    ("shop_orders", "customer_id", "shop_customers"),
    ("order_items", "order_id", "shop_orders"),
    ("order_items", "product_id", "products"),
    ("employees", "dept_id", "departments"),
    ("departments", "manager_id", "employees"),
    ("performance_reviews", "emp_id", "employees"),
    ("separations", "emp_id", "employees"),
]
