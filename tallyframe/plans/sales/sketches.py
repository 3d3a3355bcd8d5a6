"""Approximate unique customers and best sellers, for tables too large to count exactly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.dates import month_label, month_number
from tallyframe.operators.sketches import approx_distinct_cube, heavy_hitters
from tallyframe.plans.sales import facts


def approx_unique_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count orders and estimate unique customers per region and month. Null keys mark subtotals."""
    monthly_orders = (
        facts.completed(orders)
        .groupBy("customer_id", month_number("order_date").alias("month"))
        .agg(F.count("*").alias("orders"))
        .join(customers, "customer_id")
    )
    return approx_distinct_cube(
        monthly_orders, "customer_id", ["region_name", "month"], ["orders"]
    ).select(
        "region_name",
        month_label("month").alias("month"),
        "orders",
        F.col("distinct_values").alias("unique_customers"),
    )


def approx_best_sellers(
    items: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find all products on at least `min_share` of order lines, none below `min_share - tolerance`."""
    return heavy_hitters(items, "product_id", min_share, tolerance).withColumnsRenamed(
        {"estimated_rows": "estimated_lines", "total_rows": "total_lines"}
    )
