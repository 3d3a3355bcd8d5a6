"""Customer metrics: repeat purchase rate, lifetime value and cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.dates import month_label, month_number
from tallyframe.functions.rounding import percent, ratio
from tallyframe.plans.sales import facts

REPEAT_BUYER_MIN_ORDERS = 2


def repeat_purchase_rate(
    orders: DataFrame, min_orders: int = REPEAT_BUYER_MIN_ORDERS
) -> DataFrame:
    """Return the share of buyers with at least `min_orders` completed orders as a single row.

    Orders without line items are included.
    """
    return (
        facts.completed(orders)
        .groupBy("customer_id")
        .count()
        .agg(
            F.count("*").alias("total_customers"),
            F.count_if(F.col("count") >= min_orders).alias("repeat_customers"),
            F.sum("count").alias("orders"),
        )
        .select(
            "total_customers",
            "repeat_customers",
            percent("repeat_customers", "total_customers").alias("repeat_rate_pct"),
            ratio("orders", "total_customers", 2).alias("avg_orders_per_customer"),
        )
    )


def customer_lifetime_value(
    customer_sales: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return lifetime revenue, order count and days between first and last order per buyer.

    Buyers missing from `customers` are excluded. Results are sorted by revenue descending.
    """
    return (
        customer_sales.join(customers, "customer_id")
        .select(
            "customer_id",
            "full_name",
            "region_name",
            F.col("registered_at").alias("first_registered"),
            F.col("orders").alias("total_orders"),
            F.col("revenue").alias("lifetime_revenue"),
            "first_order",
            "last_order",
            F.datediff("last_order", "first_order").alias("days_active"),
        )
        .orderBy(F.desc("lifetime_revenue"), "customer_id")
    )


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase."""
    customer_months = (
        facts.completed(orders)
        .select("customer_id", month_number("order_date").alias("month"))
        .distinct()
    )
    # Every customer is active in their cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return (
        customer_months.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort", (F.col("month") - F.col("cohort")).alias("month_offset"))
        .agg(F.count("*").alias("active_customers"))
        .select(
            month_label("cohort").alias("cohort_month"),
            "month_offset",
            "active_customers",
            cohort_size.alias("cohort_size"),
        )
        .withColumn("retention_pct", percent("active_customers", "cohort_size"))
    )
