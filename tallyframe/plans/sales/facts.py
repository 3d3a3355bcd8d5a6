"""Sales fact tables at the grains shared by the reports.

A sale is a line of a completed order, including zero and negative lines, valued at the line's unit
price. Lines are pre-aggregated before joins where possible, so a very large order or a best-selling
product does not skew the join. Where lines must be joined first, the next aggregation groups by a
different key, which lets Spark split the skewed partition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.dates import month_number
from tallyframe.functions.money import cents, cents_to_euros

COMPLETED, REFUNDED, PENDING = ORDER_STATUSES = ("completed", "refunded", "pending")


def completed(orders: DataFrame) -> DataFrame:
    """Filter to completed orders."""
    return orders.filter(F.col("status") == COMPLETED)


def line_cents() -> Column:
    """Return the exact amount of an order line in cents."""
    return F.col("quantity") * cents("unit_price")


def arrived_after(count_time_col: str) -> Column:
    """Check whether the order was loaded after the stock count, or the count timestamp is null."""
    return F.isnull(count_time_col) | (F.col(count_time_col) < F.col("loaded_at"))


def sale_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Join order lines to their completed orders."""
    return items.join(completed(orders), "order_id")


def order_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the ID, customer, date and `revenue_cents` of each completed order that has lines."""
    order_totals = items.groupBy("order_id").agg(
        F.sum(line_cents()).alias("revenue_cents")
    )
    completed_orders = completed(orders).select("order_id", "customer_id", "order_date")
    return completed_orders.join(order_totals, "order_id")


def customer_sales(order_sales: DataFrame) -> DataFrame:
    """Aggregate `orders`, `revenue`, `first_order` and `last_order` per customer with sales."""
    return order_sales.groupBy("customer_id").agg(
        F.count("*").alias("orders"),
        cents_to_euros(F.sum("revenue_cents")).alias("revenue"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )


def monthly_customer_sales(order_sales: DataFrame) -> DataFrame:
    """Aggregate `orders` and `revenue_cents` per customer and `month_number` with sales."""
    return order_sales.groupBy(
        "customer_id", month_number("order_date").alias("month")
    ).agg(F.count("*").alias("orders"), F.sum("revenue_cents").alias("revenue_cents"))


def product_sales(orders: DataFrame, items: DataFrame, **measures: Column) -> DataFrame:
    """Aggregate `units_sold`, `revenue`, `last_sold` and any extra `measures` per product sold."""
    return (
        sale_lines(orders, items)
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("units_sold"),
            cents_to_euros(F.sum(line_cents())).alias("revenue"),
            F.max("order_date").alias("last_sold"),
            *[expr.alias(name) for name, expr in measures.items()],
        )
    )


def daily_product_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate `units` and `revenue` per product and day with sales."""
    return (
        sale_lines(orders, items)
        .groupBy("product_id", "order_date")
        .agg(
            F.sum("quantity").alias("units"),
            cents_to_euros(F.sum(line_cents())).alias("revenue"),
        )
    )


def category_orders(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate `lines`, `units`, `revenue_cents` and `profit_cents` per order and category.

    A category's row count equals its distinct order count. Profit uses the product's current cost,
    and lines with no matching product are dropped.
    """
    product_lookup = products.select("product_id", "category_name", "cost_price")
    profit = F.col("quantity") * (cents("unit_price") - cents("cost_price"))
    return (
        items.join(product_lookup, "product_id")
        .groupBy("order_id", "category_name")
        .agg(
            F.count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum(line_cents()).alias("revenue_cents"),
            F.sum(profit).alias("profit_cents"),
        )
        .join(orders, "order_id")
    )


def category_totals(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate orders, sales and refunds per category. `revenue` is null if there are no sales."""
    is_completed = F.col("status") == COMPLETED
    is_refunded = F.col("status") == REFUNDED
    revenue = F.col("revenue_cents")
    return (
        category_orders(orders, items, products)
        .groupBy("category_name")
        .agg(
            F.count("*").alias("total_orders"),
            F.count_if(is_completed).alias("sold_orders"),
            cents_to_euros(F.sum(F.when(is_completed, revenue))).alias("revenue"),
            cents_to_euros(F.sum(F.when(is_completed, F.col("profit_cents")))).alias(
                "gross_profit"
            ),
            F.sum(F.when(is_refunded, F.col("lines")).otherwise(0)).alias(
                "refunded_lines"
            ),
            F.count_if(is_refunded).alias("refunded_distinct_orders"),
            cents_to_euros(F.sum(F.when(is_refunded, revenue).otherwise(0))).alias(
                "refunded_revenue"
            ),
        )
    )
