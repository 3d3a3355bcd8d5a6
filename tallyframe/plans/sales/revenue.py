"""Revenue by month, category, product and region, with growth and refunds.

Input parameters are named after the `facts` tables they expect. A job can compute each fact table
once and reuse it across several reports.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.dates import month_label, month_number
from tallyframe.functions.money import cents_to_euros
from tallyframe.functions.rounding import percent, ratio
from tallyframe.operators.totals import with_global_aggregates


def monthly_revenue(order_sales: DataFrame) -> DataFrame:
    """Compute order count, revenue and average order value per month with sales, oldest first."""
    return (
        order_sales.groupBy(month_number("order_date").alias("month"))
        .agg(
            F.count("*").alias("orders"),
            cents_to_euros(F.sum("revenue_cents")).alias("revenue"),
        )
        .select(
            month_label("month").alias("month"),
            F.col("orders").alias("total_orders"),
            F.col("revenue").alias("gross_revenue"),
            ratio("revenue", "orders", 2).alias("avg_order_value"),
        )
        .orderBy("month")
    )


def revenue_growth(months: DataFrame, amount: str = "gross_revenue") -> DataFrame:
    """Compute revenue growth over the previous available month. Zero growth is labelled "up".

    The input must have one row per `month`, like the output of `monthly_revenue`.
    """
    prev_revenue = F.col("prev_month_revenue")
    growth_pct = F.col("mom_growth_pct")
    return (
        months.select("month", F.col(amount).alias("revenue"))
        .withColumn(
            "prev_month_revenue", F.lag("revenue").over(Window.orderBy("month"))
        )
        .withColumn(
            "mom_growth_pct", percent(F.col("revenue") - prev_revenue, prev_revenue)
        )
        .withColumn(
            "direction", F.when(growth_pct >= 0, "up").when(growth_pct < 0, "down")
        )
        .orderBy("month")
    )


def category_revenue(category_totals: DataFrame) -> DataFrame:
    """Return orders, revenue, profit and revenue share per category with sales, largest first."""
    return (
        with_revenue_share(category_totals)
        .select(
            "category_name",
            F.col("sold_orders").alias("orders"),
            F.col("revenue").alias("category_revenue"),
            "gross_profit",
            F.col("share_pct").alias("revenue_pct"),
        )
        .orderBy(F.desc("category_revenue"), "category_name")
    )


def with_revenue_share(totals: DataFrame) -> DataFrame:
    """Drop rows with null `revenue` and add each row's percentage of the total as `share_pct`."""
    return (
        with_global_aggregates(
            totals.dropna(subset="revenue"), all_revenue=F.sum("revenue")
        )
        .withColumn("share_pct", percent("revenue", "all_revenue"))
        .drop("all_revenue")
    )


def top_skus(product_sales: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` products by revenue, with profit and margin. Break ties by lowest ID."""
    profit = F.col("revenue") - F.col("units_sold") * F.col("cost_price")
    return (
        product_sales.join(products, "product_id")
        .orderBy(F.desc("revenue"), "product_id")
        .limit(k)
        .select(
            "product_id",
            "sku",
            "product_name",
            "category_name",
            "units_sold",
            F.col("revenue").alias("total_revenue"),
            profit.alias("gross_profit"),
            percent(profit, "revenue").alias("margin_pct"),
        )
    )


def region_revenue(customer_sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute orders, buyers, revenue and average order value by customer region, largest first."""
    return (
        customer_sales.join(customers, "customer_id")
        .groupBy("region_name")
        .agg(
            F.sum("orders").alias("total_orders"),
            F.count("*").alias("unique_customers"),
            F.sum("revenue").alias("total_revenue"),
        )
        .withColumn("avg_order_value", ratio("total_revenue", "total_orders", 2))
        .orderBy(F.desc("total_revenue"), "region_name")
    )


def refund_rate(category_totals: DataFrame) -> DataFrame:
    """Compute refund rates per category over orders of any status, highest rate first.

    `refunded_orders` counts refunded lines, so `refund_rate_pct` can exceed 100. The columns
    `refunded_distinct_orders` and `order_refund_rate_pct` count each order once.
    """
    return category_totals.select(
        "category_name",
        "total_orders",
        F.col("refunded_lines").alias("refunded_orders"),
        percent("refunded_lines", "total_orders").alias("refund_rate_pct"),
        "refunded_distinct_orders",
        percent("refunded_distinct_orders", "total_orders").alias(
            "order_refund_rate_pct"
        ),
        "refunded_revenue",
    ).orderBy(F.desc("refund_rate_pct"), "category_name")
