"""Entry points that run the sales reports on a directory of extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyframe.plans.output import cast_numeric_types
from tallyframe.plans.sales import (
    buyers,
    facts,
    inventory,
    revenue,
    sketches,
    stockouts,
)
from tallyframe.sources.extracts import PERIOD_END, read_extract, read_extracts

SALES_TABLES = ("shop_orders", "order_items")


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, order count and average order value per month."""
    sales = facts.order_sales(*read_extracts(spark, data_dir, *SALES_TABLES))
    return cast_numeric_types(revenue.monthly_revenue(sales))


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month revenue growth."""
    sales = facts.order_sales(*read_extracts(spark, data_dir, *SALES_TABLES))
    return cast_numeric_types(revenue.revenue_growth(revenue.monthly_revenue(sales)))


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, gross profit and revenue share per category."""
    orders, items, products = read_extracts(spark, data_dir, *SALES_TABLES, "products")
    totals = facts.category_totals(facts.completed(orders), items, products)
    return cast_numeric_types(revenue.category_revenue(totals))


def top_skus(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` products by revenue."""
    orders, items, products = read_extracts(spark, data_dir, *SALES_TABLES, "products")
    return cast_numeric_types(
        revenue.top_skus(facts.product_sales(orders, items), products, k)
    )


def region_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and unique customers per region."""
    orders, items, customers = read_extracts(
        spark, data_dir, *SALES_TABLES, "shop_customers"
    )
    sales = facts.customer_sales(facts.order_sales(orders, items))
    return cast_numeric_types(revenue.region_revenue(sales, customers))


def refund_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return refund rates per category."""
    totals = facts.category_totals(
        *read_extracts(spark, data_dir, *SALES_TABLES, "products")
    )
    return cast_numeric_types(revenue.refund_rate(totals))


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of buyers with at least two completed orders."""
    return cast_numeric_types(
        buyers.repeat_purchase_rate(read_extract(spark, data_dir, "shop_orders"))
    )


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's total spend to date."""
    orders, items, customers = read_extracts(
        spark, data_dir, *SALES_TABLES, "shop_customers"
    )
    sales = facts.customer_sales(facts.order_sales(orders, items))
    return cast_numeric_types(buyers.customer_lifetime_value(sales, customers))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer retention by first-order cohort."""
    orders = read_extract(spark, data_dir, "shop_orders")
    return cast_numeric_types(buyers.customer_cohort_retention(orders))


def reorder_alerts(
    spark: SparkSession,
    data_dir: str,
    as_of: date = PERIOD_END,
    demand_days: int = inventory.DEMAND_DAYS,
    cover_days: int = inventory.COVER_DAYS,
) -> DataFrame:
    """Return stock cover for each stocked product, most urgent first."""
    tables = read_extracts(spark, data_dir, *SALES_TABLES, "products")
    return cast_numeric_types(
        inventory.reorder_alerts(*tables, as_of, demand_days, cover_days)
    )


def slow_movers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the bottom `k` products by units sold, with their stock value."""
    orders, items, products = read_extracts(spark, data_dir, *SALES_TABLES, "products")
    return cast_numeric_types(
        inventory.slow_movers(facts.product_sales(orders, items), products, k)
    )


def moving_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 90-day moving average of daily units sold per product."""
    sales = facts.daily_product_sales(*read_extracts(spark, data_dir, *SALES_TABLES))
    return cast_numeric_types(inventory.moving_daily_demand(sales))


def stockout_lost_revenue(
    spark: SparkSession, data_dir: str, as_of: date = PERIOD_END
) -> DataFrame:
    """Estimate revenue lost to stockouts per product."""
    tables = read_extracts(spark, data_dir, *SALES_TABLES, "products")
    return cast_numeric_types(stockouts.stockout_lost_revenue(*tables, as_of))


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unique customers per region and month, with subtotals."""
    tables = read_extracts(spark, data_dir, "shop_orders", "shop_customers")
    return sketches.approx_unique_customers(*tables)


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products appear on at least 0.5% of all order lines."""
    return sketches.approx_best_sellers(read_extract(spark, data_dir, "order_items"))
