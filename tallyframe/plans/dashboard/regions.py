"""Dashboard panels driven by the region filter, all derived from one small monthly aggregate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.dates import month_label
from tallyframe.functions.money import cents_to_euros
from tallyframe.functions.rounding import ratio
from tallyframe.functions.text import (
    format_euros,
    format_thousands,
    signed_percent_label,
)
from tallyframe.functions.values import zero_if_null
from tallyframe.plans.sales.facts import monthly_customer_sales
from tallyframe.plans.sales.revenue import revenue_growth, with_revenue_share

ALL_REGIONS = "all"


def region_month_trend(order_sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate monthly revenue and orders for known customers, per region and across all regions.

    `is_total` flags the all-regions rows to distinguish them from an actual region named `all`.
    """
    is_total = F.grouping("region_name") == 1
    return (
        monthly_customer_sales(order_sales)
        .join(customers, "customer_id")
        .groupingSets([["month", "region_name"], ["month"]], "month", "region_name")
        .agg(
            is_total.alias("is_total"),
            cents_to_euros(F.sum("revenue_cents")).alias("revenue"),
            F.sum("orders").alias("orders"),
        )
        .select(
            F.when(F.col("is_total"), ALL_REGIONS)
            .otherwise(F.col("region_name"))
            .alias("region"),
            "is_total",
            month_label("month").alias("month"),
            "revenue",
            "orders",
        )
    )


def region_cards(trend: DataFrame) -> DataFrame:
    """Return KPIs and display labels per region, plus a total row even if there are no sales."""
    total_row = trend.sparkSession.range(1, numPartitions=1).select(
        F.lit(ALL_REGIONS).alias("region"), F.lit(True).alias("is_total")
    )
    return (
        trend.unionByName(total_row, allowMissingColumns=True)
        .groupBy("region", "is_total")
        .agg(
            zero_if_null(F.sum("revenue")).alias("revenue"),
            zero_if_null(F.sum("orders")).alias("orders"),
        )
        .withColumn("avg_order_value", ratio("revenue", "orders", 2))
        .withColumns(
            {
                "revenue_label": format_euros(format_thousands("revenue")),
                "orders_label": format_thousands("orders"),
                "aov_label": format_euros(F.col("avg_order_value").cast("string")),
            }
        )
    )


def select_region_cards(cards: DataFrame, region: str) -> DataFrame:
    """Return the `region_cards` row for `region`, falling back to the total if it is unknown."""
    return (
        cards.filter(F.col("is_total") | (F.col("region") == region))
        .orderBy("is_total")
        .limit(1)
    )


def region_totals(trend: DataFrame) -> DataFrame:
    """Return revenue, order count and revenue share per region, sorted by descending revenue."""
    totals = (
        trend.filter(~F.col("is_total"))
        .groupBy("region")
        .agg(F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders"))
    )
    return with_revenue_share(totals).orderBy(F.desc("revenue"), "region")


def growth_direction(trend: DataFrame) -> DataFrame:
    """Return month-over-month growth in total revenue, with its direction and a signed label."""
    growth = revenue_growth(trend.filter("is_total"), "revenue")
    return growth.withColumn("growth_label", signed_percent_label("mom_growth_pct"))
