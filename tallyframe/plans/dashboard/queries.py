"""Build the dashboard panels from a directory of extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyframe.plans.dashboard import periods, products, regions
from tallyframe.plans.output import cast_numeric_types
from tallyframe.plans.sales import facts
from tallyframe.plans.sales.queries import SALES_TABLES
from tallyframe.sources.extracts import PERIOD_END, read_extracts


def region_month_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue and orders for each region filter option."""
    return cast_numeric_types(_load_region_month_trend(spark, data_dir))


def region_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPI cards for each region filter option."""
    return cast_numeric_types(
        regions.region_cards(_load_region_month_trend(spark, data_dir))
    )


def region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, order count and revenue share per region."""
    return cast_numeric_types(
        regions.region_totals(_load_region_month_trend(spark, data_dir))
    )


def growth_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month revenue growth and chart labels for the all-regions total."""
    return cast_numeric_types(
        regions.growth_direction(_load_region_month_trend(spark, data_dir))
    )


def kpi_period_comparison(
    spark: SparkSession,
    data_dir: str,
    as_of: date = PERIOD_END,
    start: date | None = None,
) -> DataFrame:
    """Compare KPIs for `start`..`as_of` with the preceding period of equal length.

    `start` defaults to 1 January of the `as_of` year.
    """
    orders, items = read_extracts(spark, data_dir, *SALES_TABLES)
    period = (start, as_of) if start else periods.year_to_date(as_of)
    sales = facts.order_sales(orders, items)
    return cast_numeric_types(periods.kpi_period_comparison(orders, sales, *period))


def category_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, revenue share, margin and refund rate per category."""
    totals = facts.category_totals(
        *read_extracts(spark, data_dir, *SALES_TABLES, "products")
    )
    return cast_numeric_types(products.category_scorecard(totals))


def category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by revenue, with individual and cumulative revenue shares."""
    orders, items, catalogue = read_extracts(spark, data_dir, *SALES_TABLES, "products")
    return cast_numeric_types(
        products.category_mix(facts.product_sales(orders, items), catalogue)
    )


def sku_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top six products by revenue, with revenue as a percentage of the top product's."""
    orders, items, catalogue = read_extracts(spark, data_dir, *SALES_TABLES, "products")
    return cast_numeric_types(
        products.sku_leaderboard(facts.product_sales(orders, items), catalogue)
    )


def inventory_status_panel(
    spark: SparkSession, data_dir: str, as_of: date = PERIOD_END
) -> DataFrame:
    """Return stocked products with their inventory status badges."""
    tables = read_extracts(spark, data_dir, *SALES_TABLES, "products")
    return products.inventory_status_panel(*tables, as_of)


def _load_region_month_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, items, customers = read_extracts(
        spark, data_dir, *SALES_TABLES, "shop_customers"
    )
    return regions.region_month_trend(facts.order_sales(orders, items), customers)
