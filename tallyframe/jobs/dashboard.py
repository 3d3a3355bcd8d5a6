"""Sales dashboard refresh job and the card lookup used by its region filter."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyframe.jobs.reporting import publish_reports
from tallyframe.plans.dashboard import periods, regions
from tallyframe.plans.dashboard.products import (
    category_scorecard,
    inventory_status_panel,
    sku_leaderboard,
)
from tallyframe.plans.output import cast_numeric_types
from tallyframe.plans.sales import facts
from tallyframe.plans.sales.revenue import monthly_revenue, revenue_growth
from tallyframe.sources.extracts import PERIOD_END, read_extracts
from tallyframe.sources.store import Replace, Store
from tallyframe.sources.workspace import resolve_output_folder, staged, staging


@staging()
def sales_dashboard_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = PERIOD_END,
) -> DataFrame:
    """Atomically replace all dashboard panels and return the KPI cards for every region.

    The input files are listed once, so all panels reflect the same snapshot.
    """
    store = Store(spark, resolve_output_folder(spark, output_dir))
    orders, items, products, customers = read_extracts(
        spark, input_dir, "shop_orders", "order_items", "products", "shop_customers"
    )
    order_sales = staged(facts.order_sales(orders, items))
    category_totals = facts.category_totals(orders, items, products)
    product_sales = facts.product_sales(orders, items)
    trend = regions.region_month_trend(order_sales, customers)
    prepared_trend = store.prepare("region_month_trend", Replace(trend))
    publish_reports(
        store,
        {
            "cards": partial(regions.region_cards, prepared_trend),
            "region_totals": partial(regions.region_totals, prepared_trend),
            "kpi_period_comparison": partial(
                periods.kpi_period_comparison,
                orders,
                order_sales,
                *periods.year_to_date(as_of)
            ),
            "category_scorecard": partial(category_scorecard, category_totals),
            "sku_leaderboard": partial(sku_leaderboard, product_sales, products),
            "revenue_growth": partial(revenue_growth, monthly_revenue(order_sales)),
            "inventory_status_panel": partial(
                inventory_status_panel, orders, items, products, as_of
            ),
        },
    )
    return cast_numeric_types(store.read("cards"))


def look_up_cards(spark: SparkSession, dashboard_dir: str, region: str) -> DataFrame:
    """Return a region's published cards, falling back to the total if the region is unknown."""
    return cast_numeric_types(
        regions.select_region_cards(Store(spark, dashboard_dir).read("cards"), region)
    )
