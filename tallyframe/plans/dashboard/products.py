"""Dashboard panels for categories, best sellers and inventory."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.rounding import percent
from tallyframe.functions.values import map_values
from tallyframe.operators.ordered import with_running_totals
from tallyframe.plans.sales import inventory, revenue
from tallyframe.sources.workspace import eager_checkpoint

# Dashboard status code and badge for each stock status.
STATUS_CODES = {
    inventory.REORDER_NOW: "alert",
    inventory.LOW_STOCK: "warn",
    inventory.STOCK_OK: "ok",
}
STATUS_BADGES = {"alert": "⚠ Reorder", "warn": "⚡ Low", "ok": "OK"}


def category_scorecard(category_totals: DataFrame) -> DataFrame:
    """Return revenue, share, margin and refunded lines per 100 orders for categories with sales."""
    return revenue.with_revenue_share(category_totals).select(
        "category_name",
        "revenue",
        "share_pct",
        percent("gross_profit", "revenue", 0).alias("margin_pct"),
        percent("refunded_lines", "total_orders").alias("refund_pct"),
    )


def category_mix(product_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Rank categories by revenue, with individual and cumulative revenue shares."""
    category_revenue = eager_checkpoint(
        product_sales.join(products, "product_id")
        .groupBy("category_name")
        .agg(F.sum("revenue").alias("revenue"))
    )
    ranked = with_running_totals(
        category_revenue,
        [F.desc("revenue"), "category_name"],
        {"rows": F.lit(1), "revenue": "revenue"},
    )
    return ranked.select(
        "category_name",
        F.col("running_rows").alias("revenue_rank"),
        "revenue",
        percent("revenue", "total_revenue").alias("share_pct"),
        percent("running_revenue", "total_revenue").alias("cumulative_share_pct"),
    ).orderBy("revenue_rank")


def sku_leaderboard(
    product_sales: DataFrame, products: DataFrame, k: int = 6
) -> DataFrame:
    """Return the top `k` products by revenue, with revenue as a percentage of the top product's."""
    rank_window = Window.orderBy(F.desc("total_revenue"), "product_id")
    top_revenue = F.first("total_revenue").over(rank_window)
    return revenue.top_skus(product_sales, products, k).select(
        "product_id",
        F.row_number().over(rank_window).alias("revenue_rank"),
        "product_name",
        F.col("total_revenue").alias("revenue"),
        percent("gross_profit", "total_revenue", 0).alias("margin_pct"),
        percent("total_revenue", top_revenue, 0).alias("pct_of_leader"),
    )


def inventory_status_panel(
    orders: DataFrame, items: DataFrame, products: DataFrame, as_of: date
) -> DataFrame:
    """Return each stocked product's status code, badge and stock label, e.g. `12 / 25 rp`."""
    status_code = map_values("stock_status", STATUS_CODES)
    stock_label = F.concat("stock_on_hand", F.lit(" / "), "reorder_point", F.lit(" rp"))
    return inventory.stock_cover(orders, items, products, as_of).select(
        "product_id",
        "sku",
        "product_name",
        status_code.alias("status_code"),
        map_values(status_code, STATUS_BADGES).alias("status_label"),
        stock_label.alias("stock_label"),
    )
