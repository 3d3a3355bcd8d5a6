"""Inventory reports: demand, stock cover, reorder alerts and slow-moving products."""

from collections.abc import Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.rounding import ratio
from tallyframe.functions.values import zero_if_null
from tallyframe.operators.cleaning import union_by_name, add_missing_columns
from tallyframe.plans.sales import facts

STOCK_COLUMNS = ("stock_on_hand", "reorder_point", "last_updated")
DEFAULT_REORDER_POINT = 20

# Lookback window for average demand, and target stock cover, both in days.
DEMAND_DAYS = 90
COVER_DAYS = 14

# Stock statuses, most urgent first.
REORDER_NOW, LOW_STOCK, STOCK_OK = STOCK_STATUSES = (
    "⚠ REORDER NOW",
    "⚡ LOW — MONITOR",
    "OK",
)


def get_stocked_products(products: DataFrame) -> DataFrame:
    """Return products that have a stock record, filling null reorder points with the default."""
    return products.filter(F.col("stock_on_hand").isNotNull()).fillna(
        {"reorder_point": DEFAULT_REORDER_POINT}
    )


def append_inventory_extracts(
    extracts: Mapping[str, DataFrame], loaded_at: datetime
) -> DataFrame:
    """Union named inventory extracts, adding any missing stock columns.

    Missing columns default to zero stock, `DEFAULT_REORDER_POINT` and the `loaded_at` timestamp.
    """
    defaults = {
        "stock_on_hand": F.lit(0),
        "reorder_point": F.lit(DEFAULT_REORDER_POINT),
        "last_updated": F.lit(loaded_at.isoformat()).cast("timestamp_ntz"),
    }
    return union_by_name(
        add_missing_columns(df, defaults).select(
            "product_id", *STOCK_COLUMNS, F.lit(name).alias("extract_name")
        )
        for name, df in extracts.items()
    )


def is_in_demand_window(as_of: date, demand_days: int = DEMAND_DAYS) -> Column:
    """Check whether the order date is on or after the start of the demand lookback window."""
    return F.col("order_date") >= as_of - timedelta(days=demand_days)


def stock_cover(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    as_of: date,
    demand_days: int = DEMAND_DAYS,
    cover_days: int = COVER_DAYS,
    demand: DataFrame | None = None,
) -> DataFrame:
    """Compute average daily demand, days of stock and stock status for each stocked product.

    Demand covers sales from `demand_days` before `as_of` onwards, including pre-orders. A product
    is flagged for reorder at or below its reorder point, and as low if its stock covers at most
    `cover_days` of demand. Pass pre-aggregated `units_sold` per `product_id` as `demand` to avoid
    reading `orders` and `items`.
    """
    if demand is None:
        demand = facts.product_sales(
            orders.filter(is_in_demand_window(as_of, demand_days)), items
        )
    units = zero_if_null("units_sold")
    scaled_stock = F.col("stock_on_hand").cast("long") * demand_days
    status = (
        F.when(F.col("stock_on_hand") <= F.col("reorder_point"), REORDER_NOW)
        .when((units > 0) & (scaled_stock <= units * cover_days), LOW_STOCK)
        .otherwise(STOCK_OK)
    )
    return (
        get_stocked_products(products)
        .join(demand, "product_id", "left")
        .select(
            "product_id",
            "sku",
            "product_name",
            "category_name",
            "stock_on_hand",
            "reorder_point",
            ratio(units, F.lit(demand_days), 2).alias("avg_daily_units"),
            ratio(scaled_stock, units, 0).cast("long").alias("days_of_stock"),
            status.alias("stock_status"),
        )
    )


def reorder_alerts(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    as_of: date,
    demand_days: int = DEMAND_DAYS,
    cover_days: int = COVER_DAYS,
    demand: DataFrame | None = None,
) -> DataFrame:
    """Return `stock_cover` sorted by most urgent status, then by lowest stock."""
    urgency = F.array_position(F.lit(list(STOCK_STATUSES)), F.col("stock_status"))
    cover = stock_cover(orders, items, products, as_of, demand_days, cover_days, demand)
    return cover.orderBy(urgency, "stock_on_hand", "product_id")


def slow_movers(
    product_sales: DataFrame, products: DataFrame, k: int = 10
) -> DataFrame:
    """Rank the bottom `k` products by units sold, including unsold ones; ties go to higher stock."""
    sort_keys = ["units_sold", F.desc_nulls_last("stock_on_hand"), "product_id"]
    return (
        products.join(product_sales, "product_id", "left")
        .withColumn("units_sold", zero_if_null("units_sold"))
        .orderBy(*sort_keys)
        .limit(k)
        .select(
            "product_id",
            F.row_number().over(Window.orderBy(*sort_keys)).alias("slow_rank"),
            "sku",
            "product_name",
            "category_name",
            "units_sold",
            "stock_on_hand",
            (F.col("stock_on_hand") * F.col("cost_price")).alias("stock_value"),
            "last_sold",
        )
    )


def moving_daily_demand(
    daily_product_sales: DataFrame, window_days: int = DEMAND_DAYS
) -> DataFrame:
    """Compute the moving average of daily units for each product and day with sales.

    Days without sales count as zero. The window runs over daily aggregates, so each partition has
    at most one row per calendar day.
    """
    product_window = Window.partitionBy("product_id").orderBy(F.unix_date("order_date"))
    # Spark computes running sums incrementally, but would recompute a sliding frame for every row.
    running_total, total_before_window = (
        F.sum("units").over(product_window.rangeBetween(Window.unboundedPreceding, end))
        for end in (Window.currentRow, -window_days)
    )
    total_col = f"units_{window_days}d"
    return (
        daily_product_sales.select("product_id", "order_date", "units")
        .withColumn(total_col, running_total - zero_if_null(total_before_window))
        .withColumn("avg_daily_units", ratio(total_col, F.lit(window_days), 2))
    )
