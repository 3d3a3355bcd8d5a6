"""Estimates of revenue lost to stockouts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.money import cents_to_euros
from tallyframe.functions.rounding import ratio
from tallyframe.functions.values import zero_if_null
from tallyframe.plans.sales import facts
from tallyframe.plans.sales.inventory import DEMAND_DAYS, get_stocked_products
from tallyframe.sources.workspace import staged

IN_STOCK = "in stock"
OUT_OF_STOCK = "out of stock"
UNCONFIRMED = "unconfirmed"


def stockout_lost_revenue(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    as_of: date,
    demand_days: int = DEMAND_DAYS,
) -> DataFrame:
    """Estimate each stocked product's lost sales between its stockout date and `as_of`.

    `stock_left` is the latest stock count minus sales loaded after it, or minus all sales if the
    count has no timestamp. A stockout starts with the order that sold the last unit, or the count
    that recorded no stock. Sales after that point imply a delivery not reflected in the count, so
    the product is marked `unconfirmed` and no loss is reported.

    Losses are the average daily units and revenue over the `demand_days` ending on the stockout
    date, multiplied by the days out of stock. Results are sorted by lost revenue, descending.
    """
    sales = staged(
        facts.sale_lines(orders, items)
        .groupBy("product_id", "loaded_at", "order_date")
        .agg(F.sum("quantity").alias("units"), F.sum(facts.line_cents()).alias("cents"))
    )
    stock_levels = staged(_stock_levels(get_stocked_products(products), sales))
    daily_sales = sales.groupBy("product_id", "order_date").agg(
        F.sum("units").alias("units"), F.sum("cents").alias("cents")
    )
    baseline_demand = (
        daily_sales.join(stock_levels.select("product_id", "out_since"), "product_id")
        .filter(F.datediff("out_since", "order_date").between(0, demand_days - 1))
        .groupBy("product_id")
        .agg(
            F.sum("units").alias("units"),
            cents_to_euros(F.sum("cents")).alias("revenue"),
        )
    )
    days_out = F.greatest(F.datediff(F.lit(as_of), "out_since"), F.lit(0))
    loss_cols = [
        ratio(F.greatest(name, F.lit(0)) * days_out, F.lit(demand_days), 2).alias(
            f"lost_{name}"
        )
        for name in ("units", "revenue")
    ]
    return (
        stock_levels.join(baseline_demand, "product_id", "left")
        .select(*stock_levels.columns, days_out.alias("days_out"), *loss_cols)
        .orderBy(F.desc("lost_revenue"), "product_id")
    )


def _stock_levels(products: DataFrame, sales: DataFrame) -> DataFrame:
    units = F.col("units")
    sales_since_count = (
        sales.join(products.select("product_id", "last_updated"), "product_id")
        .filter(facts.arrived_after("last_updated"))
        # Grouping directly by the join key would prevent Spark from splitting skewed partitions.
        .groupBy(F.struct("product_id").alias("product"))
        .agg(
            F.sum(units).alias("sold"),
            F.max(F.when(units > 0, F.struct("loaded_at", "order_date", units))).alias(
                "last"
            ),
        )
        .select("product.product_id", "sold", "last")
    )
    remaining_stock = F.col("stock_on_hand") - zero_if_null("sold")
    last_sale = F.col("last")
    status = (
        F.when(remaining_stock > 0, IN_STOCK)
        .when(remaining_stock + last_sale["units"] <= 0, UNCONFIRMED)
        .otherwise(OUT_OF_STOCK)
    )
    stockout_date = F.coalesce(last_sale["loaded_at"], "last_updated").cast("date")
    return products.join(sales_since_count, "product_id", "left").select(
        "product_id",
        "sku",
        "product_name",
        "category_name",
        remaining_stock.alias("stock_left"),
        status.alias("stock_status"),
        F.when(status == OUT_OF_STOCK, stockout_date).alias("out_since"),
    )
