"""Incremental merges of order batches into the daily sales and inventory tables.

A batch is an inbox directory with a `shop_orders` extract and an `order_items` extract containing
all line items of those orders. Processed order IDs are committed with the totals, so each order is
counted once even if it is redelivered under another batch name or with a later `loaded_at`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.money import cents_to_wide_euros
from tallyframe.jobs import merging
from tallyframe.operators.dedup import keep_first
from tallyframe.plans.output import cast_numeric_types
from tallyframe.plans.sales import facts
from tallyframe.plans.sales.inventory import get_stocked_products
from tallyframe.sources.extracts import read_extract, read_extracts
from tallyframe.sources.store import Append, Change, Replace, Store
from tallyframe.sources.workspace import eager_checkpoint, staged

COUNTED_ORDERS = "counted_orders"


def daily_sales_upsert(
    spark: SparkSession, inbox: str, input_dir: str, output_dir: str
) -> DataFrame:
    """Upsert new order batches into `daily_sales` by date and category, and return the table.

    Products are read from `input_dir`. Late-arriving orders always update their original date.
    """
    store = Store(spark, output_dir)
    products = read_extract(spark, input_dir, "products")
    max_loaded_at = F.max("last_loaded_at")
    combine = merging.make_sum_combiner(
        "order_date", "category_name", last_loaded_at=max_loaded_at
    )

    def merge_batch(batch_dir: str) -> dict[str, Change]:
        orders, items = _read_unprocessed_sales(store, batch_dir)
        new_sales = facts.category_orders(orders, items, products).select(
            "order_date",
            "category_name",
            F.lit(1).alias("orders"),
            "units",
            cents_to_wide_euros("revenue_cents").alias("revenue"),
            cents_to_wide_euros("profit_cents").alias("gross_profit"),
            F.col("loaded_at").alias("last_loaded_at"),
        )
        daily_totals = eager_checkpoint(combine(new_sales))
        partition = merging.quarter_partition("order_date")
        return {
            "daily_sales": merging.upsert(
                store, "daily_sales", daily_totals, partition, combine
            ),
            COUNTED_ORDERS: _mark_orders_counted(orders),
        }

    merging.merge_pending(store, inbox, merge_batch)
    return cast_numeric_types(store.read("daily_sales"))


def inventory_depletion_merge(
    spark: SparkSession, inbox: str, input_dir: str, output_dir: str
) -> DataFrame:
    """Deduct new order batches from the `inventory` table and return the current stock levels.

    The first run initializes stock counts from the products in `input_dir`. A sale is deducted only
    if it arrived after its product's stock count, because the count already reflects earlier sales.
    Each batch appends one delta row per product sold, so read the table with `read_inventory`.
    """
    store = Store(spark, output_dir)
    if "inventory" not in store:
        initial_inventory = _build_initial_inventory(
            read_extract(spark, input_dir, "products")
        )
        store.commit({"inventory": Replace(initial_inventory)})

    def merge_batch(batch_dir: str) -> dict[str, Change]:
        orders, items = _read_unprocessed_sales(store, batch_dir)
        deltas = _build_inventory_deltas(
            store.read("inventory"), facts.sale_lines(orders, items)
        )
        return {
            "inventory": Append(deltas),
            COUNTED_ORDERS: _mark_orders_counted(orders),
        }

    merging.merge_pending(store, inbox, merge_batch)
    return read_inventory(spark, output_dir)


def read_inventory(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the stock level of each product in `inventory` after all merged batches."""
    stock_on_hand = F.col("counted_stock") - F.col("units_deducted")
    return _aggregate_by_product(Store(spark, output_dir).read("inventory")).select(
        "product_id",
        "units_deducted",
        stock_on_hand.alias("stock_on_hand"),
        "reorder_point",
        "last_updated",
        (stock_on_hand <= F.col("reorder_point")).alias("needs_reorder"),
    )


def fold_inventory(spark: SparkSession, output_dir: str) -> DataFrame:
    """Compact the `inventory` table to one row per product. Run this between merges."""
    return merging.compact_table(
        Store(spark, output_dir), "inventory", _aggregate_by_product
    )


def _build_initial_inventory(products: DataFrame) -> DataFrame:
    return get_stocked_products(products).select(
        "product_id",
        F.lit(0).cast("long").alias("units_deducted"),
        "last_updated",
        F.col("stock_on_hand").alias("counted_stock"),
        F.col("last_updated").alias("counted_at"),
        "reorder_point",
    )


def _build_inventory_deltas(inventory: DataFrame, sales: DataFrame) -> DataFrame:
    """Build one inventory delta row per product sold, with the stock count columns set to null."""
    baseline = inventory.filter(F.col("counted_stock").isNotNull()).select(
        "product_id", "counted_at"
    )
    return (
        staged(sales.select("product_id", "quantity", "loaded_at"))
        .join(baseline, "product_id")
        .filter(facts.arrived_after("counted_at"))
        # Grouping directly on the join key would stop Spark from splitting skewed join partitions.
        .groupBy(F.struct("product_id").alias("product"))
        .agg(
            F.sum("quantity").alias("units_deducted"),
            F.max("loaded_at").alias("last_updated"),
        )
        .select("product.product_id", "units_deducted", "last_updated")
        .unionByName(inventory.limit(0), allowMissingColumns=True)
    )


def _aggregate_by_product(inventory: DataFrame) -> DataFrame:
    max_cols = ("last_updated", "counted_stock", "counted_at", "reorder_point")
    return merging.make_sum_combiner(
        "product_id", **{name: F.max(name) for name in max_cols}
    )(inventory)


def _read_unprocessed_sales(
    store: Store, batch_dir: str
) -> tuple[DataFrame, DataFrame]:
    orders, items = read_extracts(store.spark, batch_dir, "shop_orders", "order_items")
    orders = facts.completed(orders)
    if COUNTED_ORDERS in store:
        orders = merging.exclude_existing_keys(
            orders, store.read(COUNTED_ORDERS), "order_id"
        )
    return staged(keep_first(orders, ["order_id"], ["loaded_at"])), items


def _mark_orders_counted(orders: DataFrame) -> Append:
    return Append(orders.select("order_id"))
