"""Reorder alerts from a stream of orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyframe.jobs.merging import compact_table, make_sum_combiner
from tallyframe.operators.dedup import keep_first
from tallyframe.operators.ordered import with_running_totals
from tallyframe.plans.sales import facts
from tallyframe.plans.sales.inventory import get_stocked_products
from tallyframe.sources.extracts import read_extract
from tallyframe.sources.store import Append, Change, Replace, Store
from tallyframe.sources.workspace import eager_checkpoint, staged
from tallyframe.streaming import micro_batches
from tallyframe.streaming.micro_batches import DEFAULT_STREAM_OPTIONS, StreamOptions

ARRIVAL_ORDER = ("loaded_at", "order_id")


def start_stock_alerts(
    spark: SparkSession,
    inbox: str,
    input_dir: str,
    output_dir: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> list[StreamingQuery]:
    """Start a stream that alerts once per product when its stock falls to the reorder point.

    Order files must arrive in `loaded_at` order, after their line items have landed in the
    `order_items` extract in `input_dir`. The first run initializes the watch list with the products
    in `input_dir` stocked above their reorder point. A product is not monitored after its alert.
    """
    store = Store(spark, output_dir)
    if "watched" not in store:
        store.commit(
            {
                "watched": Replace(
                    _build_watch_list(read_extract(spark, input_dir, "products"))
                )
            }
        )

    def merge_batch(orders: DataFrame) -> dict[str, Change]:
        ordered_units = staged(
            _sum_ordered_units(orders, read_extract(spark, input_dir, "order_items"))
        )
        current_stock = staged(
            _get_current_stock(
                store.read("watched").join(ordered_units, "product_id", "left_semi")
            )
        )
        movements = ordered_units.join(current_stock, "product_id").filter(
            facts.arrived_after("counted_at")
        )
        alerts, stock_deltas = _apply_stock_movements(eager_checkpoint(movements))
        return {"alerts": Append(alerts), "watched": Append(stock_deltas)}

    order_stream = micro_batches.read_inbox_stream(spark, inbox, "shop_orders", options)
    return [
        micro_batches.start_merge_stream(
            order_stream, store, facts.completed, merge_batch, options
        )
    ]


def read_stock_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return all alerts raised as of the last completed micro-batch."""
    return Store(spark, output_dir).read("alerts")


def fold_stock_watch(spark: SparkSession, output_dir: str) -> DataFrame:
    """Compact the stock stream's watch list to one row per product. Stop the stream first."""
    return compact_table(Store(spark, output_dir), "watched", _get_current_stock)


def _build_watch_list(products: DataFrame) -> DataFrame:
    return (
        get_stocked_products(products)
        .filter(F.col("stock_on_hand") > F.col("reorder_point"))
        .select(
            "product_id",
            F.col("stock_on_hand").cast("long").alias("stock"),
            "reorder_point",
            F.col("last_updated").alias("counted_at"),
            F.lit(True).alias("enough"),
        )
    )


def _get_current_stock(watched: DataFrame) -> DataFrame:
    """Return the current stock (initial stock plus deltas) of each product without an alert."""
    static_aggs = {
        col_name: F.max(col_name) for col_name in ("reorder_point", "counted_at")
    }
    return make_sum_combiner("product_id", **static_aggs, enough=F.bool_and("enough"))(
        watched
    ).filter("enough")


def _sum_ordered_units(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Return total `units` per order and product, aggregating only the given orders' line items."""
    # Literal bounds are pushed down to Parquet statistics, which skips most files if order IDs
    # increase with arrival time.
    min_order_id, max_order_id = orders.agg(
        F.min("order_id"), F.max("order_id")
    ).first()
    return (
        order_items.filter(F.col("order_id").between(min_order_id, max_order_id))
        .join(orders, "order_id")
        # Grouping directly on the join key would prevent skew-join splitting of very large orders.
        .groupBy("product_id", F.struct(*ARRIVAL_ORDER).alias("arrival"))
        .agg(F.sum("quantity").alias("units"))
        .select("product_id", "arrival.*", "units")
    )


def _apply_stock_movements(movements: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the new alerts and one watch list delta row per affected product."""
    running_totals = with_running_totals(
        movements, ARRIVAL_ORDER, {"units": "units"}, ["product_id"]
    )
    stock_after = F.col("stock") - F.col("running_units")
    stock_levels = running_totals.withColumns(
        {"stock_after": stock_after, "enough": stock_after > F.col("reorder_point")}
    )
    # False sorts first, so this selects the first order that reaches the reorder point, if any.
    product_status = eager_checkpoint(
        keep_first(stock_levels, ["product_id"], ["enough", *ARRIVAL_ORDER])
    )
    alerts = product_status.filter(~F.col("enough")).select(
        "product_id",
        "order_id",
        F.col("loaded_at").alias("alerted_at"),
        "stock_after",
        "reorder_point",
    )
    stock_delta = (-F.col("total_units")).alias("stock")
    return alerts, product_status.select(
        "product_id", stock_delta, "reorder_point", "counted_at", "enough"
    )
