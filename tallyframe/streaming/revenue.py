"""Daily revenue per region from separate streams of orders and order lines.

A stream-stream join would keep every line in state indefinitely, with all lines of an order in one
task. Instead, the streams are unioned and aggregated by order, so the state holds one row of
running totals per order. That row determines whether the order is counted yet, while the
micro-batch's own rows, which bypass the stateful aggregation, provide the delta.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyframe.functions.money import cents_to_wide_euros
from tallyframe.functions.values import flag, zero_if_null
from tallyframe.jobs.merging import quarter_partition, make_sum_combiner, upsert
from tallyframe.plans.output import cast_numeric_types
from tallyframe.plans.sales import facts
from tallyframe.sources.extracts import read_extract
from tallyframe.sources.store import Change, Store
from tallyframe.sources.workspace import eager_checkpoint
from tallyframe.streaming import micro_batches
from tallyframe.streaming.micro_batches import DEFAULT_STREAM_OPTIONS, StreamOptions


def start_region_revenue(
    spark: SparkSession,
    orders_inbox: str,
    items_inbox: str,
    input_dir: str,
    output_dir: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> list[StreamingQuery]:
    """Start the stream that maintains revenue, line counts and order counts per region and day.

    Customers are read from `input_dir`. A line may arrive any time before or after its order.
    """
    store = Store(spark, output_dir)
    orders = micro_batches.read_inbox_stream(
        spark, orders_inbox, "shop_orders", options
    )
    items = micro_batches.read_inbox_stream(spark, items_inbox, "order_items", options)
    sum_by_region_day = make_sum_combiner("region_name", "order_date")

    def merge_deltas(deltas: DataFrame) -> dict[str, Change]:
        customers = read_extract(spark, input_dir, "shop_customers")
        with_region = deltas.join(
            customers.select("customer_id", "region_name"), "customer_id"
        )
        daily = eager_checkpoint(sum_by_region_day(with_region.drop("customer_id")))
        partition = quarter_partition("order_date")
        return {
            "daily_revenue": upsert(
                store, "daily_revenue", daily, partition, sum_by_region_day
            )
        }

    totals = _order_totals(orders, items)
    return [
        micro_batches.start_merge_stream(
            totals, store, _compute_order_deltas, merge_deltas, options
        )
    ]


def read_region_revenue(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the totals per region and day, as of the last completed micro-batch."""
    return cast_numeric_types(Store(spark, output_dir).read("daily_revenue"))


def _order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Union a micro-batch's rows with each affected order's running totals, flagged `so_far`."""
    headers = facts.completed(orders).select("order_id", "customer_id", "order_date")
    lines = items.select("order_id", facts.line_cents().alias("cents"))
    batch_rows = headers.unionByName(lines, allowMissingColumns=True).withColumns(
        {
            "line_count": flag(F.col("cents").isNotNull()).cast("long"),
            "cents": zero_if_null("cents"),
        }
    )
    header_aggs = {name: F.max(name) for name in ("customer_id", "order_date")}
    totals = make_sum_combiner("order_id", **header_aggs)(batch_rows).withColumn(
        "so_far", F.lit(True)
    )
    return totals.unionByName(batch_rows.withColumn("so_far", F.lit(False)))


def _compute_order_deltas(totals: DataFrame) -> DataFrame:
    def running_value(name: str) -> Column:
        return F.max(F.when(F.col("so_far"), F.col(name)))

    def batch_sum(name: str) -> Column:
        return F.sum(F.when(~F.col("so_far"), F.col(name)))

    has_new_header = F.bool_or(~F.col("so_far") & F.col("order_date").isNotNull())
    # An order is first counted once its header and its first line have both arrived.
    is_newly_counted = has_new_header | (
        batch_sum("line_count") == running_value("line_count")
    )
    deltas = {
        name: F.when(is_newly_counted, running_value(name)).otherwise(batch_sum(name))
        for name in ("cents", "line_count")
    }
    return (
        totals.groupBy("order_id")
        .agg(
            running_value("customer_id").alias("customer_id"),
            running_value("order_date").alias("order_date"),
            cents_to_wide_euros(deltas["cents"]).alias("revenue"),
            deltas["line_count"].alias("line_count"),
            flag(is_newly_counted).alias("orders"),
        )
        .filter(F.col("order_date").isNotNull() & (F.col("line_count") > 0))
        .drop("order_id")
    )
