"""Monthly stock ledger per product, built from stock counts, deliveries and sales.

A stock count resets the balance, so closing stock is the latest count plus subsequent movements.
This only requires aggregates per product and month, so individual movements are never sorted.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.dates import month_label, month_number
from tallyframe.functions.values import flag, zero_if_null
from tallyframe.operators.periods import fill_periods
from tallyframe.plans.sales import facts
from tallyframe.sources.workspace import staged

COUNT, DELIVERY = "count", "delivery"


def validate_stock_log(stock_log: DataFrame, products: DataFrame) -> DataFrame:
    """Add a `reasons` array of validation failures to the stock log, empty for valid rows."""
    failure_conditions = {
        "unknown product": F.isnull("known"),
        "unusable kind": ~F.coalesce(F.col("kind").isin(COUNT, DELIVERY), F.lit(False)),
        "missing units": F.isnull("units"),
    }
    reasons = F.array_compact(
        F.array(
            *[
                F.when(condition, reason)
                for reason, condition in failure_conditions.items()
            ]
        )
    )
    product_lookup = products.select("product_id", F.lit(True).alias("known"))
    return stock_log.join(product_lookup, "product_id", "left").select(
        *stock_log.columns, reasons.alias("reasons")
    )


def stock_ledger(
    stock_log: DataFrame, orders: DataFrame, items: DataFrame, as_of: date
) -> DataFrame:
    """Compute each product's monthly stock balances and movements from its first count to `as_of`.

    `stock_log` must contain only valid rows. `count_adjustment` is the change due to stock counts,
    such as shrinkage. When timestamps tie, counts apply after other movements, and the highest
    `entry_id` takes precedence.
    """
    stock_log = stock_log.filter(F.col("logged_at").cast("date") <= as_of)
    sales = facts.sale_lines(
        orders.filter(F.col("loaded_at").cast("date") <= as_of), items
    )
    stock_counts = staged(_monthly_counts(stock_log))
    measure_cols = ["delivered", "sold", "since_count", "counted", "first_units"]
    count_measures = stock_counts.select(
        "product_id",
        "month",
        F.col("last.units").alias("since_count"),
        F.lit(1).alias("counted"),
        F.col("first.units").alias("first_units"),
    )
    # These windows run over monthly aggregates, so partition size is bounded by the month count.
    product_window = Window.partitionBy("product_id").orderBy("month")
    tracked_months = (
        _monthly_flows(stock_log, sales, stock_counts)
        .unionByName(count_measures, allowMissingColumns=True)
        .groupBy("product_id", "month")
        .agg(*[zero_if_null(F.sum(name)).alias(name) for name in measure_cols])
        .withColumn("tracked", F.max("counted").over(product_window))
        .filter(F.col("tracked") == 1)
    )
    net_movement = F.col("delivered") - F.col("sold")
    balance_offset = F.when(
        F.col("counted") == 1, F.col("since_count") - F.col("moved")
    )
    opening_stock = F.coalesce(
        F.lag("closing_stock").over(product_window), "first_units"
    )
    return (
        fill_periods(
            tracked_months, "month", ["product_id"], last=month_number(F.lit(as_of))
        )
        .withColumn("moved", F.sum(net_movement).over(product_window))
        .withColumn(
            "closing_stock",
            F.col("moved") + F.last(balance_offset, True).over(product_window),
        )
        .withColumn("opening_stock", opening_stock)
        .select(
            "product_id",
            month_label("month").alias("month"),
            "opening_stock",
            "delivered",
            "sold",
            (F.col("closing_stock") - F.col("opening_stock") - net_movement).alias(
                "count_adjustment"
            ),
            "closing_stock",
        )
    )


def _monthly_counts(stock_log: DataFrame) -> DataFrame:
    """Return each product's `last` stock count per month, plus `first` in its earliest month."""
    count_entry = F.struct("logged_at", "entry_id", "units")
    is_first_month = F.col("month") == F.min("month").over(
        Window.partitionBy("product_id")
    )
    return (
        stock_log.filter(F.col("kind") == COUNT)
        .groupBy("product_id", month_number("logged_at").alias("month"))
        .agg(F.min(count_entry).alias("first"), F.max(count_entry).alias("last"))
        .withColumn("first", F.when(is_first_month, F.col("first")))
    )


def _monthly_flows(
    stock_log: DataFrame, sales: DataFrame, stock_counts: DataFrame
) -> DataFrame:
    deliveries = stock_log.filter(F.col("kind") == DELIVERY).select(
        "product_id", F.col("logged_at").alias("at"), F.col("units").alias("delivered")
    )
    sale_movements = sales.select(
        "product_id", F.col("loaded_at").alias("at"), F.col("quantity").alias("sold")
    )
    net_movement = zero_if_null("delivered").cast("long") - zero_if_null("sold")
    return (
        deliveries.unionByName(sale_movements, allowMissingColumns=True)
        .withColumn("month", month_number("at"))
        .join(stock_counts, ["product_id", "month"], "left")
        .filter(F.isnull("first") | (F.col("at") > F.col("first.logged_at")))
        # Grouping directly by the join keys would prevent Spark from splitting skewed partitions.
        .groupBy(F.struct("product_id", "month").alias("key"))
        .agg(
            F.sum("delivered").alias("delivered"),
            F.sum("sold").alias("sold"),
            F.sum(net_movement * flag(F.col("at") > F.col("last.logged_at"))).alias(
                "since_count"
            ),
        )
        .select("key.*", "delivered", "sold", "since_count")
    )
