"""Sales database load and reporting jobs."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.jobs.loading import (
    check_extract,
    reconcile,
    replace_database,
    surrogate_key,
)
from tallyframe.jobs.reporting import control_totals, publish_reports
from tallyframe.plans.quality import rules
from tallyframe.plans.sales import facts, revenue
from tallyframe.plans.sales.buyers import customer_lifetime_value, repeat_purchase_rate
from tallyframe.plans.sales.inventory import (
    STOCK_COLUMNS,
    is_in_demand_window,
    reorder_alerts,
    get_stocked_products,
)
from tallyframe.sources.extracts import PERIOD_END
from tallyframe.sources.store import Replace, Store
from tallyframe.sources.workspace import (
    run_concurrently,
    resolve_output_folder,
    staged,
    stage_concurrently,
    staging,
)

TABLE_BY_EXTRACT = {
    "shop_customers": "customers",
    "products": "products",
    "shop_orders": "orders",
    "order_items": "order_items",
}

CONTROL_COLUMNS = {
    "monthly_revenue": "gross_revenue",
    "category_revenue": "gross_profit",
    "top_skus": "total_revenue",
    "region_revenue": "unique_customers",
    "repeat_purchase_rate": "repeat_customers",
    "customer_lifetime_value": "lifetime_revenue",
    "reorder_alerts": "days_of_stock",
    "revenue_growth": "prev_month_revenue",
    "refund_rate": "refunded_revenue",
}


def sales_database_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the seven sales tables from the extracts and return loaded and rejected row counts.

    Rows that violate a constraint are quarantined with their rejection reasons. Rejections cascade
    to child rows to preserve referential integrity.
    """
    database = Store(spark, resolve_output_folder(spark, output_dir))
    _load_database(database, input_dir)
    return reconcile(database, input_dir, TABLE_BY_EXTRACT)


def sales_reporting_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = PERIOD_END,
) -> DataFrame:
    """Load the sales database, publish its nine reports, and return their control totals.

    Tables are written to `<output_dir>/database` and reports to `<output_dir>/reports`.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    database = Store(spark, f"{output_dir}/database")
    _load_database(database, input_dir)
    reports = Store(spark, f"{output_dir}/reports")
    _build_reports(database, reports, as_of)
    return control_totals(reports, CONTROL_COLUMNS)


@staging()
def _load_database(database: Store, input_dir: str) -> None:
    validate = partial(check_extract, database.spark, input_dir)
    customers, products = run_concurrently(
        database.spark,
        {
            "customers": partial(
                validate,
                "shop_customers",
                rules.FULL_NAME_LENGTH_RULE,
                rules.UNIQUE_CUSTOMER_EMAIL,
            ),
            "products": partial(validate, "products", rules.UNIQUE_PRODUCT_SKU),
        },
    ).values()
    orders = validate("shop_orders", customers.as_parent())
    items = validate("order_items", products.as_parent(), orders.as_parent())

    customers_df = customers.accepted.withColumn(
        "region_id", surrogate_key("region_name")
    )
    products_df = products.accepted.withColumn(
        "category_id", surrogate_key("category_name")
    )
    tables = {
        "regions": customers_df.select("region_id", "region_name").distinct(),
        "customers": customers_df.drop("region_name"),
        "categories": products_df.select("category_id", "category_name").distinct(),
        "products": products_df.drop("category_name", *STOCK_COLUMNS),
        "inventory": get_stocked_products(products_df).select(
            "product_id", *STOCK_COLUMNS
        ),
        "orders": orders.accepted,
        "order_items": items.accepted,
    }
    replace_database(database, tables, [customers, products, orders, items])


@staging()
def _build_reports(database: Store, reports: Store, as_of: date) -> None:
    orders = database.read("orders")
    items = database.read("order_items")
    customers = database.read("customers").join(database.read("regions"), "region_id")
    # Spark can split join partitions skewed by best sellers only if the other side is a plain scan.
    products = staged(
        database.read("products")
        .join(database.read("inventory"), "product_id", "left")
        .join(database.read("categories"), "category_id")
    )
    recent_units = F.sum(F.when(is_in_demand_window(as_of), F.col("quantity")))
    by_order, by_category, by_product = stage_concurrently(
        facts.order_sales(orders, items),
        facts.category_totals(orders, items, products),
        facts.product_sales(orders, items, recent_units=recent_units),
    )
    demand = by_product.select("product_id", F.col("recent_units").alias("units_sold"))
    by_customer = staged(facts.customer_sales(by_order))
    monthly_revenue = reports.prepare(
        "monthly_revenue", Replace(revenue.monthly_revenue(by_order))
    )
    publish_reports(
        reports,
        {
            "category_revenue": partial(revenue.category_revenue, by_category),
            "top_skus": partial(revenue.top_skus, by_product, products),
            "region_revenue": partial(revenue.region_revenue, by_customer, customers),
            "repeat_purchase_rate": partial(repeat_purchase_rate, orders),
            "customer_lifetime_value": partial(
                customer_lifetime_value, by_customer, customers
            ),
            "reorder_alerts": partial(
                reorder_alerts, orders, items, products, as_of, demand=demand
            ),
            "revenue_growth": partial(revenue.revenue_growth, monthly_revenue),
            "refund_rate": partial(revenue.refund_rate, by_category),
        },
    )
