"""Test non-broadcast joins where one order, product or customer accounts for a third of the rows.

AQE only optimizes skewed joins for certain plan shapes, so a minor edit can silently disable it.
"""

import pytest
from pyspark.sql import functions as F

from tallyframe.operators.constraints import (
    References,
    find_orphan_rows,
    with_violation_reasons,
)
from tallyframe.plans.sales import facts
from tallyframe.sources.workspace import stage_concurrently
from tests.helpers import executed_plan, settings, values

SCALED_DOWN_LIMITS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def make_skewed_key(name: str, num_keys: int):
    row_hash = F.abs(F.xxhash64("id", F.lit(name)))
    return F.when(row_hash % 3 == 0, 0).otherwise(row_hash % num_keys).alias(name)


@pytest.fixture(scope="module")
def shop(spark):
    def make_table(num_rows: int, key: str, *columns):
        return spark.range(num_rows, numPartitions=8).select(
            F.col("id").alias(key), *columns
        )

    price = (F.col("id") % 997).cast("decimal(10,2)")
    category = (F.col("id") % 7).cast("string")
    order_date = F.date_from_unix_date((F.col("id") % 900).cast("int")).alias(
        "order_date"
    )
    status = F.lit("completed").alias("status")
    quantity = F.lit(1).alias("quantity")
    foreign_keys = make_skewed_key("order_id", 50_000), make_skewed_key(
        "product_id", 5000
    )
    return stage_concurrently(
        make_table(
            50_000, "order_id", make_skewed_key("customer_id", 5000), order_date, status
        ),
        make_table(
            150_000, "item_id", *foreign_keys, quantity, price.alias("unit_price")
        ),
        make_table(
            5000,
            "product_id",
            category.alias("category_name"),
            price.alias("cost_price"),
        ),
    )


@pytest.mark.parametrize("job", ["products", "categories", "load", "audit"])
def test_joins_preserving_fact_rows_use_skew_optimization(spark, shop, job):
    orders, items, products = shop
    result_df = {
        "products": facts.product_sales(orders, items),
        "categories": facts.category_totals(orders, items, products),
        "load": with_violation_reasons(
            items, "item_id", [References("product_id", products)]
        ),
        "audit": find_orphan_rows(items, References("order_id", orders)),
    }[job]
    with settings(spark, SCALED_DOWN_LIMITS):
        digest_df = result_df.agg(F.max(F.xxhash64(*result_df.columns)))
        digest_df.collect()
    assert "skew=true" in executed_plan(digest_df)


def test_skewed_customer_is_preaggregated_by_month_before_region_join(shop):
    orders, items, _ = shop
    hot_key_df = facts.monthly_customer_sales(facts.order_sales(orders, items)).filter(
        "customer_id = 0"
    )
    monthly_orders = values(hot_key_df, "orders")
    assert len(monthly_orders) == 30
    assert sum(monthly_orders) > 10_000
