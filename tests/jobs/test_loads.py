from datetime import date

import pyarrow.parquet as pq
import pytest

from tallyframe.jobs import sales, sql, workforce
from tallyframe.sources.store import Store
from tests.helpers import (
    assert_matches_sql,
    index_by_key,
    stage_totals,
    stopped_at_commit,
    values,
    write_table,
)
from tests.rows import customer, item, order, product


@pytest.mark.parametrize(
    "job, statement",
    [
        (sales.sales_database_load, sql.SALES_DATABASE_LOAD),
        (workforce.workforce_database_load, sql.WORKFORCE_DATABASE_LOAD),
        (sales.sales_reporting_job, sql.SALES_CONTROL_TOTALS),
        (workforce.workforce_reporting_job, sql.WORKFORCE_CONTROL_TOTALS),
    ],
    ids=["sales load", "workforce load", "sales reports", "workforce reports"],
)
def test_counts_and_totals_match_sql(spark, awkward_dir, job, statement):
    assert_matches_sql(job(spark, awkward_dir), statement, awkward_dir)


@pytest.fixture
def shop_dir(tmp_path):
    input_dir = tmp_path / "extracts"
    write_table(
        input_dir, "shop_customers", [customer(1), customer(2, email="C1@shop.invalid")]
    )
    products = [product(1, reorder_point=None), product(2, stock_on_hand=None)]
    write_table(input_dir, "products", [*products, product(3, cost_price=None)])
    write_table(
        input_dir,
        "shop_orders",
        [order(1), order(2, customer_id=2), order(3, "2024-01-02")],
    )
    write_table(input_dir, "order_items", [item(1, quantity=90), item(2), item(3)])
    return str(input_dir)


def test_rejections_cascade_and_are_quarantined_with_reasons(spark, shop_dir, tmp_path):
    sales.sales_database_load(spark, shop_dir, f"{tmp_path}/database")
    database = Store(spark, f"{tmp_path}/database")
    assert [
        name for name in database.tables if not name.startswith("quarantine/")
    ] == sorted(
        [
            "regions",
            "customers",
            "categories",
            "products",
            "inventory",
            "orders",
            "order_items",
        ]
    )
    assert index_by_key(database.read("inventory"), "product_id", "reorder_point") == {
        1: 20
    }
    customers_with_region = database.read("customers").join(
        database.read("regions"), "region_id"
    )
    assert index_by_key(customers_with_region, "customer_id", "region_name") == {
        1: "North"
    }
    reasons = {
        name: values(database.read(f"quarantine/{name}"), "reasons")
        for name in sales.TABLE_BY_EXTRACT
    }
    assert reasons == {
        "shop_customers": [["email already used by an earlier row"]],
        "products": [["cost_price is missing"]],
        "shop_orders": [["customer_id refers to a missing or rejected row"]],
        "order_items": [["order_id refers to a missing or rejected row"]],
    }


def test_failed_run_publishes_no_reports_and_recovers_on_restart(
    spark, shop_dir, tmp_path
):
    output_dir = f"{tmp_path}/output"
    with stopped_at_commit(2):
        sales.sales_reporting_job(spark, shop_dir, output_dir, as_of=date(2020, 1, 1))
    assert Store(spark, f"{output_dir}/reports").tables == []

    totals = sales.sales_reporting_job(spark, shop_dir, output_dir)
    assert_matches_sql(totals, sql.SALES_CONTROL_TOTALS, shop_dir)
    (report_dir,) = Store(spark, f"{output_dir}/reports").folders("monthly_revenue")
    assert pq.read_table(report_dir)["month"].to_pylist() == ["2024-01", "2024-06"]


def test_reports_share_order_item_scans(spark, shop_dir, tmp_path):
    order_items = [item(1) for _ in range(5000)]
    write_table(tmp_path / "extracts", "order_items", order_items)
    with stage_totals(spark) as metrics:
        sales.sales_reporting_job(spark, shop_dir)
    # The load scans the items three times; reports add one scan each by order, category and product.
    assert metrics["rows_read"] // len(order_items) == 6


def test_demand_counts_only_recent_sales_with_dirty_input(spark, tmp_path):
    write_table(tmp_path, "shop_customers", [customer(1)])
    write_table(tmp_path, "products", [product(n) for n in (1, 2, 3)])
    undated_order = order(4) | {"order_date": None}
    orders = [
        order(1, "2024-04-01"),
        order(2, "2024-03-31"),
        order(3, "2024-07-05"),
        undated_order,
    ]
    write_table(tmp_path, "shop_orders", [*orders, order(5, status="refunded")])
    duplicate = item(1, 1, 30)
    excluded_items = [item(4, 1, 7), item(5, 1, 7), item(1, None, 7), item(1, 1, None)]
    write_table(
        tmp_path,
        "order_items",
        [duplicate, duplicate, item(3, 1, 30), item(2, 2, 9), *excluded_items],
    )
    sales.sales_reporting_job(spark, str(tmp_path), f"{tmp_path}/out")
    reports = Store(spark, f"{tmp_path}/out/reports")
    stock_coverage = index_by_key(
        reports.read("reorder_alerts"), "product_id", "avg_daily_units", "days_of_stock"
    )
    assert stock_coverage == {1: (1, 100), 2: (0, None), 3: (0, None)}
    assert index_by_key(reports.read("top_skus"), "product_id", "units_sold") == {
        1: 90,
        2: 9,
    }
