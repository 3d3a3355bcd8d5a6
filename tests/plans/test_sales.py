"""Test sales and dashboard rules against hand-calculated cases."""

from datetime import date, datetime

import pytest

from tallyframe.jobs.sql import DEPLETED_INVENTORY
from tallyframe.plans.dashboard import periods, regions
from tallyframe.plans.sales import (
    buyers,
    facts,
    inventory,
    queries,
    revenue,
    sql,
    stockouts,
)
from tests.helpers import index_by_key, executed_plan, make_df, run_sql, table, values
from tests.rows import customer, item, order, product

AS_OF = date(2024, 6, 30)


def shop(spark, orders, items, products=None):
    tables = {"shop_orders": orders, "order_items": items, "products": products}
    return [
        table(spark, name, rows) for name, rows in tables.items() if rows is not None
    ]


def test_order_without_items_counts_only_toward_repeat_purchases(spark):
    orders, items = shop(
        spark,
        [
            order(1),
            order(2, customer_id=2),
            order(3),
            order(4, customer_id=2, status="pending"),
        ],
        [item(1, unit_price="110.46"), item(2, unit_price="110.47"), item(4), item(99)],
    )
    monthly_revenue = revenue.monthly_revenue(facts.order_sales(orders, items))
    assert values(monthly_revenue) == [("2024-06", 2, 220.93, 110.47)]
    assert values(buyers.repeat_purchase_rate(orders)) == [(2, 1, 50.0, 1.5)]


def test_growth_skips_months_without_sales(spark):
    days = ["2024-01-05", "2024-03-05", "2024-04-05", "2024-05-05", "2024-06-05"]
    prices = [40, 50, 50, 0, 5]
    tables = shop(
        spark,
        [order(n, day) for n, day in enumerate(days)],
        [item(n, unit_price=price) for n, price in enumerate(prices)],
    )
    monthly_revenue = revenue.monthly_revenue(facts.order_sales(*tables))
    growth = values(
        revenue.revenue_growth(monthly_revenue), "mom_growth_pct", "direction"
    )
    assert growth == [(None, None), (25, "up"), (0, "up"), (-100, "down"), (None, None)]


def test_refunds_are_counted_by_line_and_by_order(spark):
    tables = shop(
        spark, [order(1, status="refunded")], [item(1), item(1)], [product(1)]
    )
    refunds = revenue.refund_rate(facts.category_totals(*tables))
    assert values(refunds) == [("Toys", 1, 2, 200, 1, 100, 20)]


def test_stock_status_boundaries(spark):
    stock_levels = (5, 14, 15)
    orders = [order(1, "2024-04-01"), order(2, "2024-07-01"), order(3, "2024-03-31")]
    items = [
        item(order_id, stock, quantity=45)
        for order_id in (1, 2, 3)
        for stock in stock_levels
    ]
    products = [product(stock, stock_on_hand=stock) for stock in stock_levels]
    products += [
        product(20, stock_on_hand=20, reorder_point=None),
        product(0, stock_on_hand=None),
    ]
    alerts = inventory.reorder_alerts(*shop(spark, orders, items, products), AS_OF)
    assert values(
        alerts, "product_id", "avg_daily_units", "days_of_stock", "stock_status"
    ) == [
        (5, 1, 5, inventory.REORDER_NOW),
        (20, 0, None, inventory.REORDER_NOW),
        (14, 1, 14, inventory.LOW_STOCK),
        (15, 1, 15, inventory.STOCK_OK),
    ]


def test_lost_revenue_accrues_only_after_stockout(spark):
    counted_at = "2024-06-10 09:00:00"
    stocks = {
        1: (0, counted_at),
        2: (10, counted_at),
        3: (10, counted_at),
        4: (90, None),
        5: (11, counted_at),
    }
    products = [
        product(n, stock_on_hand=qty, last_updated=ts)
        for n, (qty, ts) in stocks.items()
    ]
    orders = [order(1, "2024-05-01"), order(2, "2024-06-10"), order(3, "2024-06-25")]
    items = [item(1, 1, 90), item(1, 2, 35), item(1, 4, 90), item(3, 3, 1)]
    items += [item(2, sold_on_count_date_id, 10) for sold_on_count_date_id in (2, 3, 5)]
    lost_revenue = stockouts.stockout_lost_revenue(
        *shop(spark, orders, items, products), AS_OF
    )
    columns = (
        "stock_left",
        "stock_status",
        "out_since",
        "days_out",
        "lost_units",
        "lost_revenue",
    )
    assert index_by_key(lost_revenue, "product_id", *columns) == {
        1: (0, "out of stock", date(2024, 6, 10), 20, 20, 200),
        2: (0, "out of stock", date(2024, 6, 10), 20, 10, 100),
        3: (-1, "unconfirmed", None, 0, 0, 0),
        4: (0, "out of stock", date(2024, 5, 1), 60, 60, 600),
        5: (1, "in stock", None, 0, 0, 0),
    }


def test_stockout_remaining_stock_matches_inventory_merge(spark, sample_dir):
    _, merged = run_sql(
        f"SELECT product_id, stock_on_hand FROM ({DEPLETED_INVENTORY})", sample_dir
    )
    lost_revenue = queries.stockout_lost_revenue(spark, sample_dir)
    assert index_by_key(lost_revenue, "product_id", "stock_left") == dict(merged)


def test_missing_inventory_columns_get_defaults_and_nulls_are_preserved(spark):
    loaded_at = datetime(2024, 7, 1)
    extracts = {
        "bare": make_df(spark, "product_id BIGINT", [(1,)]),
        "partial": make_df(spark, "stock_on_hand INT, product_id BIGINT", [(None, 2)]),
    }
    assert values(inventory.append_inventory_extracts(extracts, loaded_at)) == [
        (1, 0, 20, loaded_at, "bare"),
        (2, None, 20, loaded_at, "partial"),
    ]


def test_period_is_compared_with_previous_period_of_equal_length(spark):
    days = ["2024-05-29", "2024-05-30", "2024-06-01", "2024-06-02", "2024-06-03"]
    orders, items = shop(
        spark, [order(*entry) for entry in enumerate(days)], map(item, range(5))
    )
    sales = facts.order_sales(orders, items)
    kpis = periods.kpi_period_comparison(
        orders, sales, date(2024, 6, 1), date(2024, 6, 2)
    )
    assert values(kpis) == [
        ("revenue", 20, 10, 100),
        ("orders", 2, 1, 100),
        ("avg_order_value", 10, 10, 0),
        ("repeat_rate", 100, 0, 100),
    ]


def test_unknown_region_falls_back_to_total(spark):
    tables = shop(
        spark, [order(1), order(2, customer_id=2)], [item(1, 1, 1, "1234.50"), item(2)]
    )
    customers = table(
        spark, "shop_customers", [customer(1, "North"), customer(2, "South")]
    )
    cards = regions.region_cards(
        regions.region_month_trend(facts.order_sales(*tables), customers)
    )
    label_columns = ("region", "revenue_label", "aov_label")
    north_cards = regions.select_region_cards(cards, "North")
    assert values(north_cards, *label_columns) == [("North", "€ 1,234.5", "€ 1234.50")]
    assert values(regions.select_region_cards(cards, "north"), *label_columns) == [
        ("all", "€ 1,244.5", "€ 622.25")
    ]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = executed_plan(queries.reorder_alerts(spark, sample_dir))
    assert "EqualTo(status,completed)" in plan
    assert "GreaterThanOrEqual(order_date,2024-04-01)" in plan
    assert "struct<order_id:bigint,product_id:bigint,quantity:smallint>" in plan


def test_approx_unique_customers_is_close_to_exact_count(spark, data_dir):
    _, exact = run_sql(sql.EXACT_UNIQUE_CUSTOMERS, data_dir)
    estimated = values(queries.approx_unique_customers(spark, data_dir))
    assert {row[:3]: row[3] for row in estimated} == {
        row[:3]: pytest.approx(row[3], rel=0.03, abs=1) for row in exact
    }


def test_approx_unique_customers_returns_grand_total_for_empty_input(spark, empty_dir):
    assert values(queries.approx_unique_customers(spark, empty_dir)) == [
        (None, None, 0, 0)
    ]


def test_approx_best_sellers_are_close_to_exact_counts(spark, data_dir):
    exact_counts = dict(run_sql(sql.LINES_PER_PRODUCT, data_dir)[1])
    total = sum(exact_counts.values())
    estimates = index_by_key(
        queries.approx_best_sellers(spark, data_dir), "product_id", "estimated_lines"
    )
    assert {
        key for key, count in exact_counts.items() if count >= total * 0.005
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert exact_counts[key] >= total * 0.004
        assert estimate == pytest.approx(exact_counts[key], abs=total * 0.001)
