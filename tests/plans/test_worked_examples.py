"""End-to-end report tests on small inputs with hand-calculated expected values."""

from datetime import date, timedelta

import pytest

from tallyframe.jobs.workforce import workforce_database_load
from tallyframe.plans.bookings import queries as bookings
from tallyframe.plans.dashboard import queries as dashboard
from tallyframe.plans.projects import queries as projects
from tallyframe.plans.quality import queries as quality
from tallyframe.plans.retail import queries as retail
from tallyframe.plans.sales import queries as sales
from tallyframe.plans.support import queries as support
from tallyframe.plans.workforce import queries as workforce
from tests import rows
from tests.helpers import assert_same_rows, index_by_key, values, write_table

JAN_31 = date(2024, 1, 31)
MAR_1 = date(2024, 3, 1)
JUN_1 = date(2024, 6, 1)
REGISTRATION_DATE = date(2023, 1, 1)

TABLES = {
    "shop_customers": [rows.customer(1), rows.customer(2), rows.customer(3, "South")],
    "products": [
        rows.product(1, stock_on_hand=5),
        rows.product(2, category_name="Books", cost_price=1, stock_on_hand=7),
        rows.product(3, stock_on_hand=None, reorder_point=None),
        rows.product(4, stock_on_hand=21, reorder_point=None),
    ],
    "shop_orders": [
        rows.order(1, "2024-01-31"),
        rows.order(2, "2024-03-01"),
        rows.order(3, "2024-06-01", customer_id=3),
        rows.order(4, "2024-01-05", customer_id=2),
        rows.order(5, status="refunded"),
        rows.order(6, status="Completed"),
    ],
    "order_items": [
        rows.item(1, 1, 2, 10),
        rows.item(1, 2, 1, 5),
        rows.item(2, 1, 1, "10.01"),
        rows.item(3, 2, 45, 1),
        rows.item(5, 1),
        rows.item(5, 4),
    ],
    "departments": [rows.department(1)],
    "employees": [
        rows.employee(1, salary="899.99", employment_status="separated", full_name="b"),
        rows.employee(2, salary=900, full_name="B"),
        rows.employee(3, salary=1101, employment_status="on_leave", age_at_hire=256),
        rows.employee(4, dept_id=2, hire_date="2024-01-01", grade_label="L2"),
    ],
    "performance_reviews": [
        rows.review(1, 2023, 0),
        rows.review(1, 2023, 3),
        rows.review(2, 2023, 5),
        rows.review(3, 2023, 3),
    ],
    "separations": [
        rows.separation(1, "2024-02-15"),
        rows.separation(2, "2020-03-01"),
        rows.separation(2, "2020-03-02", reason=""),
        rows.separation(2, "2020-04-01", "retirement"),
        rows.separation(9, sep_type="fired"),
    ],
    "support_tickets": [
        rows.ticket(csat_score="2.02", handle_time_min="15"),
        rows.ticket(csat_score="2.03", handle_time_min="15.1", reopened=None),
        rows.ticket(csat_score="4.025", created_date="2024-04-01"),
        rows.ticket(csat_score="4.025", created_date="2024-10-01", reopened=1),
        rows.ticket(csat_score="6"),
    ],
    "retail_export": [
        rows.sale("P1", units_sold=7),
        rows.sale("P2", units_sold=4, discount_pct=0.5, supplier="S2"),
        rows.sale("P3", units_sold=1, discount_pct=0.2, category="TEA"),
        rows.sale("P3", units_sold=1, discount_pct=0.2),
        rows.sale(None, 10.0, 10.0, units_sold=0, discount_pct=0.0125, category="Salt"),
        rows.sale("P4", 2.0, 0.5, category=None, supplier=None),
    ],
    "booking_log": [
        rows.booking(1, cancelled=True, logged_at="2024-01-10 08:00:00"),
        rows.booking(2, cancelled=True, logged_at="2024-01-03 23:00:00"),
        rows.booking(3, cancelled=True, logged_at="2024-01-07 00:00:00"),
        rows.booking(4),
    ],
    "cost_lines": [
        rows.cost_line("fees", 100, "2024-01-07", budget=100),
        rows.cost_line("fees", 30, "2024-01-08"),
        rows.cost_line("fees", -40, "2024-01-22"),
    ],
}

EXPECTED = {
    sales.category_revenue: [
        ("Books", 2, 50, 4, 62.5),
        ("Toys", 2, 30.01, 18.01, 37.5),
    ],
    sales.top_skus: [
        (2, "SKU-2", "Product 2", "Books", 46, 50, 4, 8),
        (1, "SKU-1", "Product 1", "Toys", 3, 30.01, 18.01, 60),
    ],
    sales.region_revenue: [("South", 1, 1, 45, 45), ("North", 2, 1, 35.01, 17.51)],
    sales.customer_lifetime_value: [
        (3, "Customer 3", "South", REGISTRATION_DATE, 1, 45, JUN_1, JUN_1, 0),
        (1, "Customer 1", "North", REGISTRATION_DATE, 2, 35.01, JAN_31, MAR_1, 30),
    ],
    sales.customer_cohort_retention: [
        ("2024-01", 0, 2, 2, 100),
        ("2024-01", 2, 1, 2, 50),
        ("2024-06", 0, 1, 1, 100),
    ],
    sales.slow_movers: [
        (4, 1, "SKU-4", "Product 4", "Toys", 0, 21, 84, None),
        (3, 2, "SKU-3", "Product 3", "Toys", 0, None, None, None),
        (1, 3, "SKU-1", "Product 1", "Toys", 3, 5, 20, MAR_1),
        (2, 4, "SKU-2", "Product 2", "Books", 46, 7, 7, JUN_1),
    ],
    dashboard.category_scorecard: [
        ("Books", 50, 62.5, 8, 0),
        ("Toys", 30.01, 37.5, 60, 66.7),
    ],
    dashboard.category_mix: [
        ("Books", 1, 50, 62.5, 62.5),
        ("Toys", 2, 30.01, 37.5, 100),
    ],
    dashboard.sku_leaderboard: [
        (2, 1, "Product 2", 50, 8, 100),
        (1, 2, "Product 1", 30.01, 60, 60),
    ],
    dashboard.inventory_status_panel: [
        (1, "SKU-1", "Product 1", "alert", "⚠ Reorder", "5 / 5 rp"),
        (2, "SKU-2", "Product 2", "warn", "⚡ Low", "7 / 5 rp"),
        (4, "SKU-4", "Product 4", "ok", "OK", "21 / 20 rp"),
    ],
    dashboard.region_totals: [("South", 45, 1, 56.2), ("North", 35.01, 2, 43.8)],
    dashboard.growth_direction: [
        ("2024-01", 25, None, None, None, None),
        ("2024-03", 10.01, 25, -60, "down", "-60.0%"),
        ("2024-06", 45, 10.01, 349.6, "up", "+349.6%"),
    ],
    workforce.hire_cohort_survival: [(2020, 3, 1, 1, 33.3), (2024, 1, 1, 0, 100)],
    workforce.exit_reasons: [
        (None, "voluntary", 2, 50, "B, b"),
        ("", "voluntary", 1, 25, "B"),
        (None, "retirement", 1, 25, "B"),
    ],
    workforce.attrition_risk_segments: [
        ("department", "1", 3, 1, 75, 100, 1.33),
        ("department", "2", 1, 0, 25, 0, 0),
        ("grade", "L1", 3, 1, 75, 100, 1.33),
        ("grade", "L2", 1, 0, 25, 0, 0),
        ("tenure", "0–6 months", 2, 0, 50, 0, 0),
        ("tenure", "4+ years", 2, 1, 50, 100, 2),
    ],
    workforce.attrition_by_pay_position: [
        ("L1", "Above Range", 1, 0, 0),
        ("L1", "Below Range", 1, 1, 100),
        ("L1", "Within Range", 1, 1, 100),
        ("L2", "Within Range", 1, 0, 0),
    ],
    workforce_database_load: [
        ("departments", 1, 1, 0),
        ("employees", 4, 2, 2),
        ("performance_reviews", 4, 1, 3),
        ("separations", 5, 4, 1),
    ],
    support.support_overview: [(4, 50, 3.02, 25)],
    support.monthly_support_kpis: [
        ("2024-01", 2, 15, 50, 50, 2.02),
        ("2024-04", 1, 10, 100, 0, 4.02),
        ("2024-10", 1, 10, 0, 0, 4.02),
    ],
    support.csat_quarterly_change: [
        ("Billing", date(2024, 1, 1), 2, 2.025, None, None),
        ("Billing", date(2024, 4, 1), 1, 4.025, 2.0, True),
        ("Billing", date(2024, 10, 1), 1, 4.025, None, None),
    ],
    retail.retail_category_summary: [
        ("Tea", 3, 98, 0.433, 0.233, 4),
        ("Salt", 0, 0, 0, 0.012, 0),
    ],
    retail.retail_category_revenue: [("Salt", 0), ("Tea", 98)],
    retail.abc_distribution: [("C", 3, 60, 2), ("A", 1, 20, 1), ("B", 1, 20, 1)],
    retail.clearance_candidates: [
        ("P3", 8, 4, 1, 1, 30, 0.5, False),
        ("P4", 2, 1.5, 1, 1, 30, 0.75, False),
    ],
    retail.supplier_discount: [("S1", 21.25 / 3), ("S2", 50)],
    retail.supplier_cost_breakdown: [
        ("S1", 8, 78, 32, 66.7, 59),
        ("S2", 4, 20, 16, 33.3, 20),
    ],
    retail.margin_by_discount_band: [("0–5%", 1, 3, 45), ("10–20%", 3, 1, 50)],
    bookings.booking_cancellation_notice: [
        ("Flex", "same day or later", 1, 1, 33.3, 20),
        ("Flex", "3–7 days", 3, 2, 66.7, 40),
    ],
    projects.project_budget_overruns: [(1, date(2024, 1, 8), 2, 4, 30, -10)],
}


def write_tables(folder, tables) -> str:
    for name, records in tables.items():
        write_table(folder, name, records)
    return str(folder)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.mark.parametrize("report", EXPECTED, ids=lambda report: report.__name__)
def test_report_matches_expected_rows(spark, folder, report):
    assert_same_rows(report(spark, folder).collect(), EXPECTED[report])


def test_rule_violations_are_counted_independently(spark, folder):
    counts_by_rule = index_by_key(
        quality.check_domains(spark, folder), "rule_name", "rows_checked", "violations"
    )
    assert len(counts_by_rule) == 13
    assert {rule: counts for rule, counts in counts_by_rule.items() if counts[1]} == {
        "shop_orders.status": (6, 1),
        "separations.sep_type": (5, 1),
        "performance_reviews.score": (4, 1),
        "employees.age_at_hire": (4, 1),
        "products.stock_on_hand": (4, 1),
        "products.reorder_point": (4, 2),
    }


def test_discount_ceiling_is_where_fitted_margin_equals_minimum(spark, tmp_path):
    export = [rows.sale("P1"), rows.sale("P2", discount_pct=0.5)]
    ceilings = retail.discount_ceilings(
        spark, write_tables(tmp_path, {"retail_export": export}), 0.5
    )
    assert_same_rows(ceilings.collect(), [("Tea", 2, 60.0, 50.0, 12.5)])


def test_top_skus_breaks_ties_by_lowest_product_id(spark, tmp_path):
    tables = {
        "products": [rows.product(n) for n in range(11)],
        "shop_orders": [rows.order(1)],
        "order_items": [rows.item(1, n, max(n, 1)) for n in range(11)],
    }
    top_skus = sales.top_skus(spark, write_tables(tmp_path, tables))
    assert values(top_skus, "product_id") == [10, 9, 8, 7, 6, 5, 4, 3, 2, 0]


def test_moving_sum_excludes_sales_from_90_days_earlier(spark, tmp_path):
    days = [JAN_31 + timedelta(offset) for offset in (0, 89, 90)]
    tables = {
        "shop_orders": [rows.order(n, day.isoformat()) for n, day in enumerate(days)],
        "order_items": [rows.item(n, 1, units) for n, units in enumerate((90, 9, 1))],
    }
    assert sorted(
        values(sales.moving_daily_demand(spark, write_tables(tmp_path, tables)))
    ) == [
        (1, days[0], 90, 90, 1),
        (1, days[1], 9, 99, 1.1),
        (1, days[2], 1, 10, 0.11),
    ]


def test_retail_reports_handle_extreme_values(spark, tmp_path):
    export = [
        rows.sale("P1", units_sold=2**62),
        rows.sale("P2", discount_pct=1e21, category="Salt"),
    ]
    folder = write_tables(tmp_path, {"retail_export": export})
    assert retail.retail_features(spark, folder).count() == 2
    summary = retail.retail_category_summary(spark, folder)
    assert index_by_key(
        summary, "category", "total_revenue", "avg_discount", "avg_units"
    ) == {
        "Tea": (pytest.approx(10 * 2**62), 0, 2**62),
        "Salt": (pytest.approx(-1e22), 1e21, 1),
    }
