"""Tests for the stock ledger, store planning and what-if jobs."""

import json
from datetime import date

import pytest

from tallyframe.jobs import planning, stock_ledger, stores
from tallyframe.jobs.assumptions import AssumptionError, Assumptions, parse_assumptions
from tallyframe.plans.dashboard.sql import KPI_PERIOD_COMPARISON
from tallyframe.plans.projects import costs
from tallyframe.plans.projects.sql import PROJECT_SCENARIO_COSTS
from tallyframe.plans.retail.sql import DISCOUNT_CEILINGS
from tallyframe.plans.sales.sql import REORDER_ALERTS, STOCK_LEDGER
from tallyframe.plans.stores.sql import STORE_BREAK_EVEN
from tallyframe.sources.store import Store
from tests.helpers import (
    assert_matches_sql,
    index_by_key,
    run_sql,
    stopped_at_commit,
    table,
    values,
    write_table,
)
from tests.rows import cost_line, item, order, product


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    "job, statement",
    [
        (stock_ledger.stock_ledger_job, STOCK_LEDGER),
        (stores.store_break_even, STORE_BREAK_EVEN),
    ],
    ids=["ledger", "stores"],
)
def test_jobs_match_reference_sql(spark, request, folder, job, statement):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), statement, data_dir)


def test_stock_ledger_handles_ties_inactive_month_and_failed_commit(spark, tmp_path):
    stock_events = [
        (1, 1, "2024-04-01 12:00:00", "count", 50),
        (2, 1, "2024-04-01 12:00:00", "delivery", 9),
        (3, 1, "2024-04-20 08:00:00", "delivery", 10),
        (5, 1, "2024-06-05 12:00:00", "count", 41),
        (4, 1, "2024-06-05 12:00:00", "count", 99),
        (6, 1, "2024-07-01 00:00:00", "count", 0),
        (7, 2, "2024-06-01 00:00:00", "Count", None),
    ]
    order_dates = ["2024-04-01", "2024-04-02", "2024-06-05", "2024-06-30"]
    write_table(tmp_path, "stock_log", stock_events)
    write_table(tmp_path, "products", [product(1)])
    write_table(
        tmp_path, "shop_orders", [order(n, day) for n, day in enumerate(order_dates, 1)]
    )
    write_table(tmp_path, "order_items", [item(n, quantity=n) for n in range(1, 5)])
    with stopped_at_commit():
        stock_ledger.stock_ledger_job(spark, str(tmp_path), f"{tmp_path}/out")
    ledger_df = stock_ledger.stock_ledger_job(spark, str(tmp_path), f"{tmp_path}/out")
    assert sorted(values(ledger_df)) == [
        (1, "2024-04", 50, 10, 2, 0, 58),
        (1, "2024-05", 58, 0, 0, 0, 58),
        (1, "2024-06", 58, 0, 7, -14, 37),
    ]
    rejected_df = Store(spark, f"{tmp_path}/out").read("quarantine/stock_log")
    assert values(rejected_df, "reasons") == [
        ["unknown product", "unusable kind", "missing units"]
    ]


def test_store_break_even_with_ramp_up(spark, tmp_path):
    plan_lines = [
        (1, 1, "Tea ", "sea", 100, 3, 1, 1),
        (2, 1, "rice", None, 100, 6, 4, None),
        (3, 1, "salt", "sea", None, 1, 1, 1),
        (4, 2, "tea", "sea", 1, 1, 0, 0),
    ]
    write_table(tmp_path, "store_plans", [(1, 100, 500, 150, [50, 75, None])])
    write_table(tmp_path, "store_plan_lines", plan_lines)
    result_df = stores.store_break_even(
        spark, str(tmp_path), f"{tmp_path}/out", months=5
    )
    assert sorted(
        values(result_df.filter("scenario = 'base' AND month_no IN (1, 5)"))
    ) == [
        (1, "base", 1, 450, 0, -100, 400, 1, 3, 100, 15),
        (1, "base", 5, 900, 150, 425, 925, 1, 3, 100, 15),
    ]
    assert sorted(
        values(Store(spark, f"{tmp_path}/out").read("store_product_mix"))
    ) == [
        (1, "rice", "unknown", 600, 400, 0, 200, 33.3, 33.3, 66.7, True),
        (1, "salt", "sea", 0, 0, 0, 0, None, None, 0, False),
        (1, "tea", "sea", 300, 100, 100, 100, 33.3, 33.3, 33.3, True),
    ]


def test_overrun_is_attributed_to_contributing_cost_lines(spark):
    cost_lines = [
        cost_line("fees", 80, "2024-01-01"),
        cost_line("Labour ", 50, "2024-01-02"),
        cost_line(None, -40, "2024-01-02"),
        cost_line("materials", 25, "2024-01-09"),
        cost_line("fees", 999, None, budget=100),
        cost_line("fees", 100, project_id=2, budget=100),
    ]
    overrun_df = costs.project_overrun_by_cost_type(
        table(spark, "cost_lines", cost_lines)
    )
    assert sorted(values(overrun_df)) == [
        (1, "fees", 80, 0, 0, None),
        (1, "labour", 50, 30, 200, date(2024, 1, 2)),
        (1, "materials", 25, 15, 100, date(2024, 1, 9)),
        (1, "unknown", -40, -30, -200, None),
    ]


def test_revised_assumptions_change_only_dependent_reports(spark, sample_dir, tmp_path):
    def query_expected_total(expression, statement):
        return pytest.approx(
            run_sql(f"SELECT {expression} FROM ({statement})", sample_dir)[1][0][0]
        )

    overrides = {"store_scenarios": {"pessimistic": 0.7}, "restock_budget": 1234.56}
    (tmp_path / "a.json").write_text(json.dumps(overrides))
    result_df = planning.planning_what_if_job(
        spark, sample_dir, f"{tmp_path}/a.json", f"{tmp_path}/out"
    )
    final_profit_expr = "sum(cumulative_profit) FILTER (month_no = 36)"
    revenue_growth_expr = "sum(current_value - prior_value) FILTER (kpi = 'revenue')"
    assert index_by_key(result_df, "report", "default_value", "revised_value") == {
        "project_scenario_costs": (
            query_expected_total("sum(grand_total)", PROJECT_SCENARIO_COSTS),
        )
        * 2,
        "store_break_even": (
            query_expected_total(final_profit_expr, STORE_BREAK_EVEN),
            query_expected_total(
                final_profit_expr, STORE_BREAK_EVEN.replace("0.8", "0.7")
            ),
        ),
        "reorder_alerts": (
            query_expected_total("count_if(stock_status != 'OK')", REORDER_ALERTS),
        )
        * 2,
        "discount_ceilings": (
            query_expected_total("sum(max_discount_percent) / 100", DISCOUNT_CEILINGS),
        )
        * 2,
        "kpi_period_comparison": (
            query_expected_total(revenue_growth_expr, KPI_PERIOD_COMPARISON),
        )
        * 2,
    }
    store = Store(spark, f"{tmp_path}/out")
    assert len(store.tables) == 7
    allocations = values(store.read("seasonal_restock_budget"), "budget_eur")
    assert sum(allocations) == pytest.approx(1234.56)


@pytest.mark.parametrize(
    "text",
    [
        "cover_days = 3",
        "[]",
        '{"cover": 3}',
        '{"cover_days": "3"}',
        '{"cover_days": 3, "cover_days": 4}',
        '{"demand_days": 0}',
        '{"min_margin": NaN}',
        '{"period_end": "2024-02-30"}',
        '{"project_scenarios": {"base": {"luck": 1}}}',
        '{"project_scenarios": {"new": {"waste": 0}}}',
    ],
)
def test_rejects_invalid_assumptions(text):
    with pytest.raises(AssumptionError):
        parse_assumptions(text)


def test_empty_assumptions_use_defaults():
    assert parse_assumptions(" \n") == parse_assumptions("{}") == Assumptions()
