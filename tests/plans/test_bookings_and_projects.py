"""Test co-working booking and project cost rules against hand-computed results."""

from datetime import date
from decimal import Decimal

from tallyframe.plans.bookings import occupancy
from tallyframe.plans.projects import costs
from tests.helpers import index_by_key, table, values
from tests.rows import booking, cost_line


def test_month_without_bookings_is_zero_filled(spark):
    booking_log = [
        booking(1, units=31),
        booking(2, "2024-03-05"),
        booking(2, "2024-03-05", cancelled=True, logged_at="2024-03-01 10:00:00"),
    ]
    summary_df = occupancy.booking_monthly_summary(
        table(spark, "booking_log", booking_log)
    )
    assert values(summary_df.orderBy("month").drop("tier")) == [
        ("2024-01", 1, 0, 0, 20, 31, 0.1),
        ("2024-02", 0, 0, 0, 0, 0, 0),
        ("2024-03", 1, 1, 1, 0, 0, 0),
    ]


def test_cancellation_at_exactly_48_hours_is_not_short_notice(spark):
    booking_log = [
        booking(1, cancelled=True, logged_at="2024-01-08 00:00:00"),
        booking(2, cancelled=True, logged_at="2024-01-08 00:00:01"),
        booking(3, "2024-04-02", units=91),
    ]
    quarterly_df = occupancy.booking_off_peak_quarters(
        table(spark, "booking_log", booking_log)
    )
    assert index_by_key(
        quarterly_df, "quarter_start", "occupancy", "off_peak", "short_notice"
    ) == {
        date(2024, 1, 1): (0, True, 1),
        date(2024, 4, 1): (0.1, False, 0),
    }


def test_scenario_assumptions_can_be_overridden(spark):
    lines = [
        cost_line(" Labour", 100, budget=400),
        cost_line("MATERIALS ", 100, change_orders=5),
        cost_line("fees", -10),
    ]
    scenario = costs.Scenario(
        "strike", Decimal(2), contingency=Decimal("0.5"), waste=Decimal("0.1")
    )
    costs_df = costs.project_scenario_costs(
        table(spark, "cost_lines", lines), [scenario]
    )
    assert values(costs_df) == [(1, "strike", 190, 435, 10, 5, 450, 400, -50, True)]


def test_cumulative_spend_fills_missing_weeks_and_reads_budget_from_any_line(spark):
    lines = [
        cost_line("fees", 30, "2024-01-07"),
        cost_line("fees", 20, "2024-01-15"),
        cost_line("fees", 999, None, budget=40),
    ]
    weekly_df = costs.project_cumulative_spend(table(spark, "cost_lines", lines))
    assert index_by_key(weekly_df, "week_start", "weekly_spend", "budget_left") == {
        date(2024, 1, 1): (30, 10),
        date(2024, 1, 8): (0, 10),
        date(2024, 1, 15): (20, -10),
    }
