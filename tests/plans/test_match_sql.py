"""Compare each report with its reference SQL on realistic, edge-case and empty tables."""

from functools import cache
from importlib import import_module

import pytest

from tallyframe.cli import discover_reports
from tallyframe.plans.retail import queries as retail
from tests.helpers import assert_matches_sql, executed_plan


def get_report_sql(report) -> str | None:
    sql_module = import_module(report.__module__.replace(".queries", ".sql"))
    return getattr(sql_module, report.__name__.upper(), None)


# Sort columns for each report. A `-` prefix means descending.
SORT_KEYS = {
    "monthly_revenue": "month",
    "revenue_growth": "month",
    "category_revenue": "-category_revenue",
    "top_skus": "-total_revenue",
    "region_revenue": "-total_revenue",
    "refund_rate": "-refund_rate_pct",
    "customer_lifetime_value": "-lifetime_revenue",
    "stockout_lost_revenue": "-lost_revenue",
    "headcount_vs_cap": "-current_headcount",
    "hire_cohort_survival": "hire_year",
    "salary_benchmark": "-pct_vs_midpoint",
    "salary_quartiles": "dept_id pay_quartile",
    "gender_pay_gap": "-female_pct",
    "performance_trend": "emp_id review_year review_id",
    "attrition_by_department": "-voluntary_attrition_pct",
    "attrition_by_tenure": "band_order",
    "exit_reasons": "-frequency",
    "monthly_support_kpis": "month",
    "csat_by_issue": "avg_csat",
    "handle_time_distribution": "band_order",
    "agent_sla_breach": "-breach_pct",
    "retail_category_summary": "-total_revenue",
    "retail_category_revenue": "revenue",
    "abc_distribution": "-row_count",
    "margin_box_stats": "-median",
    "supplier_discount": "avg_discount_percent",
    "margin_by_discount_band": "band_order",
    "export_value_counts": "column_name -row_count",
}

pytestmark = pytest.mark.parametrize(
    "report",
    [r for r in discover_reports() if get_report_sql(r)],
    ids=lambda report: report.__name__,
)


@pytest.fixture(scope="module", autouse=True)
def each_retail_export_is_cleaned_once():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(retail, "clean_retail", cache(retail.clean_retail))
        yield


def assert_sorted(df, order_by: list[str]):
    def sort_key(row):
        return [
            (
                (True, 0)
                if value is None
                else (False, -value if name.startswith("-") else value)
            )
            for name, value in ((name, row[name.lstrip("-")]) for name in order_by)
        ]

    keys = [sort_key(row) for row in df.collect()]
    assert keys == sorted(keys)


def test_matches_sql_on_sample_tables(spark, sample_dir, report):
    assert_matches_sql(report(spark, sample_dir), get_report_sql(report), sample_dir)


def test_matches_sql_on_edge_cases_with_large_data_plans(
    spark, awkward_dir, large_data_plans, report
):
    result_df = report(spark, awkward_dir)
    assert_matches_sql(result_df, get_report_sql(report), awkward_dir)
    if report.__name__ in SORT_KEYS:
        assert_sorted(result_df, SORT_KEYS[report.__name__].split())
    for slow_operator in ("CartesianProduct", "NestedLoopJoin", "Python"):
        assert slow_operator not in executed_plan(result_df)


def test_matches_sql_on_empty_tables(spark, empty_dir, report):
    assert_matches_sql(report(spark, empty_dir), get_report_sql(report), empty_dir)
