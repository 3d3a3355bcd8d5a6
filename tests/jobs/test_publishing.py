from pathlib import Path

import pytest

from tallyframe.jobs import bookings, dashboard, projects, retail, support
from tallyframe.plans.bookings.sql import BOOKING_MONTHLY_SUMMARY
from tallyframe.plans.dashboard import sql as dashboard_sql
from tallyframe.plans.output import cast_numeric_types
from tallyframe.plans.projects.sql import PROJECT_SCENARIO_COSTS
from tallyframe.plans.retail import sql as retail_sql
from tallyframe.plans.support import sql as support_sql
from tallyframe.sources.csv_exports import write_export
from tallyframe.sources.extracts import read_extract
from tallyframe.sources.store import Store
from tests.findings import expected_findings
from tests.helpers import assert_matches_sql, stopped_at_commit, values
from tests.rows import ticket


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def as_csv(spark, awkward_dir, tmp_path):
    def export_table(table_name: str) -> str:
        write_export(
            read_extract(spark, awkward_dir, table_name).repartition(3),
            f"{tmp_path}/{table_name}",
        )
        return f"{tmp_path}/{table_name}"

    return export_table


def assert_published(store, sql_module, table_names, data_dir):
    for name in table_names:
        statement = getattr(sql_module, name.upper())
        assert_matches_sql(cast_numeric_types(store.read(name)), statement, data_dir)


def test_ingest_preserves_all_rows_and_invalid_export_leaves_tables_unchanged(
    spark, awkward_dir, as_csv, output, tmp_path
):
    support.ticket_export_ingest(spark, as_csv("support_tickets"), output)
    bad_row = ticket(created_date="yesterday")
    header = ",".join(bad_row)
    line = ",".join(map(str, bad_row.values()))
    (tmp_path / "bad.csv").write_text(f"{header}\n{line}")
    with pytest.raises(
        Exception, match="unreadable date 'yesterday' in column created_date"
    ):
        support.ticket_export_ingest(spark, f"{tmp_path}/bad.csv", output)

    store = Store(spark, output)
    assert_matches_sql(store.read("tickets"), support_sql.TYPED_TICKETS, awkward_dir)
    assert_matches_sql(
        store.read("null_report"), support_sql.TICKET_NULL_REPORT, awkward_dir
    )


def test_support_kpi_job_publishes_tables(spark, awkward_dir, as_csv, output):
    monthly_kpis_df = support.support_kpi_job(spark, as_csv("support_tickets"), output)
    assert_matches_sql(monthly_kpis_df, support_sql.MONTHLY_SUPPORT_KPIS, awkward_dir)
    store = Store(spark, output)
    table_names = [
        "clean_tickets",
        "csat_by_issue",
        "handle_time_distribution",
        "agent_sla_breach",
    ]
    assert_published(
        store, support_sql, [*table_names, "support_overview"], awkward_dir
    )
    (csv_file,) = Path(*store.folders("monthly_kpis")).glob("*.csv")
    assert csv_file.read_text().startswith("month,total_tickets,avg_handle_time,")


def test_retail_pricing_job_publishes_tables(spark, awkward_dir, as_csv, output):
    findings_df = retail.retail_pricing_job(spark, as_csv("retail_export"), output)
    assert values(findings_df) == [expected_findings(awkward_dir)]
    store = Store(spark, output)
    tables_with_sql = set(store.tables) - {"raw_profile", "discount_margin_fit"}
    assert len(tables_with_sql) == len(store.tables) - 2 == 11
    assert_published(store, retail_sql, tables_with_sql, awkward_dir)


def test_interrupted_refresh_leaves_dashboard_unchanged(
    spark, awkward_dir, empty_dir, output
):
    cards_df = dashboard.sales_dashboard_refresh(spark, awkward_dir, output)
    with stopped_at_commit():
        dashboard.sales_dashboard_refresh(spark, empty_dir, output)
    assert_matches_sql(cards_df, dashboard_sql.REGION_KPIS, awkward_dir)
    store = Store(spark, output)
    panel_tables = set(store.tables) - {"cards", "revenue_growth"}
    assert_published(store, dashboard_sql, panel_tables, awkward_dir)
    unknown_region_df = dashboard.look_up_cards(spark, output, "Atlantis")
    assert values(unknown_region_df) == values(cards_df.filter("is_total"))


@pytest.mark.parametrize(
    "job, statement",
    [
        (bookings.booking_monthly_summary, BOOKING_MONTHLY_SUMMARY),
        (projects.project_scenario_costs, PROJECT_SCENARIO_COSTS),
    ],
    ids=["bookings", "projects"],
)
def test_each_run_overwrites_output_table(
    spark, sample_dir, awkward_dir, empty_dir, output, job, statement
):
    for data_dir in (sample_dir, empty_dir, awkward_dir):
        assert_matches_sql(job(spark, data_dir, output), statement, data_dir)
