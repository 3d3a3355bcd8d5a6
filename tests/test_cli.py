from pathlib import Path

import pytest

from tallyframe import cli
from tallyframe.sources.store import Store
from tallyframe.streaming.tickets import read_support_kpis
from tests.helpers import values, write_table
from tests.rows import cost_line, employee, item, order, product, sale, ticket


@pytest.mark.parametrize("kind", ["report", "job", "stream"])
def test_help_lists_available_commands(capsys, kind):
    with pytest.raises(SystemExit):
        cli.main([kind, "--help"])
    assert "support" in capsys.readouterr().out


def test_report_accepts_parameters_as_cli_options(capsys, tmp_path):
    write_table(tmp_path, "employees", [employee(1, hire_date="2020-01-15")])
    write_table(tmp_path, "separations", [])
    options = f"--data-dir {tmp_path} --as-of 2020-02-01 --output-dir {tmp_path} --file-format csv"
    cli.main(["report", "rolling_attrition", *options.split()])
    (csv_path,) = Path(capsys.readouterr().out.strip()).glob("*.csv")
    assert csv_path.read_text().splitlines()[1:] == [
        "2020-01,1,0,1,0,1.0,0.0",
        "2020-02,0,0,1,0,1.0,0.0",
    ]


def test_job_publishes_and_prints_result(spark, capsys, sample_dir, tmp_path):
    cli.main(
        f"job project_scenario_costs --input-dir {sample_dir} --output-dir {tmp_path}".split()
    )
    assert "pessimistic" in capsys.readouterr().out
    assert Store(spark, str(tmp_path)).tables == ["project_scenario_costs"]


def test_stream_processes_backlog_in_micro_batches_and_stops(spark, tmp_path):
    for name in "abc":
        write_table(
            tmp_path / "in" / name,
            "support_tickets",
            [ticket(), ticket(ticket_id="same")],
        )
    dir_args = f"--inbox {tmp_path}/in --output-dir {tmp_path}/out"
    cli.main(
        f"stream support_kpis {dir_args} --files-per-batch 1 --state-partitions 2".split()
    )
    assert values(read_support_kpis(spark, f"{tmp_path}/out"), "tickets") == [4]
    assert Store(spark, f"{tmp_path}/out").version == 3


def test_planning_assumptions_are_configurable_via_cli_options(spark, tmp_path):
    discounted_sale = sale("P2", discount_pct=0.5, week_no=2)
    tables = {
        "cost_lines": [cost_line("labour", 100)],
        "retail_export": [sale("P1"), sale("P3", discount_pct=0.2), discounted_sale],
        "products": [product(1, stock_on_hand=20)],
        "shop_orders": [order(1, "2024-06-01"), order(2, "2024-06-20")],
        "order_items": [item(1, quantity=60), item(2, quantity=30)],
        "store_plans": [(1, 0, 0, 0, None)],
        "store_plan_lines": [(1, 1, "tea", "sea", 10, 3, 1, 0)],
    }
    for name, rows in tables.items():
        write_table(tmp_path, name, rows)

    def run_and_collect(command, *columns):
        kind, name = command.split()[:2]
        input_flag = "--data-dir" if kind == "report" else "--input-dir"
        cli.main(
            [
                *command.split(),
                input_flag,
                str(tmp_path),
                "--output-dir",
                f"{tmp_path}/out",
            ]
        )
        return values(Store(spark, f"{tmp_path}/out").read(name), *columns)

    assert run_and_collect(
        "job project_scenario_costs --scenarios dear=2:0.1:0", "grand_total"
    ) == [220]
    assert run_and_collect(
        "job store_break_even --sales-factors half=0.5 --months 1", "profit"
    ) == [10]
    season_args = "--budget 50.25 --first-week 50 --last-week 3"
    allocations = run_and_collect(
        f"report seasonal_restock_budget {season_args}", "product_id", "budget_eur"
    )
    assert ("P2", 50.25) in allocations
    assert run_and_collect(
        "report discount_ceilings --min-margin 0.9", "max_discount_percent"
    ) == [0]
    assert run_and_collect("report reorder_alerts --cover-days 19", "stock_status") == [
        "OK"
    ]
    assert run_and_collect("report reorder_alerts --cover-days 20", "stock_status") == [
        "⚡ LOW — MONITOR"
    ]
    comparison_rows = run_and_collect(
        "report kpi_period_comparison --start 2024-06-16",
        "current_value",
        "prior_value",
    )
    assert comparison_rows[0] == (300, 600)
