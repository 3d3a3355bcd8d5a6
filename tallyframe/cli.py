"""Command-line interface: `tallyframe report|job|stream NAME --option value ...`.

Each NAME maps to a library function, whose parameters become the command's options.
"""

import argparse
import inspect
import logging
import math
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from decimal import Decimal
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import SparkSession

from tallyframe import plans
from tallyframe.jobs import (
    bookings,
    dashboard,
    models,
    order_merges,
    planning,
    projects,
    retail,
    sales,
    stock_ledger,
    stores,
    support,
    ticket_merge,
    workforce,
)
from tallyframe.plans.projects.costs import Scenario
from tallyframe.session import build_session
from tallyframe.sources.store import Replace, Store
from tallyframe.streaming import revenue, stock, tickets
from tallyframe.streaming.micro_batches import StreamOptions

DOMAINS = [package.name for package in iter_modules(plans.__path__) if package.ispkg]

JOBS = (
    sales.sales_database_load,
    sales.sales_reporting_job,
    dashboard.sales_dashboard_refresh,
    dashboard.look_up_cards,
    order_merges.daily_sales_upsert,
    order_merges.inventory_depletion_merge,
    order_merges.fold_inventory,
    stock.fold_stock_watch,
    stock_ledger.stock_ledger_job,
    workforce.workforce_database_load,
    workforce.workforce_reporting_job,
    support.ticket_export_ingest,
    support.support_kpi_job,
    ticket_merge.ticket_monthly_merge,
    retail.retail_pricing_job,
    bookings.booking_log_merge,
    bookings.fold_bookings,
    bookings.booking_monthly_summary,
    projects.project_scenario_costs,
    stores.store_break_even,
    planning.planning_what_if_job,
    models.project_overrun_warning,
    models.attrition_risk_model,
    models.repeat_purchase_model,
    models.product_demand_forecast,
    models.customer_segments,
)

STREAMS = (
    tickets.start_support_kpis,
    tickets.start_agent_sla_alerts,
    revenue.start_region_revenue,
    stock.start_stock_alerts,
)


def _number(text: str) -> Decimal:
    if not math.isfinite(float(text)):
        raise ValueError(f"{text} is not finite")
    return Decimal(text)


def _scenarios(text: str) -> list[Scenario]:
    entries = (entry.split("=") for entry in text.split(","))
    return [
        Scenario(name, *map(_number, values.split(":"))) for name, values in entries
    ]


def _factors(text: str) -> dict[str, Decimal]:
    return {
        name: _number(value)
        for name, value in (entry.split("=") for entry in text.split(","))
    }


# Maps each parameter type to its option parser and metavar.
_OPTION_TYPES = {
    str: (str, "TEXT"),
    str | None: (str, "TEXT"),
    int: (int, "N"),
    float | None: (lambda text: float(_number(text)), "NUMBER"),
    Decimal | None: (_number, "NUMBER"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    date | None: (date.fromisoformat, "YYYY-MM-DD"),
    Sequence[Scenario]: (_scenarios, "NAME=LABOUR:CONTINGENCY:WASTE,..."),
    Mapping[str, Decimal]: (_factors, "NAME=FACTOR,..."),
}


def discover_reports() -> list[Callable]:
    """Return the public report functions defined in each domain's `queries` module."""
    modules = [
        import_module(f"tallyframe.plans.{domain}.queries") for domain in DOMAINS
    ]
    return [
        function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    ]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected report, job or stream."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("tallyframe").setLevel(logging.INFO)
    runner = options.pop("run")
    function = options.pop("function")
    runner(function, build_session(f"tallyframe {function.__name__}"), **options)


def _run_report(
    report: Callable,
    spark: SparkSession,
    output_dir: str | None,
    file_format: str,
    **options,
) -> None:
    report_df = report(spark, **options)
    if output_dir is None:
        report_df.show()
        return
    store = Store(spark, output_dir)
    store.commit({report.__name__: Replace(report_df, file_format)})
    print(*store.folders(report.__name__))


def _run_job(job: Callable, spark: SparkSession, **options) -> None:
    job(spark, **options).show()


def _run_stream(
    start: Callable,
    spark: SparkSession,
    interval: str | None,
    files_per_batch: int | None,
    state_partitions: int | None,
    **folders,
) -> None:
    spark.streams.resetTerminated()
    options = StreamOptions(interval, files_per_batch, state_partitions)
    queries = start(spark, **folders, options=options)
    # Await any termination first, so a failure is raised even while another query is still running.
    spark.streams.awaitAnyTermination()
    for query in queries:
        query.awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyframe", description="Business analytics on Spark."
    )
    groups = parser.add_subparsers(required=True)

    def add_group(
        name: str, summary: str, functions: Sequence[Callable], runner: Callable
    ) -> list:
        subparsers = groups.add_parser(name, help=summary).add_subparsers(
            required=True, metavar="NAME"
        )
        return [_add_command(subparsers, function, runner) for function in functions]

    for command in add_group(
        "report", "show or save one report", discover_reports(), _run_report
    ):
        command.add_argument(
            "--output-dir", help="publish the report here instead of showing it"
        )
        command.add_argument(
            "--file-format", choices=["parquet", "csv"], default="parquet"
        )
    add_group("job", "run a job that publishes tables", JOBS, _run_job)
    for command in add_group(
        "stream", "keep tables current as files arrive", STREAMS, _run_stream
    ):
        command.add_argument(
            "--interval", help="such as '1 minute'; without it, catch up and stop"
        )
        command.add_argument("--files-per-batch", type=int)
        command.add_argument("--state-partitions", type=int)
    return parser


def _add_command(
    subparsers, function: Callable, runner: Callable
) -> argparse.ArgumentParser:
    description = inspect.getdoc(function)
    command = subparsers.add_parser(
        function.__name__.removeprefix("start_"),
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
    )
    command.set_defaults(function=function, run=runner)
    for name, parameter in inspect.signature(function).parameters.items():
        if parameter.annotation not in (SparkSession, StreamOptions):
            parse_value, metavar = _OPTION_TYPES[parameter.annotation]
            required = parameter.default is parameter.empty
            command.add_argument(
                f"--{name.replace('_', '-')}",
                type=parse_value,
                metavar=metavar,
                required=required,
                default=None if required else parameter.default,
                help=None if required else "default: %(default)s",
            )
    return command
