"""Support ticket ingestion and monthly KPI jobs. Both read a directory of CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators.profiling import null_report
from tallyframe.plans.output import cast_numeric_types
from tallyframe.plans.support import kpis
from tallyframe.plans.support.satisfaction import csat_by_issue
from tallyframe.plans.support.tickets import clean_tickets, parse_tickets
from tallyframe.sources.csv_exports import read_export
from tallyframe.sources.schemas import SCHEMAS
from tallyframe.sources.store import Replace, Store
from tallyframe.sources.workspace import resolve_output_folder, staged, staging


def ticket_export_ingest(
    spark: SparkSession, export_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse all exported rows into `tickets`, publish a `null_report`, and return the tickets.

    Unparseable handle times and scores become null. A missing column or an unparseable date fails
    the job before anything is published.
    """
    store = Store(spark, resolve_output_folder(spark, output_dir))
    tickets = store.prepare(
        "tickets", Replace(parse_tickets(_read_tickets(spark, export_dir)))
    )
    store.commit({"null_report": Replace(null_report(tickets))})
    return tickets


@staging()
def support_kpi_job(
    spark: SparkSession, export_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean a ticket export, publish its KPI tables, and return the monthly KPIs."""
    store = Store(spark, resolve_output_folder(spark, output_dir))
    raw_df = staged(_read_tickets(spark, export_dir))
    tickets = store.prepare("clean_tickets", Replace(clean_tickets(raw_df)))
    store.commit(
        {
            "null_report": Replace(null_report(parse_tickets(raw_df))),
            "csat_by_issue": Replace(csat_by_issue(tickets)),
            "handle_time_distribution": Replace(kpis.handle_time_distribution(tickets)),
            "agent_sla_breach": Replace(kpis.agent_sla_breach(tickets)),
            "support_overview": Replace(kpis.support_overview(tickets)),
            "monthly_kpis": Replace(kpis.monthly_support_kpis(tickets), "csv"),
        }
    )
    monthly_kpis = store.read("monthly_kpis")
    return cast_numeric_types(
        monthly_kpis.orderBy(monthly_kpis["month"].asc_nulls_last())
    )


def _read_tickets(spark: SparkSession, export_dir: str) -> DataFrame:
    return read_export(spark, export_dir, SCHEMAS["support_tickets"])
