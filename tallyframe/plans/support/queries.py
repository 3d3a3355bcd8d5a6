"""Entry points that build the help desk reports from a directory of extracts."""

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators.profiling import null_report
from tallyframe.operators.sampling import sample_exactly
from tallyframe.plans.output import cast_numeric_types
from tallyframe.plans.support import kpis, satisfaction, tickets
from tallyframe.sources.extracts import read_extract


def clean_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, deduplicated tickets with feature columns."""
    return tickets.clean_tickets(_read_raw_tickets(spark, data_dir))


def ticket_null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column of the ticket export after parsing numeric columns."""
    return null_report(tickets.parse_tickets(_read_raw_tickets(spark, data_dir)))


def ticket_review_sample(
    spark: SparkSession, data_dir: str, size: int = 500, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of raw tickets for manual review."""
    raw_tickets = _read_raw_tickets(spark, data_dir).select(
        "row_id", "ticket_id", "created_date", "issue_type", "channel", "agent"
    )
    return sample_exactly(raw_tickets, size, "row_id", seed)


def monthly_support_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly ticket volume, handle time, resolution rate, SLA breach rate and CSAT."""
    return cast_numeric_types(kpis.monthly_support_kpis(clean_tickets(spark, data_dir)))


def support_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary KPIs across all cleaned tickets."""
    return cast_numeric_types(kpis.support_overview(clean_tickets(spark, data_dir)))


def handle_time_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets per handle time band."""
    return kpis.handle_time_distribution(clean_tickets(spark, data_dir))


def agent_sla_breach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SLA breach rate for each agent."""
    return cast_numeric_types(kpis.agent_sla_breach(clean_tickets(spark, data_dir)))


def csat_by_issue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean CSAT per issue type with the target."""
    return satisfaction.csat_by_issue(clean_tickets(spark, data_dir))


def low_csat_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive low-CSAT months per issue type."""
    return satisfaction.low_csat_streaks(clean_tickets(spark, data_dir))


def csat_quarterly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarter-over-quarter CSAT changes, flagging those that follow a low-CSAT quarter."""
    return satisfaction.csat_quarterly_change(clean_tickets(spark, data_dir))


def csat_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model of CSAT drivers for each issue type."""
    return satisfaction.csat_factor_model(clean_tickets(spark, data_dir))


def _read_raw_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir, "support_tickets")
