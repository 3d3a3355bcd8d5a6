"""Support KPIs over cleaned tickets. Metrics are rounded half to even from exact values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.rounding import (
    double_to_decimal,
    percent_half_even,
    ratio_half_even,
)
from tallyframe.operators.distributions import band_counts
from tallyframe.plans.support.tickets import HANDLE_BANDS

# Warning and alert thresholds for an agent's SLA breach rate, in percent.
BREACH_THRESHOLD_PCT = 30
BREACH_ALERT_PCT = 35


def monthly_support_kpis(tickets: DataFrame) -> DataFrame:
    """Aggregate KPIs by month, with undated tickets last. `total_tickets` excludes null IDs."""
    return (
        tickets.groupBy("month")
        .agg(
            F.count("ticket_id").alias("total_tickets"),
            _rounded_mean("handle_time_min", 1).alias("avg_handle_time"),
            _flag_percent("fcr_flag").alias("fcr_rate"),
            _flag_percent("sla_breach").alias("sla_breach_rate"),
            _rounded_mean("csat_score", 2).alias("avg_csat"),
        )
        .orderBy(F.asc_nulls_last("month"))
    )


def support_overview(tickets: DataFrame) -> DataFrame:
    """Return ticket count, first-contact resolution rate, mean CSAT and breach rate as one row."""
    return tickets.agg(
        F.count("*").alias("total_tickets"),
        _flag_percent("fcr_flag").alias("fcr_rate"),
        _rounded_mean("csat_score", 2).alias("avg_csat"),
        _flag_percent("sla_breach").alias("sla_breach_rate"),
    )


def handle_time_distribution(tickets: DataFrame) -> DataFrame:
    """Count tickets per handle time band, in band order and including empty bands."""
    counts = band_counts(tickets, "handle_time_min", HANDLE_BANDS)
    return counts.toDF("handle_band", "band_order", "tickets").orderBy("band_order")


def agent_sla_breach(
    tickets: DataFrame,
    threshold_pct: float = BREACH_THRESHOLD_PCT,
    alert_pct: float = BREACH_ALERT_PCT,
) -> DataFrame:
    """Return the SLA breach rate for each non-null agent, highest first.

    Each flag is set only when the rounded rate strictly exceeds its threshold.
    """
    breach_rate = F.col("breach_pct")
    return (
        tickets.filter(F.col("agent").isNotNull())
        .groupBy("agent")
        .agg(
            F.count("*").alias("tickets"),
            _flag_percent("sla_breach").alias("breach_pct"),
        )
        .withColumns(
            {
                "over_threshold": breach_rate > threshold_pct,
                "alert": breach_rate > alert_pct,
            }
        )
        .orderBy(breach_rate.desc(), "agent")
    )


def _flag_percent(flag_column: str) -> Column:
    return percent_half_even(F.sum(flag_column), F.count("*"))


def _rounded_mean(column: str, scale: int) -> Column:
    return ratio_half_even(F.sum(double_to_decimal(column)), F.count("*"), scale)
