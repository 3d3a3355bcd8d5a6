"""Customer satisfaction (CSAT) scores, trends and drivers by issue type."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.dates import month_label, month_number
from tallyframe.functions.rounding import double_to_decimal
from tallyframe.operators.periods import run_id
from tallyframe.operators.regression import least_squares

CSAT_TARGET = Decimal("3.4")
COACHING_THRESHOLD = Decimal("3.0")


def csat_by_issue(tickets: DataFrame, target: Decimal = CSAT_TARGET) -> DataFrame:
    """Return mean CSAT per issue type, lowest first, flagged if strictly below `target`."""
    return (
        _aggregate_scores(tickets, "issue_type")
        .select(
            "issue_type", _mean_score(), "tickets", _below(target).alias("below_target")
        )
        .orderBy("avg_csat", "issue_type")
    )


def low_csat_streaks(
    tickets: DataFrame, threshold: Decimal = COACHING_THRESHOLD, min_months: int = 2
) -> DataFrame:
    """Find runs of consecutive months in which an issue type's mean CSAT is below `threshold`."""
    tickets_with_month = tickets.withColumn("month", month_number("created_date"))
    monthly_scores = _aggregate_scores(tickets_with_month, "issue_type", "month")
    return (
        monthly_scores.filter(_below(threshold))
        .withColumn("streak", run_id("month", ["issue_type"]))
        .groupBy("issue_type", "streak")
        .agg(
            month_label(F.min("month")).alias("first_month"),
            month_label(F.max("month")).alias("last_month"),
            F.count("*").cast("int").alias("month_count"),
            F.sum("tickets").alias("tickets"),
            F.sum("points").alias("points"),
        )
        .filter(F.col("month_count") >= min_months)
        .select(
            "issue_type",
            "first_month",
            "last_month",
            "month_count",
            "tickets",
            _mean_score(),
        )
    )


def csat_quarterly_change(
    tickets: DataFrame, threshold: Decimal = COACHING_THRESHOLD
) -> DataFrame:
    """Return the quarter-over-quarter change in mean CSAT per issue type.

    The change is null if the previous quarter had no tickets. `was_low` flags quarters that follow
    one below `threshold`, where coaching is expected to raise the score.
    """
    tickets_with_quarter = tickets.withColumn(
        "quarter_start", F.trunc("created_date", "quarter")
    )
    window = Window.partitionBy("issue_type").orderBy("quarter_start")
    metrics = F.struct(_mean_score(), _below(threshold).alias("low"))
    is_consecutive = F.lag("quarter_start").over(window) == F.add_months(
        "quarter_start", -3
    )
    return (
        _aggregate_scores(tickets_with_quarter, "issue_type", "quarter_start")
        .withColumn("before", F.when(is_consecutive, F.lag(metrics).over(window)))
        .select(
            "issue_type",
            "quarter_start",
            "tickets",
            _mean_score(),
            (_mean_score() - F.col("before.avg_csat")).alias("csat_change"),
            F.col("before.low").alias("was_low"),
        )
    )


def csat_factor_model(tickets: DataFrame, min_tickets: int = 30) -> DataFrame:
    """Regress CSAT on handle time, first-contact resolution and SLA breach per issue type."""
    tickets_with_issue_type = tickets.filter(F.col("issue_type").isNotNull())
    features = ["handle_time_min", "fcr_flag", "sla_breach"]
    return (
        least_squares(
            tickets_with_issue_type, "csat_score", features, keys=["issue_type"]
        )
        .filter(F.col("n") >= min_tickets)
        .select(
            "issue_type",
            F.col("n").alias("tickets"),
            "intercept",
            F.col("handle_time_min_coef").alias("per_minute"),
            F.col("fcr_flag_coef").alias("fcr_effect"),
            F.col("sla_breach_coef").alias("breach_effect"),
            "r_squared",
        )
    )


def _aggregate_scores(tickets: DataFrame, *keys: str) -> DataFrame:
    return (
        tickets.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("tickets"),
            F.sum(double_to_decimal("csat_score")).alias("points"),
        )
    )


def _mean_score() -> Column:
    return (F.col("points").cast("double") / F.col("tickets")).alias("avg_csat")


def _below(threshold: Decimal) -> Column:
    return F.col("points") < F.col("tickets") * threshold
