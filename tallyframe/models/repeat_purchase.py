"""Predict each existing customer's probability of ordering again within a quarter.

Customer snapshots are taken at the cut-off and at quarterly intervals before it. The model trains
on the earlier snapshots, whose next-quarter outcomes are known; four cover a full seasonal cycle.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.values import flag
from tallyframe.models.classification import fit_classifier, compute_roc_auc
from tallyframe.plans.sales.facts import completed
from tallyframe.sources.workspace import staged

QUARTER_DAYS = 91


def repeat_purchase(
    orders: DataFrame, cut_off: date, training_quarters: int = 4
) -> DataFrame:
    """Return `probability` and label `bought_again` for customers who bought before the cut-off."""
    features = _build_features()
    features_df = staged(
        _build_snapshots(orders, cut_off, training_quarters)
    ).withColumns(features)
    train_df = features_df.filter(F.col("day") < cut_off)
    probability = fit_classifier(train_df, list(features), "bought_again")
    return features_df.filter(F.col("day") == cut_off).select(
        "customer_id", "recency_days", probability.alias("probability"), "bought_again"
    )


def evaluate(scores: DataFrame) -> DataFrame:
    """Compute ROC AUC for the model and a baseline that ranks by most recent purchase."""
    rankings = {
        "model": F.col("probability"),
        "most_recent_first": -F.col("recency_days"),
    }
    return compute_roc_auc(scores, "bought_again", rankings)


def _build_snapshots(orders: DataFrame, cut_off: date, quarters: int) -> DataFrame:
    """Aggregate each customer's snapshots into an array and explode it to rows after the shuffle."""
    snapshot_dates = [
        F.add_months(F.lit(cut_off), -3 * lag) for lag in range(quarters + 1)
    ]
    return (
        completed(orders)
        .groupBy("customer_id")
        .agg(F.array(*map(_snapshot_struct, snapshot_dates)).alias("pictures"))
        .select("customer_id", F.inline("pictures"))
        .filter(F.col("orders") > 0)
    )


def _snapshot_struct(day: Column) -> Column:
    days_ago = F.when(F.col("order_date") < day, F.datediff(day, "order_date"))
    in_next_quarter = (F.col("order_date") >= day) & (
        F.col("order_date") < F.add_months(day, 3)
    )
    return F.struct(
        day.alias("day"),
        F.min(days_ago).alias("recency_days"),
        F.max(days_ago).alias("days_known"),
        F.count(days_ago).alias("orders"),
        F.count_if(days_ago <= 365).alias("orders_last_year"),
        F.count_if(days_ago <= QUARTER_DAYS).alias("orders_last_quarter"),
        F.max(flag(in_next_quarter)).alias("bought_again"),
    )


def _build_features() -> dict[str, Column]:
    history_cols = (
        "recency_days",
        "days_known",
        "orders",
        "orders_last_year",
        "orders_last_quarter",
    )
    # Long inactivity is a stronger churn signal for customers who used to order frequently.
    order_rate = F.col("orders") / (
        F.col("days_known") - F.col("recency_days") + QUARTER_DAYS
    )
    return {
        **{f"log_{name}": F.log1p(name) for name in history_cols},
        "log_pace": F.log(order_rate),
        "log_missed_orders": F.log1p(order_rate * F.col("recency_days")),
    }
