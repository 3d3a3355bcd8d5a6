"""Predict a project's risk of budget overrun four weeks after its first spend.

The share of budget spent by then is noisy because a few large cost lines can skew it. Line count
relative to budget measures the pace of work regardless of line amounts. The model uses both
features and trains on projects that became inactive before the cut-off.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.values import clip, flag, zero_if_null
from tallyframe.models.classification import fit_classifier, compute_roc_auc
from tallyframe.sources.workspace import staged

EARLY_DAYS = 28
# A project is considered finished after this many days without spend.
IDLE_DAYS = 28
# Scales the lines-to-budget ratio to roughly the same range as the share of budget spent.
NOMINAL_LINE_EUROS = 1000


def overrun_risk(cost_lines: DataFrame, cut_off: date, months: int = 6) -> DataFrame:
    """Return `early_share`, `risk` and label `overran` for projects started in `months` from `cut_off`."""
    projects = staged(_aggregate_projects(cost_lines, cut_off))
    budget = F.col("budget").cast("double")
    features = {
        "spent": clip("early_share", 0.0, 2.0),
        "pace": F.log1p(F.col("early_lines") * NOMINAL_LINE_EUROS / budget),
    }
    features_df = projects.withColumns(features)
    train_df = features_df.filter(
        (F.datediff(F.lit(cut_off), "last_before") > IDLE_DAYS)
        & (F.datediff(F.lit(cut_off), "started") >= EARLY_DAYS)
    )
    risk = fit_classifier(train_df, list(features), "overran_before")
    is_new = (F.col("started") >= cut_off) & (
        F.col("started") < F.add_months(F.lit(cut_off), months)
    )
    return features_df.filter(is_new).select(
        "project_id", "early_share", risk.alias("risk"), "overran"
    )


def evaluate(scores: DataFrame) -> DataFrame:
    """Compute ROC AUC for the model and a baseline that ranks by `early_share` alone."""
    rankings = {"model": F.col("risk"), "early_share": F.col("early_share")}
    return compute_roc_auc(scores, "overran", rankings)


def _aggregate_projects(cost_lines: DataFrame, cut_off: date) -> DataFrame:
    spend_date = F.col("spend_date")
    budget = F.max("budget")
    is_early = F.datediff(spend_date, "started") < EARLY_DAYS
    is_before_cut_off = spend_date < cut_off

    def sum_if(column: str, condition: Column) -> Column:
        return zero_if_null(F.sum(F.when(condition, F.col(column))))

    return (
        cost_lines.filter(F.col("project_id").isNotNull())
        .groupBy("project_id", spend_date)
        .agg(
            F.sum("base_estimate").alias("spend"),
            F.count("*").alias("lines"),
            budget.alias("budget"),
        )
        # This window runs over daily totals, so partition size is bounded by the number of days.
        .withColumn("started", F.min(spend_date).over(Window.partitionBy("project_id")))
        .groupBy("project_id", "started")
        .agg(
            budget.alias("budget"),
            F.try_divide(sum_if("spend", is_early).cast("double"), budget).alias(
                "early_share"
            ),
            sum_if("lines", is_early).alias("early_lines"),
            F.max(F.when(is_before_cut_off, spend_date)).alias("last_before"),
            flag(sum_if("spend", is_before_cut_off) > budget).alias("overran_before"),
            flag(sum_if("spend", spend_date.isNotNull()) > budget).alias("overran"),
        )
        .filter(F.col("budget") > 0)
    )
