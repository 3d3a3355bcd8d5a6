"""Predict each employee's probability of resigning within a year.

Employee snapshots are taken at the cut-off and on the same date in prior years. The model trains on
the earlier snapshots, whose one-year outcomes are known. Gender and age are deliberately excluded
from the features because the scores inform personnel decisions.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.dates import full_months_between
from tallyframe.functions.values import clip, flag, zero_if_null
from tallyframe.models.classification import fit_classifier, compute_roc_auc
from tallyframe.plans.workforce.facts import VOLUNTARY
from tallyframe.sources.workspace import staged

# Knots of the piecewise linear tenure features, in months.
TENURE_KNOTS = (0, 6, 13, 25, 49, 96)


def attrition_risk(
    employees: DataFrame,
    reviews: DataFrame,
    separations: DataFrame,
    cut_off: date,
    training_years: int = 3,
) -> DataFrame:
    """Return `risk`, `pay_position` and `left_voluntarily` for employees active at the cut-off."""
    snapshots = staged(
        _build_snapshots(employees, reviews, separations, cut_off, training_years)
    )
    features = _build_features()
    features_df = snapshots.withColumns(features)
    train_df = features_df.filter(F.col("day") < cut_off)
    risk = fit_classifier(train_df, list(features), "left_voluntarily")
    return features_df.filter(F.col("day") == cut_off).select(
        "emp_id", risk.alias("risk"), "left_voluntarily", "pay_position"
    )


def evaluate(scores: DataFrame) -> DataFrame:
    """Compute ROC AUC for the model and a baseline that ranks by lowest pay relative to grade."""
    rankings = {"model": F.col("risk"), "lowest_pay_first": -F.col("pay_position")}
    return compute_roc_auc(scores, "left_voluntarily", rankings)


def _build_snapshots(
    employees: DataFrame,
    reviews: DataFrame,
    separations: DataFrame,
    cut_off: date,
    years: int,
) -> DataFrame:
    """Build one row per active employee and snapshot date.

    Separations and reviews are pre-aggregated to one row per employee, with an array element for
    each snapshot date.
    """
    snapshot_dates = [
        F.add_months(F.lit(cut_off), -12 * lag) for lag in range(years + 1)
    ]
    exits = separations.groupBy("emp_id").agg(
        F.min("sep_date").alias("first_exit"),
        F.array(*map(_resigns_within_year, snapshot_dates)).alias("resigns"),
    )
    review_summaries = (
        reviews.filter(F.col("score").between(1, 5))
        .groupBy("emp_id")
        .agg(F.array(*map(_review_summary_before, snapshot_dates)).alias("standings"))
    )
    day, snapshot_index = F.col("day"), F.col("entry")
    review_summary = F.get("standings", snapshot_index)
    midpoint = (F.col("salary_min") + F.col("salary_max")).cast("double") / 2
    return (
        employees.join(exits, "emp_id", "left")
        .join(review_summaries, "emp_id", "left")
        .select("*", F.posexplode(F.array(*snapshot_dates)).alias("entry", "day"))
        .filter((F.col("hire_date") < day) & (F.coalesce("first_exit", day) >= day))
        .select(
            "emp_id",
            "day",
            full_months_between("hire_date", day).alias("tenure"),
            midpoint.alias("midpoint"),
            F.try_divide("salary", midpoint).alias("pay_position"),
            review_summary["mean_score"].alias("mean_score"),
            review_summary["promoted"].alias("promoted"),
            flag(F.get("resigns", snapshot_index)).alias("left_voluntarily"),
        )
    )


def _resigns_within_year(day: Column) -> Column:
    within_a_year = (F.col("sep_date") >= day) & (
        F.col("sep_date") < F.add_months(day, 12)
    )
    return F.bool_or(within_a_year & (F.col("sep_type") == VOLUNTARY))


def _review_summary_before(day: Column) -> Column:
    """Return the mean score of prior years' reviews and whether the latest led to a promotion."""
    prior_year = F.when(F.col("review_year") < F.year(day), F.col("review_year"))
    return F.struct(
        F.avg(F.when(prior_year.isNotNull(), F.col("score"))).alias("mean_score"),
        (F.max(F.when(F.col("promoted") == 1, prior_year)) == F.max(prior_year)).alias(
            "promoted"
        ),
    )


def _build_features() -> dict[str, Column]:
    # Treat a zero salary as missing data, not low pay.
    valid_pay_position = F.when(F.col("pay_position") > 0, F.col("pay_position"))
    return {
        **{
            f"tenure_to_{high}": clip("tenure", low, high) / 12 - low / 12
            for low, high in zip(TENURE_KNOTS, TENURE_KNOTS[1:], strict=False)
        },
        "pay_above_midpoint": zero_if_null(clip(valid_pay_position - 1, -0.4, 0.4)),
        "grade_level": F.log1p(F.greatest("midpoint", F.lit(0.0))),
        "unreviewed": flag(F.isnull("mean_score")),
        "score_above_middle": zero_if_null(F.col("mean_score") - 3),
        "just_promoted": flag(F.col("promoted")),
    }
