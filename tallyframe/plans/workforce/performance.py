"""Performance review score trends."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.ordered import with_lag
from tallyframe.plans.workforce import facts

# Inclusive score thresholds (out of 5) for the promotion and performance concern flags.
HIGH_SCORE = 4
LOW_SCORE = 2


def performance_trend(
    departments: DataFrame, employees: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return each review with a flag and the score change since the employee's previous review.

    Reviews of separated employees are included.
    """
    order_columns = ["review_year", "review_id"]
    score = F.col("score")
    performance_flag = (
        F.when(
            (score >= HIGH_SCORE) & (F.col("promoted") == 0),
            "High Performer — Review for Promotion",
        )
        .when(score <= LOW_SCORE, "Performance Concern")
        .otherwise("On Track")
    )
    return (
        with_lag(reviews, ["emp_id"], order_columns, "score", "prev_year_score")
        .join(facts.with_department_name(employees, departments), "emp_id")
        .select(
            "review_id",
            "emp_id",
            "full_name",
            "dept_name",
            "review_year",
            "score",
            "prev_year_score",
            (score.cast("int") - F.col("prev_year_score")).alias("yoy_change"),
            "promoted",
            performance_flag.alias("flag"),
        )
        .orderBy("emp_id", *order_columns)
    )
