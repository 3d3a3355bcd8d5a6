"""Entry points that build the workforce reports from a directory of extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyframe.plans.output import cast_numeric_types
from tallyframe.plans.workforce import attrition, headcount, pay, performance
from tallyframe.sources.extracts import PERIOD_END, read_extract, read_extracts

STAFF_TABLES = ("departments", "employees")
EXIT_TABLES = ("employees", "separations")


def headcount_vs_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each department's active headcount with its cap."""
    return cast_numeric_types(
        headcount.headcount_vs_cap(*read_extracts(spark, data_dir, *STAFF_TABLES))
    )


def department_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up headcount and caps through the department hierarchy."""
    return headcount.department_rollup(*read_extracts(spark, data_dir, *STAFF_TABLES))


def hire_cohort_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention rate for each hire year cohort."""
    return cast_numeric_types(
        headcount.hire_cohort_survival(read_extract(spark, data_dir, "employees"))
    )


def salary_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each salary with its grade midpoint."""
    return cast_numeric_types(
        pay.salary_benchmark(*read_extracts(spark, data_dir, *STAFF_TABLES))
    )


def salary_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each salary's quartile within its department."""
    return cast_numeric_types(
        pay.salary_quartiles(*read_extracts(spark, data_dir, *STAFF_TABLES))
    )


def gender_pay_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gender balance and raw pay gap per department."""
    return cast_numeric_types(
        pay.gender_pay_gap(*read_extracts(spark, data_dir, *STAFF_TABLES))
    )


def adjusted_pay_gap(
    spark: SparkSession, data_dir: str, as_of: date = PERIOD_END
) -> DataFrame:
    """Estimate the gender pay gap, controlling for grade, tenure and age."""
    return pay.adjusted_pay_gap(read_extract(spark, data_dir, "employees"), as_of)


def performance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each review score with the employee's previous score."""
    tables = read_extracts(spark, data_dir, *STAFF_TABLES, "performance_reviews")
    return cast_numeric_types(performance.performance_trend(*tables))


def attrition_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments by voluntary attrition rate."""
    tables = read_extracts(spark, data_dir, *STAFF_TABLES, "separations")
    return cast_numeric_types(attrition.attrition_by_department(*tables))


def attrition_by_tenure(
    spark: SparkSession, data_dir: str, as_of: date = PERIOD_END
) -> DataFrame:
    """Return the separation rate per tenure band."""
    tables = read_extracts(spark, data_dir, *STAFF_TABLES, "separations")
    return cast_numeric_types(attrition.attrition_by_tenure(*tables, as_of))


def attrition_by_pay_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return resignation rates per grade for employees paid below, within and above range."""
    return cast_numeric_types(
        pay.attrition_by_pay_position(*read_extracts(spark, data_dir, *EXIT_TABLES))
    )


def exit_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exit counts and employee names per exit reason and type."""
    return cast_numeric_types(
        attrition.exit_reasons(*read_extracts(spark, data_dir, *EXIT_TABLES))
    )


def exit_reason_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employee names per exit reason and type, in pages of 100."""
    return attrition.exit_reason_rosters(*read_extracts(spark, data_dir, *EXIT_TABLES))


def rolling_attrition(
    spark: SparkSession, data_dir: str, as_of: date = PERIOD_END
) -> DataFrame:
    """Return monthly headcount and the rolling 12-month attrition rate."""
    tables = read_extracts(spark, data_dir, *EXIT_TABLES)
    return cast_numeric_types(attrition.rolling_attrition(*tables, as_of))


def attrition_risk_segments(
    spark: SparkSession, data_dir: str, as_of: date = PERIOD_END
) -> DataFrame:
    """Return each employee segment's attrition lift relative to the company-wide rate."""
    tables = read_extracts(spark, data_dir, *EXIT_TABLES)
    return cast_numeric_types(attrition.attrition_risk_segments(*tables, as_of))


def tenure_survival_curve(
    spark: SparkSession, data_dir: str, as_of: date = PERIOD_END
) -> DataFrame:
    """Estimate the Kaplan-Meier tenure survival curve for each grade."""
    return attrition.tenure_survival_curve(
        *read_extracts(spark, data_dir, *EXIT_TABLES), as_of
    )
