"""Salary benchmarks, quartiles and gender pay gaps for active employees."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.money import cents
from tallyframe.functions.rounding import percent, ratio
from tallyframe.functions.values import flag
from tallyframe.operators.ordered import ntile_from_position, with_running_totals
from tallyframe.operators.regression import least_squares
from tallyframe.plans.workforce import facts

DAYS_PER_YEAR = 365.25

# Maximum relative deviation from the grade midpoint for a salary to be within range.
PAY_BAND = Decimal("0.10")


def salary_benchmark(
    departments: DataFrame, employees: DataFrame, band: Decimal = PAY_BAND
) -> DataFrame:
    """Compare each salary with its grade midpoint, flagging deviations greater than `band`."""
    # Calculate in half cents so that the midpoint is an integer.
    midpoint = cents("salary_min") + cents("salary_max")
    difference = cents("salary") * 2 - midpoint
    half_cents_per_euro = F.lit(200)
    return (
        facts.with_department_name(facts.active(employees), departments)
        .select(
            "emp_id",
            "full_name",
            "dept_name",
            "grade_label",
            "salary",
            ratio(midpoint, half_cents_per_euro, 0).alias("grade_midpoint"),
            ratio(difference, half_cents_per_euro, 0).alias("vs_midpoint"),
            percent(difference, midpoint).alias("pct_vs_midpoint"),
            _classify_pay_position(band),
        )
        .orderBy(F.desc("pct_vs_midpoint"), "emp_id")
    )


def attrition_by_pay_position(
    employees: DataFrame, separations: DataFrame, band: Decimal = PAY_BAND
) -> DataFrame:
    """Return the count and share of employees who have ever resigned, by grade and pay position.

    Shows whether employees in the below-range category of `salary_benchmark` resign more often.
    """
    resignations = (
        separations.filter(F.col("sep_type") == facts.VOLUNTARY)
        .groupBy("emp_id")
        .count()
    )
    return (
        employees.join(resignations, "emp_id", "left")
        .groupBy("grade_label", _classify_pay_position(band))
        .agg(F.count("*").alias("staff"), F.count("count").alias("leavers"))
        .withColumn("leaver_pct", percent("leavers", "staff"))
        .orderBy("grade_label", "pay_positioning")
    )


def salary_quartiles(
    departments: DataFrame, employees: DataFrame, tiles: int = 4
) -> DataFrame:
    """Return each salary's quartile (1 is lowest) and percentage of the mean in its department."""
    ranked = with_running_totals(
        facts.active(employees).select(
            "emp_id", "dept_id", "full_name", "grade_label", "salary"
        ),
        order=["salary", "emp_id"],
        amounts={"staff": F.lit(1), "salary": "salary"},
        keys=["dept_id"],
    )
    headcount = F.col("total_staff")
    return (
        facts.with_department_name(ranked, departments)
        .select(
            "emp_id",
            "dept_id",
            "full_name",
            "dept_name",
            "grade_label",
            "salary",
            ntile_from_position(F.col("running_staff"), headcount, tiles).alias(
                "pay_quartile"
            ),
            percent(F.col("salary") * headcount, "total_salary").alias(
                "pct_of_dept_avg"
            ),
        )
        .orderBy("dept_id", "salary", "emp_id")
    )


def gender_pay_gap(departments: DataFrame, employees: DataFrame) -> DataFrame:
    """Return gender balance and mean pay gap per department. A positive gap means men earn more."""
    dept_totals = (
        facts.active(employees)
        .groupBy("dept_id")
        .agg(
            F.count(_salary_for_gender(facts.FEMALE)).alias("female_count"),
            F.count(_salary_for_gender(facts.MALE)).alias("male_count"),
            F.count("*").alias("total_active"),
            F.sum(_salary_for_gender(facts.FEMALE)).alias("female_pay"),
            F.sum(_salary_for_gender(facts.MALE)).alias("male_pay"),
        )
    )
    # Put both means over a common denominator so that the gap needs only one exact division.
    female_numerator = F.col("female_pay") * F.col("male_count")
    male_numerator = F.col("male_pay") * F.col("female_count")
    return (
        facts.with_department_name(dept_totals, departments)
        .select(
            "dept_id",
            "dept_name",
            "female_count",
            "male_count",
            "total_active",
            percent("female_count", "total_active").alias("female_pct"),
            ratio("female_pay", "female_count", 0).alias("avg_female_salary"),
            ratio("male_pay", "male_count", 0).alias("avg_male_salary"),
            percent(male_numerator - female_numerator, male_numerator).alias(
                "raw_gender_pay_gap_pct"
            ),
        )
        .orderBy(F.desc("female_pct"), "dept_id")
    )


def adjusted_pay_gap(employees: DataFrame, as_of: date) -> DataFrame:
    """Return one row with the company's gender pay gap, raw and adjusted for grade, tenure and age.

    Log salary is regressed on a female indicator, years of tenure and age at hire, with grade
    fixed effects. Only active female and male employees with a positive salary are included.
    """
    eligible_employees = facts.active(employees).filter(
        F.col("gender").isin(facts.FEMALE, facts.MALE) & (F.col("salary") > 0)
    )
    female_mean, male_mean = (
        F.try_divide(
            F.sum(_salary_for_gender(gender)).cast("double"),
            F.count(_salary_for_gender(gender)),
        )
        for gender in (facts.FEMALE, facts.MALE)
    )
    observations = eligible_employees.select(
        "grade_label",
        F.log("salary").alias("log_salary"),
        flag(F.col("gender") == facts.FEMALE).alias("female"),
        (F.datediff(F.lit(as_of), "hire_date") / DAYS_PER_YEAR).alias("tenure"),
        "age_at_hire",
    )
    features = ["female", "tenure", "age_at_hire"]
    return least_squares(
        observations, "log_salary", features, strata=["grade_label"]
    ).select(
        "n",
        eligible_employees.agg(100 * (male_mean - female_mean) / male_mean)
        .scalar()
        .alias("raw_gap_pct"),
        "female_coef",
        "tenure_coef",
        (100 * (1 - F.exp("female_coef"))).alias("adjusted_gap_pct"),
    )


def _salary_midpoint() -> Column:
    return (F.col("salary_min") + F.col("salary_max")) * Decimal("0.5")


def _classify_pay_position(band: Decimal) -> Column:
    return (
        F.when(F.col("salary") > _salary_midpoint() * (1 + band), "Above Range")
        .when(F.col("salary") < _salary_midpoint() * (1 - band), "Below Range")
        .otherwise("Within Range")
        .alias("pay_positioning")
    )


def _salary_for_gender(gender: str) -> Column:
    return F.when(F.col("gender") == gender, F.col("salary"))
