"""Workforce database load and reporting jobs."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyframe.jobs.loading import (
    check_extract,
    reconcile,
    replace_database,
    surrogate_key,
)
from tallyframe.jobs.reporting import control_totals, publish_reports
from tallyframe.plans.quality import rules
from tallyframe.plans.workforce import attrition, headcount, pay, performance
from tallyframe.sources.extracts import PERIOD_END
from tallyframe.sources.store import Store
from tallyframe.sources.workspace import (
    run_concurrently,
    resolve_output_folder,
    staging,
)

EXTRACTS = ("departments", "employees", "performance_reviews", "separations")

# Natural key of a job grade: the same label with a different salary range is a separate grade.
GRADE_COLUMNS = ("grade_label", "salary_min", "salary_max")

CONTROL_COLUMNS = {
    "headcount_vs_cap": "vacancies",
    "salary_benchmark": "vs_midpoint",
    "attrition_by_department": "voluntary_exits",
    "attrition_by_tenure": "separations",
    "performance_trend": "yoy_change",
    "salary_quartiles": "pay_quartile",
    "hire_cohort_survival": "still_active",
    "gender_pay_gap": "female_count",
    "exit_reasons": "frequency",
}


def workforce_database_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the five workforce tables from extracts and return loaded and rejected row counts.

    Rows that violate a constraint are quarantined with their rejection reasons. Rejections cascade
    to child rows. Manager references are not validated, because departments load before employees.
    """
    database = Store(spark, resolve_output_folder(spark, output_dir))
    _load_database(database, input_dir)
    return reconcile(database, input_dir, {name: name for name in EXTRACTS})


def workforce_reporting_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = PERIOD_END,
) -> DataFrame:
    """Load the workforce database, publish its nine reports, and return their control totals.

    Tables are written to `<output_dir>/database` and reports to `<output_dir>/reports`.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    database = Store(spark, f"{output_dir}/database")
    _load_database(database, input_dir)

    employees = database.read("employees").join(database.read("job_grades"), "grade_id")
    staff_dfs = database.read("departments"), employees
    reviews = database.read("performance_reviews")
    exits = database.read("separations")
    reports = Store(spark, f"{output_dir}/reports")
    publish_reports(
        reports,
        {
            "headcount_vs_cap": partial(headcount.headcount_vs_cap, *staff_dfs),
            "salary_benchmark": partial(pay.salary_benchmark, *staff_dfs),
            "attrition_by_department": partial(
                attrition.attrition_by_department, *staff_dfs, exits
            ),
            "attrition_by_tenure": partial(
                attrition.attrition_by_tenure, *staff_dfs, exits, as_of
            ),
            "performance_trend": partial(
                performance.performance_trend, *staff_dfs, reviews
            ),
            "salary_quartiles": partial(pay.salary_quartiles, *staff_dfs),
            "hire_cohort_survival": partial(headcount.hire_cohort_survival, employees),
            "gender_pay_gap": partial(pay.gender_pay_gap, *staff_dfs),
            "exit_reasons": partial(attrition.exit_reasons, employees, exits),
        },
    )
    return control_totals(reports, CONTROL_COLUMNS)


@staging()
def _load_database(database: Store, input_dir: str) -> None:
    validate = partial(check_extract, database.spark, input_dir)
    departments = validate("departments")
    employees = validate(
        "employees", rules.FULL_NAME_LENGTH_RULE, departments.as_parent()
    )
    employee_fk = employees.as_parent()
    reviews, separations = run_concurrently(
        database.spark,
        {
            "reviews": partial(
                validate, "performance_reviews", rules.UNIQUE_YEARLY_REVIEW, employee_fk
            ),
            "separations": partial(validate, "separations", employee_fk),
        },
    ).values()

    employees_df = employees.accepted.withColumn(
        "grade_id", surrogate_key(*GRADE_COLUMNS)
    )
    tables = {
        "departments": departments.accepted,
        "job_grades": employees_df.select("grade_id", *GRADE_COLUMNS).distinct(),
        "employees": employees_df.drop(*GRADE_COLUMNS),
        "performance_reviews": reviews.accepted,
        "separations": separations.accepted,
    }
    replace_database(database, tables, [departments, employees, reviews, separations])
