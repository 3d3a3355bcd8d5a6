"""Department headcount versus approved caps, and hire cohort retention."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.rounding import percent
from tallyframe.operators.hierarchy import roll_up
from tallyframe.plans.workforce import facts
from tallyframe.sources.workspace import eager_checkpoint


def headcount_vs_cap(departments: DataFrame, employees: DataFrame) -> DataFrame:
    """Return active headcount, vacancies and cap utilisation per department, largest first."""
    return (
        _with_headcount(departments, employees)
        .select(
            "dept_id",
            "dept_name",
            F.col("headcount").alias("current_headcount"),
            "headcount_cap",
            (F.col("headcount_cap") - F.col("headcount")).alias("vacancies"),
            percent("headcount", "headcount_cap").alias("utilisation_pct"),
        )
        .orderBy(F.desc("current_headcount"), "dept_id")
    )


def department_rollup(departments: DataFrame, employees: DataFrame) -> DataFrame:
    """Roll up headcount and cap over each department and all of its descendants.

    A department's parent is its manager's department, unless that is unknown or a self-reference.
    Departments that form a cycle share the same organisation totals.
    """
    manager_depts = employees.join(departments, "dept_id", "left_semi").select(
        F.col("emp_id").alias("manager_id"), F.col("dept_id").alias("workplace")
    )
    parent_dept_id = F.when(F.col("workplace") != F.col("dept_id"), F.col("workplace"))
    hierarchy = eager_checkpoint(
        _with_headcount(
            departments.join(manager_depts, "manager_id", "left"), employees
        ).select(
            "dept_id",
            parent_dept_id.alias("parent_dept_id"),
            F.lit(1).cast("long").alias("departments"),
            "headcount",
            F.col("headcount_cap").cast("long").alias("cap"),
        )
    )
    org_totals = roll_up(
        hierarchy, "dept_id", "parent_dept_id", ["departments", "headcount", "cap"]
    )
    direct_headcounts = hierarchy.select(
        "dept_id", "parent_dept_id", F.col("headcount").alias("own_headcount")
    )
    return direct_headcounts.join(org_totals, "dept_id").select(
        "dept_id",
        "parent_dept_id",
        (F.col("departments") - 1).alias("depts_below"),
        "own_headcount",
        F.col("headcount").alias("org_headcount"),
        F.col("cap").alias("org_cap"),
    )


def hire_cohort_survival(employees: DataFrame) -> DataFrame:
    """Return retention by hire year. Employees on leave count only towards `total_hired`."""
    status = F.col("employment_status")
    return (
        employees.groupBy(F.year("hire_date").alias("hire_year"))
        .agg(
            F.count("*").alias("total_hired"),
            F.count_if(status == facts.ACTIVE).alias("still_active"),
            F.count_if(status == facts.SEPARATED).alias("separated"),
        )
        .withColumn("retention_rate_pct", percent("still_active", "total_hired"))
        .orderBy("hire_year")
    )


def _with_headcount(departments: DataFrame, employees: DataFrame) -> DataFrame:
    headcounts = (
        facts.active(employees).groupBy("dept_id").agg(F.count("*").alias("headcount"))
    )
    return departments.join(headcounts, "dept_id", "left").fillna({"headcount": 0})
