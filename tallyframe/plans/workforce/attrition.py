"""Employee attrition rates, exit reasons and survival analysis."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.dates import month_label, month_number, full_months_between
from tallyframe.functions.rounding import percent, ratio
from tallyframe.functions.values import zero_if_null
from tallyframe.operators.dedup import keep_last
from tallyframe.operators.ordered import (
    sorted_string_agg_paged,
    sorted_string_agg,
    with_rank,
)
from tallyframe.operators.periods import fill_periods
from tallyframe.operators.totals import with_global_aggregates
from tallyframe.plans.workforce import facts
from tallyframe.plans.workforce.facts import TENURE_BANDS
from tallyframe.sources.workspace import eager_checkpoint

_EXIT_GROUP_KEYS = ["reason", "sep_type"]
_NAME_SEPARATOR = ", "


def attrition_by_department(
    departments: DataFrame, employees: DataFrame, separations: DataFrame
) -> DataFrame:
    """Rank departments that have employees by voluntary attrition rate, with gaps after ties.

    A department's all-time hire count is used as a proxy for its average headcount. Every
    voluntary exit is counted, including repeat exits by the same employee.
    """
    exit_counts = (
        separations.filter(F.col("sep_type") == facts.VOLUNTARY)
        .groupBy("emp_id")
        .count()
    )
    dept_totals = (
        employees.join(exit_counts, "emp_id", "left")
        .groupBy("dept_id")
        .agg(
            zero_if_null(F.sum("count")).alias("voluntary_exits"),
            F.count("*").alias("avg_headcount"),
        )
    )
    # These casts give the quotient a scale of 25, so rounding cannot make distinct rates tie.
    rate = F.col("voluntary_exits").cast("decimal(13,0)") / F.col("avg_headcount").cast(
        "decimal(24,0)"
    )
    return (
        with_rank(
            facts.with_department_name(dept_totals, departments), rate, "attrition_rank"
        )
        .select(
            "dept_id",
            "dept_name",
            "voluntary_exits",
            "avg_headcount",
            percent("voluntary_exits", "avg_headcount").alias(
                "voluntary_attrition_pct"
            ),
            "attrition_rank",
        )
        .orderBy("attrition_rank", "dept_id")
    )


def attrition_by_tenure(
    departments: DataFrame, employees: DataFrame, separations: DataFrame, as_of: date
) -> DataFrame:
    """Return the separation rate per tenure band.

    An employee is counted once per recorded exit of any type, using tenure at that exit.
    Employees with no exit are counted once, using tenure at `as_of`.
    """
    exit_counts = separations.groupBy("emp_id", "sep_date").agg(
        F.count("*").alias("exits")
    )
    tenure = full_months_between("hire_date", F.coalesce("sep_date", F.lit(as_of)))
    return (
        employees.join(departments, "dept_id", "left_semi")
        .join(exit_counts, "emp_id", "left")
        .withColumn("tenure", tenure)
        .groupBy(TENURE_BANDS.number("tenure").alias("band_order"))
        .agg(
            F.sum(F.coalesce("exits", F.lit(1))).alias("total_employees"),
            F.sum(zero_if_null("exits")).alias("separations"),
        )
        .select(TENURE_BANDS.label_of("band_order").alias("tenure_band"), "*")
        .withColumn("separation_rate_pct", percent("separations", "total_employees"))
        .orderBy("band_order")
    )


def exit_reasons(employees: DataFrame, separations: DataFrame) -> DataFrame:
    """Return exit count, share and employee names per reason and exit type, most frequent first.

    Use `exit_reason_rosters` to paginate name lists that are too large for a single value.
    """
    exits = _get_exits_with_names(employees, separations)
    name_lists = sorted_string_agg(
        exits, _EXIT_GROUP_KEYS, "full_name", "sep_id", _NAME_SEPARATOR
    )
    return name_lists.select(
        *_EXIT_GROUP_KEYS,
        F.col("entries").alias("frequency"),
        percent("entries", F.lit(exits.count())).alias("pct_of_all_exits"),
        F.col("listed").alias("employees"),
    ).orderBy(F.desc("frequency"), *_EXIT_GROUP_KEYS)


def exit_reason_rosters(
    employees: DataFrame, separations: DataFrame, page_size: int = 100
) -> DataFrame:
    """Return sorted, paginated employee names per exit reason and type."""
    exits = _get_exits_with_names(employees, separations)
    pages = sorted_string_agg_paged(
        exits, _EXIT_GROUP_KEYS, "full_name", "sep_id", page_size, _NAME_SEPARATOR
    )
    return pages.withColumnsRenamed({"entries": "leavers", "listed": "employees"})


def rolling_attrition(
    employees: DataFrame, separations: DataFrame, as_of: date, window_months: int = 12
) -> DataFrame:
    """Return monthly hires, exits, headcount and rolling attrition rate.

    The rate is trailing exits as a percentage of mean headcount. Only each employee's latest exit
    is counted, with its date clamped to be no earlier than the hire date.
    """
    latest_exits = separations.groupBy("emp_id").agg(
        F.max("sep_date").alias("sep_date")
    )
    exit_date = F.when(
        F.col("sep_date").isNotNull(), F.greatest("sep_date", "hire_date")
    )
    last_month = month_number(F.lit(as_of))
    monthly_counts = (
        employees.join(latest_exits, "emp_id", "left")
        .select(
            month_number("hire_date").alias("hire"),
            month_number(exit_date).alias("exit"),
        )
        .unpivot([], ["hire", "exit"], "move", "month")
        .filter(F.col("month") <= last_month)
        .groupBy("month")
        .agg(
            F.count_if(F.col("move") == "hire").alias("hires"),
            F.count_if(F.col("move") == "exit").alias("exits"),
        )
    )
    cumulative_window = Window.orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rolling_window = Window.orderBy("month").rowsBetween(
        1 - window_months, Window.currentRow
    )
    rolling_exits = F.sum("exits").over(rolling_window)
    month_count = F.count("*").over(rolling_window)
    employee_months = F.sum("headcount").over(rolling_window)
    return (
        fill_periods(monthly_counts, "month", last=last_month)
        .withColumn(
            "headcount", F.sum(F.col("hires") - F.col("exits")).over(cumulative_window)
        )
        .withColumns(
            {
                f"exits_{window_months}m": rolling_exits,
                f"avg_headcount_{window_months}m": ratio(
                    employee_months, month_count, 2
                ),
                "attrition_pct": percent(rolling_exits * month_count, employee_months),
            }
        )
        .withColumn("month", month_label("month"))
    )


def attrition_risk_segments(
    employees: DataFrame, separations: DataFrame, as_of: date
) -> DataFrame:
    """Compare share of leavers with share of employees per department, grade and tenure band.

    A leaver is an employee whose latest exit was voluntary. A `lift` of 2 means that the segment's
    attrition rate is twice the company-wide rate.
    """
    latest_exits = keep_last(separations, ["emp_id"], ["sep_date", "sep_id"])
    tenure = full_months_between("hire_date", F.coalesce("sep_date", F.lit(as_of)))
    segments = (
        employees.join(latest_exits, "emp_id", "left")
        .withColumn("tenure", tenure)
        .select(
            "sep_type",
            F.col("dept_id").cast("string").alias("department"),
            F.col("grade_label").alias("grade"),
            TENURE_BANDS.label("tenure").alias("tenure"),
        )
        .unpivot("sep_type", ["department", "grade", "tenure"], "dimension", "segment")
        .groupBy("dimension", "segment")
        .agg(
            F.count("*").alias("staff"),
            F.count_if(F.col("sep_type") == facts.VOLUNTARY).alias("leavers"),
        )
    )
    is_tenure_dimension = F.col("dimension") == "tenure"
    company_totals = {
        f"all_{name}": F.sum(F.when(is_tenure_dimension, F.col(name))).cast(
            "decimal(19,0)"
        )
        for name in ("staff", "leavers")
    }
    lift = ratio(
        F.col("leavers") * F.col("all_staff"), F.col("staff") * F.col("all_leavers"), 2
    )
    return with_global_aggregates(segments, **company_totals).select(
        *segments.columns,
        percent("staff", "all_staff").alias("staff_share_pct"),
        percent("leavers", "all_leavers").alias("leaver_share_pct"),
        lift.alias("lift"),
    )


def tenure_survival_curve(
    employees: DataFrame, separations: DataFrame, as_of: date
) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve over months of tenure for each grade.

    The event is an employee's first exit. Employees with no exit by `as_of` are right-censored.
    """
    first_exits = (
        separations.filter(F.col("sep_date") <= as_of)
        .groupBy("emp_id")
        .agg(F.min("sep_date").alias("sep_date"))
    )
    tenure = F.greatest(
        full_months_between("hire_date", F.coalesce("sep_date", F.lit(as_of))), F.lit(0)
    )
    grade_window = Window.partitionBy("grade_label")
    retention_rate = 1 - F.col("exits") / F.col("at_risk")
    return (
        employees.filter(F.col("hire_date") <= as_of)
        .join(first_exits, "emp_id", "left")
        .groupBy("grade_label", tenure.alias("tenure_months"))
        .agg(F.count("*").alias("staff"), F.count("sep_date").alias("exits"))
        .withColumn(
            "at_risk",
            F.sum("staff").over(grade_window.orderBy(F.desc("tenure_months"))),
        )
        .filter(F.col("exits") > 0)
        .select("grade_label", "tenure_months", "at_risk", "exits")
        .withColumn(
            "survival",
            F.product(retention_rate).over(grade_window.orderBy("tenure_months")),
        )
    )


def _get_exits_with_names(employees: DataFrame, separations: DataFrame) -> DataFrame:
    exits_with_names = separations.join(employees, "emp_id")
    return eager_checkpoint(
        exits_with_names.select(*_EXIT_GROUP_KEYS, "full_name", "sep_id")
    )
