"""Test workforce rules against hand-calculated cases."""

import math
from datetime import date

import pandas as pd
from pytest import approx

from tallyframe.plans.workforce import attrition, headcount, pay, performance, queries
from tests.helpers import index_by_key, read_rows, table, values
from tests.rows import department, employee, review, separation
from tests.statistics import fit_least_squares

AS_OF = date(2024, 6, 30)


def staff(spark, employees, departments=(1, 2, 3, 4)):
    departments = [d if isinstance(d, dict) else department(d) for d in departments]
    return table(spark, "departments", departments), table(
        spark, "employees", employees
    )


def exits(spark, *separations):
    return table(spark, "separations", separations)


def test_headcount_keeps_empty_departments_and_excludes_employees_on_leave(spark):
    employees = [
        employee(1),
        employee(2, employment_status="on_leave"),
        employee(3, dept_id=99),
    ]
    tables = staff(spark, employees, [department(1, headcount_cap=0), department(2)])
    assert values(headcount.headcount_vs_cap(*tables).drop("dept_name")) == [
        (1, 1, 0, -1, None),
        (2, 0, 10, 10, 0),
    ]


def test_department_rollup_handles_hierarchy_cycles(spark):
    departments = [
        department(1, 2),
        department(2, 1),
        department(3, 2),
        department(4, 4),
    ]
    tables = staff(spark, [employee(n, dept_id=n) for n in range(1, 5)], departments)
    rollup = headcount.department_rollup(*tables)
    assert index_by_key(
        rollup, "dept_id", "parent_dept_id", "depts_below", "org_headcount"
    ) == {
        1: (2, 2, 3),
        2: (1, 2, 3),
        3: (2, 0, 1),
        4: (None, 0, 1),
    }


def test_salary_exactly_ten_percent_from_midpoint_is_within_range(spark):
    salaries = ["1100.01", "1100", "900", "899.99"]
    tables = staff(
        spark, [employee(n, salary=salary) for n, salary in enumerate(salaries)]
    )
    positions = values(pay.salary_benchmark(*tables), "pay_positioning")
    assert positions == ["Above Range", "Within Range", "Within Range", "Below Range"]


def test_larger_quartiles_come_first_and_ids_break_ties(spark):
    quartiles = pay.salary_quartiles(*staff(spark, map(employee, range(7))))
    assert values(quartiles, "emp_id", "pay_quartile") == [
        *enumerate([1, 1, 2, 2, 3, 3, 4])
    ]


def test_pay_gap_requires_both_genders(spark):
    employees = [
        employee(1, salary=900),
        employee(2, gender="M"),
        employee(3, dept_id=2),
    ]
    gaps = pay.gender_pay_gap(*staff(spark, employees))
    assert index_by_key(gaps, "dept_id", "raw_gender_pay_gap_pct") == {1: 10, 2: None}


def test_adjusted_pay_gap_matches_regression_with_grade_dummies(spark, data_dir):
    employees = pd.DataFrame(read_rows(data_dir, "employees")).astype({"salary": float})
    employees = employees.query(
        "employment_status == 'active' and gender in ('F', 'M') and salary > 0"
    )
    tenure = [(AS_OF - hire_date).days / 365.25 for hire_date in employees.hire_date]
    grade_dummies = [
        employees.grade_label == grade for grade in employees.grade_label.unique()
    ]
    female_coef, tenure_coef, *_ = fit_least_squares(
        [employees.gender == "F", tenure, employees.age_at_hire, *grade_dummies],
        employees.salary.map(math.log),
    )
    means = employees.groupby("gender").salary.mean()
    raw_gap = 100 * (1 - means["F"] / means["M"])
    adjusted_gap = 100 * (1 - math.exp(female_coef))
    assert values(queries.adjusted_pay_gap(spark, data_dir)) == [
        approx(
            (len(employees), raw_gap, female_coef, tenure_coef, adjusted_gap), rel=1e-8
        )
    ]


def test_adjusted_pay_gap_is_null_when_grade_and_gender_are_collinear(spark):
    employees = [
        employee(
            n,
            gender="FM"[n % 2],
            grade_label="AB"[n % 2],
            hire_date=f"{2000 + n}-01-01",
        )
        | {"age_at_hire": 20 + n * n % 7}
        for n in range(12)
    ]
    gap = pay.adjusted_pay_gap(table(spark, "employees", employees), AS_OF)
    assert values(gap) == [(12, 0, None, None, None)]


def test_review_is_compared_with_previous_review_across_year_gaps(spark):
    reviews = [review(1, 2023, 2), review(1, 2019, 5), review(1, 2023, 4, promoted=1)]
    trend = performance.performance_trend(
        *staff(spark, [employee(1)]), table(spark, "performance_reviews", reviews)
    )
    assert values(trend, "yoy_change", "flag") == [
        (None, "High Performer — Review for Promotion"),
        (-3, "Performance Concern"),
        (2, "On Track"),
    ]


def test_equal_attrition_rates_share_a_rank(spark):
    employees = [
        employee(n, dept_id) for n, dept_id in enumerate([1] * 3 + [2] * 6 + [3])
    ]
    separations = exits(
        spark, *map(separation, [0, 3, 3]), separation(9, sep_type="other")
    )
    ranked = attrition.attrition_by_department(*staff(spark, employees), separations)
    assert values(ranked, "dept_id", "voluntary_attrition_pct", "attrition_rank") == [
        (1, 33.3, 1),
        (2, 33.3, 1),
        (3, 0, 3),
    ]


def test_tenure_band_boundaries(spark):
    employees = [
        employee(months, hire_date=(AS_OF - pd.DateOffset(months=months)).date())
        for months in (5, 6, 12, 13, 24, 25, 48, 49)
    ]
    bands = attrition.attrition_by_tenure(*staff(spark, employees), exits(spark), AS_OF)
    assert values(bands, "total_employees") == [1, 2, 2, 2, 1]


def test_rolling_attrition_includes_months_without_hires_or_separations(spark):
    _, employees = staff(spark, [employee(n, hire_date="2024-03-10") for n in range(4)])
    separations = exits(spark, separation(0, "2024-05-02"), separation(1, "2024-07-01"))
    monthly_attrition = attrition.rolling_attrition(employees, separations, AS_OF)
    assert values(monthly_attrition, "month", "headcount", "attrition_pct") == [
        ("2024-03", 4, 0),
        ("2024-04", 4, 0),
        ("2024-05", 3, 27.3),
        ("2024-06", 3, 28.6),
    ]


def test_survival_curve_right_censors_current_employees(spark):
    _, employees = staff(
        spark, [employee(1), employee(2), employee(3, hire_date="2024-03-01")]
    )
    separations = exits(spark, separation(1, "2020-03-15"), separation(2, "2021-01-15"))
    curve = attrition.tenure_survival_curve(employees, separations, AS_OF).orderBy(
        "tenure_months"
    )
    assert values(curve.drop("grade_label")) == [
        (2, 3, 1, approx(2 / 3)),
        (12, 1, 1, 0),
    ]
