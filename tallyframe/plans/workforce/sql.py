"""SQL implementations of the workforce reports."""

from tallyframe.plans.sql_terms import divide_half_away, month, percent

_ACTIVE = "(SELECT * FROM employees WHERE employment_status = 'active')"

_TENURE = """(
    date_diff('month', hire_date, coalesce(sep_date, DATE '2024-06-30'))
    - (day(coalesce(sep_date, DATE '2024-06-30')) < day(hire_date))::INT
)"""

_BAND_ORDER = f"""CASE WHEN {_TENURE} < 6 THEN 1 WHEN {_TENURE} < 13 THEN 2
    WHEN {_TENURE} < 25 THEN 3 WHEN {_TENURE} < 49 THEN 4 ELSE 5 END"""

_BAND = f"['0–6 months', '6–12 months', '13–24 months', '25–48 months', '4+ years'][{_BAND_ORDER}]"

HEADCOUNT_VS_CAP = f"""
SELECT dept_id, dept_name, count(emp_id) AS current_headcount,
       d.headcount_cap::INT AS headcount_cap,
       d.headcount_cap - count(emp_id) AS vacancies,
       {percent("count(emp_id)", "d.headcount_cap")} AS utilisation_pct
FROM departments d LEFT JOIN {_ACTIVE} USING (dept_id) GROUP BY dept_id, dept_name, d.headcount_cap
"""

DEPARTMENT_ROLLUP = f"""
WITH RECURSIVE chart AS (
    SELECT d.dept_id, nullif(above.dept_id, d.dept_id) AS parent_dept_id, d.headcount_cap,
           (SELECT count(*) FROM {_ACTIVE} a WHERE a.dept_id = d.dept_id) AS headcount
    FROM departments d
    LEFT JOIN employees manager ON manager.emp_id = d.manager_id
    LEFT JOIN departments above ON above.dept_id = manager.dept_id
), reaches(member, head) AS (
    SELECT dept_id, dept_id FROM chart
    UNION
    SELECT member, parent_dept_id FROM reaches JOIN chart ON dept_id = head
)
SELECT h.dept_id, h.parent_dept_id, count(*) - 1 AS depts_below, h.headcount AS own_headcount,
       sum(m.headcount)::BIGINT AS org_headcount, sum(m.headcount_cap)::BIGINT AS org_cap
FROM reaches JOIN chart h ON h.dept_id = head JOIN chart m ON m.dept_id = member
GROUP BY h.dept_id, h.parent_dept_id, h.headcount
"""

HIRE_COHORT_SURVIVAL = f"""
SELECT year(hire_date)::INT AS hire_year, count(*) AS total_hired,
       count(*) FILTER (employment_status = 'active') AS still_active,
       count(*) FILTER (employment_status = 'separated') AS separated,
       {percent("still_active", "total_hired")} AS retention_rate_pct
FROM employees GROUP BY 1
"""

SALARY_BENCHMARK = f"""
SELECT emp_id, full_name, dept_name, grade_label, pay::DOUBLE AS salary,
       {divide_half_away("ends", "2", 0)} AS grade_midpoint,
       {divide_half_away("2 * pay - ends", "2", 0)} AS vs_midpoint,
       {percent("2 * pay - ends", "ends")} AS pct_vs_midpoint,
       CASE WHEN 20 * pay > 11 * ends THEN 'Above Range'
            WHEN 20 * pay < 9 * ends THEN 'Below Range' ELSE 'Within Range' END AS pay_positioning
FROM (
    SELECT *, salary::DECIMAL(20,2) AS pay, salary_min::DECIMAL(20,2) + salary_max AS ends
    FROM {_ACTIVE} JOIN departments USING (dept_id)
)
"""

ATTRITION_BY_PAY_POSITION = f"""
SELECT grade_label,
       CASE WHEN 20 * pay > 11 * ends THEN 'Above Range'
            WHEN 20 * pay < 9 * ends THEN 'Below Range' ELSE 'Within Range' END AS pay_positioning,
       count(*) AS staff, count(*) FILTER (resigned) AS leavers,
       {percent("leavers", "staff")} AS leaver_pct
FROM (
    SELECT *, salary::DECIMAL(20,2) AS pay, salary_min::DECIMAL(20,2) + salary_max AS ends,
           emp_id IN (SELECT emp_id FROM separations WHERE sep_type = 'voluntary') AS resigned
    FROM employees
)
GROUP BY 1, 2
"""

SALARY_QUARTILES = f"""
SELECT emp_id, dept_id, full_name, dept_name, grade_label, e.salary::DOUBLE AS salary,
       ntile(4) OVER (PARTITION BY dept_id ORDER BY e.salary, emp_id)::INT AS pay_quartile,
       {percent("e.salary * count(*) OVER team", "sum(e.salary) OVER team")} AS pct_of_dept_avg
FROM {_ACTIVE} e JOIN departments USING (dept_id)
WINDOW team AS (PARTITION BY dept_id)
"""

GENDER_PAY_GAP = f"""
SELECT dept_id, dept_name, women AS female_count, men AS male_count, total_active,
       {percent("women", "total_active")} AS female_pct,
       {divide_half_away("female_pay", "women", 0)} AS avg_female_salary,
       {divide_half_away("male_pay", "men", 0)} AS avg_male_salary,
       {percent("male_pay * women - female_pay * men", "male_pay * women")}
           AS raw_gender_pay_gap_pct
FROM (
    SELECT dept_id, dept_name, count(*) AS total_active,
           count(*) FILTER (gender = 'F') AS women, sum(salary) FILTER (gender = 'F') AS female_pay,
           count(*) FILTER (gender = 'M') AS men, sum(salary) FILTER (gender = 'M') AS male_pay
    FROM {_ACTIVE} JOIN departments USING (dept_id) GROUP BY 1, 2
)
"""

PERFORMANCE_TREND = """
SELECT review_id, emp_id, full_name, dept_name, review_year, r.score::INT AS score,
       lag(r.score::INT) OVER person AS prev_year_score,
       r.score - lag(r.score::INT) OVER person AS yoy_change, promoted,
       CASE WHEN r.score >= 4 AND promoted = 0 THEN 'High Performer — Review for Promotion'
            WHEN r.score <= 2 THEN 'Performance Concern' ELSE 'On Track' END AS flag
FROM performance_reviews r JOIN employees USING (emp_id) JOIN departments USING (dept_id)
WINDOW person AS (PARTITION BY emp_id ORDER BY review_year, review_id)
"""

ATTRITION_BY_DEPARTMENT = f"""
WITH staffed AS (
    SELECT dept_id, dept_name, count(sep_id) FILTER (sep_type = 'voluntary') AS voluntary_exits,
           count(DISTINCT emp_id) AS avg_headcount
    FROM departments JOIN employees USING (dept_id) LEFT JOIN separations USING (emp_id)
    GROUP BY 1, 2
)
SELECT *, {percent("voluntary_exits", "avg_headcount")} AS voluntary_attrition_pct,
       rank() OVER (ORDER BY voluntary_exits / avg_headcount DESC) AS attrition_rank
FROM staffed
"""

ATTRITION_BY_TENURE = f"""
SELECT {_BAND} AS tenure_band, {_BAND_ORDER} AS band_order, count(*) AS total_employees,
       count(sep_id) AS separations, {percent("count(sep_id)", "count(*)")} AS separation_rate_pct
FROM departments JOIN employees USING (dept_id) LEFT JOIN separations USING (emp_id) GROUP BY 1, 2
"""

EXIT_REASONS = f"""
SELECT reason, sep_type, count(*) AS frequency,
       {percent("count(*)", "sum(count(*)) OVER ()")} AS pct_of_all_exits,
       string_agg(full_name, ', ' ORDER BY full_name) AS employees
FROM separations JOIN employees USING (emp_id) GROUP BY 1, 2
"""

EXIT_REASON_ROSTERS = """
SELECT reason, sep_type, (place - 1) // 100 + 1 AS page_no, count(*) AS leavers,
       string_agg(full_name, ', ' ORDER BY full_name) AS employees
FROM (
    SELECT *, row_number() OVER (PARTITION BY reason, sep_type ORDER BY full_name) AS place
    FROM separations JOIN employees USING (emp_id)
)
GROUP BY 1, 2, 3
"""

ROLLING_ATTRITION = f"""
WITH spells AS (
    SELECT {month("hire_date")} AS hired,
           {month("max(greatest(sep_date, hire_date)) FILTER (sep_id IS NOT NULL)")} AS exited
    FROM employees LEFT JOIN separations USING (emp_id) GROUP BY emp_id, hire_date
), calendar AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(hire_date)), DATE '2024-06-01', INTERVAL 1 MONTH
    )) AS first_day
    FROM employees
), months AS (
    SELECT month, count(*) FILTER (hired = month) AS hires,
           count(*) FILTER (exited = month) AS exits,
           count(*) - count(*) FILTER (exited <= month) AS headcount
    FROM (SELECT {month("first_day")} AS month FROM calendar) JOIN spells ON hired <= month
    GROUP BY 1
)
SELECT *, (sum(exits) OVER past)::BIGINT AS exits_12m,
       {divide_half_away("sum(headcount) OVER past", "count(*) OVER past", 2)} AS avg_headcount_12m,
       {percent("sum(exits) OVER past * count(*) OVER past", "sum(headcount) OVER past")}
           AS attrition_pct
FROM months WINDOW past AS (ORDER BY month ROWS 11 PRECEDING)
"""

ATTRITION_RISK_SEGMENTS = f"""
WITH people AS (
    SELECT dept_id::VARCHAR AS department, grade_label AS grade, {_BAND} AS tenure,
           coalesce(sep_type = 'voluntary', false)::INT AS leaver
    FROM employees LEFT JOIN separations USING (emp_id)
    QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY sep_date DESC, sep_id DESC) = 1
), segments AS (
    SELECT dimension, segment, count(*) AS staff, sum(leaver)::BIGINT AS leavers
    FROM people UNPIVOT (segment FOR dimension IN (department, grade, tenure)) GROUP BY 1, 2
)
SELECT *, {percent("staff", "sum(staff) OVER company")} AS staff_share_pct,
       {percent("leavers", "sum(leavers) OVER company")} AS leaver_share_pct,
       {divide_half_away("leavers * sum(staff) OVER company", "staff * sum(leavers) OVER company", 2)}
           AS lift
FROM segments WINDOW company AS (PARTITION BY dimension)
"""

TENURE_SURVIVAL_CURVE = f"""
WITH people AS (
    SELECT grade_label, greatest({_TENURE}, 0)::INT AS tenure_months, sep_date
    FROM employees LEFT JOIN (
        SELECT emp_id, min(sep_date) AS sep_date FROM separations
        WHERE sep_date <= DATE '2024-06-30' GROUP BY 1
    ) USING (emp_id)
    WHERE hire_date <= DATE '2024-06-30'
), steps AS (
    SELECT grade_label, tenure_months, (
        SELECT count(*) FROM people others
        WHERE others.grade_label = p.grade_label AND others.tenure_months >= p.tenure_months
    ) AS at_risk, count(*) AS exits
    FROM people p WHERE sep_date IS NOT NULL GROUP BY 1, 2
)
SELECT *, product(1 - exits / at_risk) OVER (PARTITION BY grade_label ORDER BY tenure_months)
           AS survival
FROM steps
"""
