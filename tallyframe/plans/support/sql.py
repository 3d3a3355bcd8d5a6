"""SQL implementations of the help desk reports."""

from tallyframe.plans.sql_terms import divide_half_even, month


def _parse_number(column: str) -> str:
    return f"""CASE
        WHEN regexp_full_match({column}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
         AND isfinite(TRY_CAST({column} AS DOUBLE)) THEN TRY_CAST({column} AS DOUBLE) END"""


def _rounded_mean(column: str, scale: int) -> str:
    return divide_half_even(f"sum({column}::DECIMAL(18,8))", "count(*)", scale)


def _flag_percent(column: str) -> str:
    return divide_half_even(f"100 * sum({column})", "count(*)", 1)


TYPED_TICKETS = f"""
SELECT * EXCLUDE (minutes, score) REPLACE (minutes AS handle_time_min, score AS csat_score),
       (t.handle_time_min IS NOT NULL AND minutes IS NULL)::INT
       + (t.csat_score IS NOT NULL AND score IS NULL)::INT AS coerced_fields
FROM (
    SELECT *, {_parse_number("handle_time_min")} AS minutes, {_parse_number("csat_score")} AS score
    FROM support_tickets
) t
"""

VALID = (
    "(handle_time_min > 0 AND handle_time_min <= 120 AND csat_score BETWEEN 1 AND 5)"
)

CLEAN_TICKETS = f"""
SELECT * EXCLUDE (exported_at, coerced_fields), coalesce(reopened = 0, false)::INT AS fcr_flag,
       coalesce(handle_time_min > sla_target_min, false)::INT AS sla_breach,
       {month("created_date")} AS month,
       CASE WHEN handle_time_min <= 10 THEN '<10 min' WHEN handle_time_min <= 20 THEN '10-20 min'
            WHEN handle_time_min <= 30 THEN '20-30 min' WHEN handle_time_min <= 60 THEN '30-60 min'
            ELSE '>60 min' END AS handle_band
FROM ({TYPED_TICKETS}) WHERE {VALID}
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY row_id) = 1
"""

TICKET_NULL_REPORT = f"""
SELECT * FROM (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM ({TYPED_TICKETS}))
    ON COLUMNS(*) INTO NAME column_name VALUE null_count
)
WHERE null_count > 0
"""

MONTHLY_SUPPORT_KPIS = f"""
SELECT month, count(ticket_id) AS total_tickets, {_rounded_mean("handle_time_min", 1)} AS avg_handle_time,
       {_flag_percent("fcr_flag")} AS fcr_rate, {_flag_percent("sla_breach")} AS sla_breach_rate,
       {_rounded_mean("csat_score", 2)} AS avg_csat
FROM ({CLEAN_TICKETS}) GROUP BY 1
"""

SUPPORT_OVERVIEW = f"""
SELECT count(*) AS total_tickets, {_flag_percent("fcr_flag")} AS fcr_rate,
       {_rounded_mean("csat_score", 2)} AS avg_csat, {_flag_percent("sla_breach")} AS sla_breach_rate
FROM ({CLEAN_TICKETS})
"""

HANDLE_TIME_DISTRIBUTION = f"""
SELECT handle_band, band_order, count(row_id) AS tickets
FROM (
    VALUES ('<10 min', 1), ('10-20 min', 2), ('20-30 min', 3), ('30-60 min', 4), ('>60 min', 5)
) bands(handle_band, band_order)
LEFT JOIN ({CLEAN_TICKETS}) USING (handle_band) GROUP BY 1, 2
"""

AGENT_SLA_BREACH = f"""
SELECT agent, count(*) AS tickets, {_flag_percent("sla_breach")} AS breach_pct,
       breach_pct > 30 AS over_threshold, breach_pct > 35 AS alert
FROM ({CLEAN_TICKETS}) WHERE agent IS NOT NULL GROUP BY 1
"""

CSAT_BY_ISSUE = f"""
SELECT issue_type, avg(csat_score) AS avg_csat, count(*) AS tickets,
       sum(csat_score::DECIMAL(18,8)) < 3.4 * count(*) AS below_target
FROM ({CLEAN_TICKETS}) WHERE issue_type IS NOT NULL GROUP BY 1
"""

LOW_CSAT_STREAKS = f"""
WITH low_months AS (
    SELECT issue_type, date_trunc('month', created_date) AS first_day, count(*) AS rated,
           sum(csat_score::DECIMAL(18,8)) AS points
    FROM ({CLEAN_TICKETS}) WHERE issue_type IS NOT NULL AND created_date IS NOT NULL
    GROUP BY 1, 2 HAVING points < 3 * rated
), runs AS (
    SELECT *, first_day - to_months(
        row_number() OVER (PARTITION BY issue_type ORDER BY first_day)::INT
    ) AS run
    FROM low_months
)
SELECT issue_type, {month("min(first_day)")} AS first_month,
       {month("max(first_day)")} AS last_month,
       count(*)::INT AS month_count, sum(rated)::BIGINT AS tickets,
       sum(points)::DOUBLE / sum(rated) AS avg_csat
FROM runs GROUP BY issue_type, run HAVING count(*) >= 2
"""

CSAT_QUARTERLY_CHANGE = f"""
WITH quarters AS (
    SELECT issue_type, date_trunc('quarter', created_date)::DATE AS quarter_start,
           count(*) AS tickets, avg(csat_score) AS avg_csat,
           sum(csat_score::DECIMAL(18,8)) < 3 * count(*) AS low
    FROM ({CLEAN_TICKETS}) WHERE issue_type IS NOT NULL AND created_date IS NOT NULL GROUP BY 1, 2
)
SELECT q.* EXCLUDE (low), q.avg_csat - p.avg_csat AS csat_change, p.low AS was_low
FROM quarters q LEFT JOIN quarters p
  ON p.issue_type = q.issue_type AND p.quarter_start + INTERVAL 3 MONTH = q.quarter_start
"""
