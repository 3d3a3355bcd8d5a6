"""Reference SQL for the co-working reports."""

from tallyframe.plans.sql_terms import month, percent

CURRENT_BOOKINGS = """
SELECT booking_id, entry_id, logged_at,
       min(logged_at) OVER (PARTITION BY booking_id) AS first_logged_at,
       site_id, booking_date, tier,
       coalesce(cancelled, false) AS cancelled, units, amount::DOUBLE AS amount
FROM booking_log
QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY logged_at DESC, entry_id DESC) = 1
"""

_SITES = """(
    SELECT site_id, max(site_desks)::BIGINT AS desks FROM booking_log
    WHERE site_id IS NOT NULL GROUP BY 1
)"""

BOOKING_MONTHLY_SUMMARY = f"""
WITH dated AS (
    SELECT * REPLACE (coalesce(tier, 'unknown') AS tier),
           date_trunc('month', booking_date) AS first_day
    FROM ({CURRENT_BOOKINGS}) WHERE booking_date IS NOT NULL
), grid AS (
    SELECT tier, unnest((
        SELECT generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH) FROM dated
    )) AS first_day
    FROM (SELECT DISTINCT tier FROM dated)
)
SELECT {month("first_day")} AS month, tier, count(booking_id) AS bookings,
       count(*) FILTER (cancelled) AS cancellations,
       if(bookings = 0, 0, cancellations / bookings) AS cancellation_rate,
       coalesce(sum(amount::DECIMAL(10,2)) FILTER (NOT cancelled), 0)::DOUBLE AS revenue,
       coalesce(sum(units) FILTER (NOT cancelled), 0)::BIGINT AS kept_units,
       kept_units / ((SELECT nullif(sum(desks), 0) FROM {_SITES}) * day(last_day(first_day)))
           AS occupancy
FROM grid LEFT JOIN dated USING (tier, first_day) GROUP BY first_day, tier
"""

BOOKING_OFF_PEAK_QUARTERS = f"""
WITH quarters AS (
    SELECT site_id, date_trunc('quarter', booking_date)::DATE AS quarter_start,
           (quarter_start + INTERVAL 3 MONTH)::DATE - quarter_start AS length,
           coalesce(sum(units) FILTER (NOT cancelled), 0)::BIGINT AS kept_units,
           count(*) FILTER (cancelled) AS cancellations,
           count(*) FILTER (cancelled AND logged_at > booking_date - INTERVAL 48 HOUR)
               AS short_notice
    FROM ({CURRENT_BOOKINGS}) WHERE booking_date IS NOT NULL GROUP BY 1, 2
)
SELECT site_id, quarter_start, kept_units, kept_units / nullif(length * desks, 0) AS occupancy,
       kept_units * sum(length) OVER site < length * sum(kept_units) OVER site AS off_peak,
       cancellations, short_notice
FROM quarters JOIN {_SITES} USING (site_id) WINDOW site AS (PARTITION BY site_id)
"""

BOOKING_CANCELLATION_NOTICE = f"""
SELECT tier, ['same day or later', '1–2 days', '3–7 days', 'over a week'][band] AS notice_band,
       band AS band_order, count(*) AS cancellations,
       {percent("count(*)", "sum(count(*)) OVER (PARTITION BY tier)")} AS share_pct,
       coalesce(sum(amount::DECIMAL(10,2)), 0)::DOUBLE AS cancelled_amount
FROM (
    SELECT coalesce(tier, 'unknown') AS tier, amount, booking_date - logged_at::DATE AS notice,
           1 + (notice > 0)::INT + (notice > 2)::INT + (notice > 7)::INT AS band
    FROM ({CURRENT_BOOKINGS}) WHERE cancelled AND booking_date IS NOT NULL
)
GROUP BY tier, band
"""
