"""SQL implementations of the retail reports.

Reports that need a p-value are omitted because it cannot be expressed in plain SQL.
"""

from tallyframe.plans.sql_terms import divide_half_even

_TITLE_CASE = r"""array_to_string([
    CASE WHEN i > 1 AND regexp_full_match(category[i - 1], '[\p{Lu}\p{Ll}\p{Lt}]')
         THEN lower(category[i]) WHEN category[i] = 'ß' THEN 'Ss' ELSE upper(category[i]) END
    FOR i IN range(1, length(category) + 1)
], '')"""

_STEPS = f"""
WITH spellings AS (
    SELECT category, {_TITLE_CASE} AS titled FROM (SELECT DISTINCT category FROM retail_export)
), kept AS (
    SELECT DISTINCT product_id, titled AS category, supplier,
           if(isfinite(unit_price), unit_price, NULL) AS unit_price,
           if(isfinite(cost_price), cost_price, NULL) AS cost_price,
           if(isfinite(discount_pct), discount_pct, NULL) AS discount_pct,
           if(isfinite(sell_price), sell_price, NULL) AS sell_price, units_sold, week_no
    FROM retail_export LEFT JOIN spellings USING (category)
), cap AS (
    SELECT prices[floor(spot)::INT + 1]
           + (prices[ceil(spot)::INT + 1] - prices[floor(spot)::INT + 1]) * (spot - floor(spot))
           AS price_cap
    FROM (
        SELECT list_sort(list(unit_price)) AS prices, 0.99::DOUBLE * (count(*) - 1) AS spot
        FROM kept WHERE unit_price IS NOT NULL
    )
), capped AS (
    SELECT kept.* REPLACE (if(unit_price > price_cap, price_cap, unit_price) AS unit_price)
    FROM kept, cap
), medians AS (
    SELECT category,
           (quantile_disc(cost_price, 0.5) - quantile_disc(-cost_price, 0.5)) / 2 AS median_cost,
           (quantile_disc(unit_price, 0.5) - quantile_disc(-unit_price, 0.5)) / 2 AS median_price
    FROM capped WHERE cost_price IS NOT NULL GROUP BY 1 HAVING median_price <> 0
), clean AS (
    SELECT capped.* REPLACE (
        coalesce(cost_price, unit_price * median_cost / median_price, unit_price * 0.55)
            AS cost_price,
        round_even(unit_price * (1 - discount_pct) * 100, 0) / 100 AS sell_price
    )
    FROM capped LEFT JOIN medians USING (category)
), priced AS (
    SELECT *, round_even((sell_price - cost_price) * units_sold * 100, 0) / 100 AS gross_margin_eur,
           CASE WHEN sell_price = 0 AND cost_price > 0 THEN 0
                WHEN sell_price = 0 AND cost_price < 0 THEN 1
                WHEN sell_price <> 0 AND cost_price IS NOT NULL THEN round_even(
                    least(greatest((sell_price - cost_price) / sell_price, 0), 1) * 10000, 0
                ) / 10000 END AS gross_margin_pct,
           round_even(sell_price * units_sold * 100, 0) / 100 AS revenue,
           CASE WHEN discount_pct <= -0.001 THEN NULL WHEN discount_pct <= 0.05 THEN '0–5%'
                WHEN discount_pct <= 0.10 THEN '5–10%' WHEN discount_pct <= 0.20 THEN '10–20%'
                WHEN discount_pct <= 0.40 THEN '20–40%' END AS discount_band
    FROM clean
), ranked AS (
    SELECT *, row_number() OVER best AS revenue_rank, sum(amount) OVER best AS so_far,
           nullif(sum(amount) OVER (), 0) AS total
    FROM (
        SELECT product_id, coalesce(sum(revenue::DECIMAL(24,2)), 0) AS amount
        FROM priced WHERE product_id IS NOT NULL GROUP BY 1
    )
    WINDOW best AS (ORDER BY amount DESC, product_id)
), tiers AS (
    SELECT product_id, amount::DOUBLE AS revenue, revenue_rank,
           so_far::DOUBLE / total::DOUBLE AS cumulative_share,
           CASE WHEN 10 * so_far * sign(total)::INT <= 7 * abs(total) THEN 'A'
                WHEN 10 * so_far * sign(total)::INT <= 9 * abs(total) THEN 'B'
                ELSE 'C' END AS abc_tier
    FROM ranked
), features AS (
    SELECT priced.*, coalesce(abc_tier, 'C') AS abc_tier
    FROM priced LEFT JOIN tiers USING (product_id)
)"""

_MARGIN = "gross_margin_pct::DECIMAL(9,4)"
_REVENUE = "coalesce(sum(revenue::DECIMAL(24,2)), 0)::DOUBLE"

CLEAN_RETAIL = f"{_STEPS} SELECT * FROM clean"

RETAIL_FEATURES = f"{_STEPS} SELECT * FROM features"

ABC_PRODUCT_TIERS = f"{_STEPS} SELECT * FROM tiers"

RETAIL_CLEANING_AUDIT = f"""{_STEPS}
SELECT (SELECT count(*) FROM retail_export) AS raw_rows,
       (SELECT count(*) FROM retail_export JOIN spellings USING (category) WHERE titled <> category)
           AS categories_recased,
       (SELECT count(*) FROM retail_export) - count(*) AS duplicates_removed,
       count(*) AS clean_rows,
       (FROM cap) AS price_cap, count(*) FILTER (unit_price > (FROM cap)) AS prices_capped,
       count(*) FILTER (cost_price IS NULL) AS costs_missing,
       count(unit_price) FILTER (cost_price IS NULL AND median_price IS NOT NULL) AS costs_by_ratio,
       count(unit_price) FILTER (cost_price IS NULL AND median_price IS NULL) AS costs_by_fallback,
       count(*) FILTER (cost_price IS NULL AND unit_price IS NULL) AS costs_unfilled
FROM kept LEFT JOIN medians USING (category)
"""

RETAIL_CATEGORY_SUMMARY = f"""{_STEPS}
SELECT category, count(DISTINCT product_id) AS skus, {_REVENUE} AS total_revenue,
       {divide_half_even(f"sum({_MARGIN})", "count(gross_margin_pct)", 3)} AS avg_margin,
       {divide_half_even("sum(discount_pct::DECIMAL(18,8))", "count(discount_pct)", 3)} AS avg_discount,
       {divide_half_even("sum(units_sold)", "count(units_sold)", 3)} AS avg_units
FROM features WHERE category IS NOT NULL GROUP BY 1
"""

RETAIL_CATEGORY_REVENUE = f"""{_STEPS}
SELECT category, {_REVENUE} AS revenue FROM features WHERE category IS NOT NULL GROUP BY 1
"""

MARGIN_BOX_STATS = f"""{_STEPS}, points AS (
    SELECT category, round(gross_margin_pct * 10000) AS v FROM features
    WHERE category IS NOT NULL AND gross_margin_pct IS NOT NULL
), boxes AS (
    SELECT category, quantile_cont(v, 0.25) AS low, quantile_cont(v, 0.5) AS middle,
           quantile_cont(v, 0.75) AS high
    FROM points GROUP BY 1
)
SELECT category, count(*) AS n, low / 100 AS q1, middle / 100 AS median, high / 100 AS q3,
       least(min(v) FILTER (inside), low) / 100 AS whisker_low,
       greatest(max(v) FILTER (inside), high) / 100 AS whisker_high,
       count(*) FILTER (NOT inside) AS outliers
FROM (
    SELECT *, v BETWEEN low - 1.5 * (high - low) AND high + 1.5 * (high - low) AS inside
    FROM points JOIN boxes USING (category)
)
GROUP BY category, low, middle, high
"""

UNITS_HISTOGRAM = f"""{_STEPS}, halves AS (
    SELECT 2 * min(units_sold)::HUGEINT - (min(units_sold) = max(units_sold))::INT AS low,
           2 * max(units_sold)::HUGEINT + (min(units_sold) = max(units_sold))::INT AS high,
           avg(units_sold) AS mean_units, quantile_cont(units_sold, 0.5) AS median_units
    FROM clean HAVING count(units_sold) > 0
), bins AS (
    SELECT *, 30 * low + (high - low) * (number - 1) AS opens,
           30 * low + (high - low) * number AS closes
    FROM halves, range(1, 31) numbers(number)
)
SELECT number::INT AS bin_no, opens / 60 AS bin_low, closes / 60 AS bin_high, (
    SELECT count(*) FROM clean
    WHERE 60 * units_sold::HUGEINT >= opens AND (60 * units_sold::HUGEINT < closes OR number = 30)
) AS frequency, mean_units, median_units
FROM bins
"""

ABC_DISTRIBUTION = f"""{_STEPS}
SELECT abc_tier, count(*) AS row_count,
       {divide_half_even("100 * count(*)", "sum(count(*)) OVER ()", 0)} AS row_pct,
       count(DISTINCT product_id) AS skus
FROM features GROUP BY 1
"""

CLEARANCE_CANDIDATES = f"""{_STEPS}
SELECT product_id, {_REVENUE} AS revenue,
       coalesce(sum(gross_margin_eur::DECIMAL(24,2)), 0)::DOUBLE AS gross_margin_eur,
       coalesce(sum(units_sold), 0)::BIGINT AS units_sold, count(DISTINCT week_no) AS weeks_listed,
       max(week_no) AS last_week, avg(gross_margin_pct) AS avg_margin,
       sum({_MARGIN}) * (SELECT count(gross_margin_pct) FROM features)
       < count(gross_margin_pct) * (SELECT sum({_MARGIN}) FROM features) AS below_average
FROM features WHERE product_id IS NOT NULL AND abc_tier = 'C' GROUP BY 1
"""

SUPPLIER_DISCOUNT = f"""{_STEPS}
SELECT supplier, 100 * avg(discount_pct) AS avg_discount_percent
FROM clean WHERE supplier IS NOT NULL GROUP BY 1
"""

SUPPLIER_COST_BREAKDOWN = f"""{_STEPS}
SELECT supplier, units AS units_sold, earned::DOUBLE AS revenue,
       (earned - margin)::DOUBLE AS cost_of_goods,
       {divide_half_even("100 * (earned - margin)", "sum(earned - margin) OVER ()", 1)} AS cost_share_pct,
       {divide_half_even("100 * margin", "earned", 1)} AS margin_pct
FROM (
    SELECT supplier, sum(units_sold)::BIGINT AS units, sum(revenue::DECIMAL(24,2)) AS earned,
           sum(gross_margin_eur::DECIMAL(24,2)) AS margin
    FROM features WHERE supplier IS NOT NULL AND gross_margin_eur IS NOT NULL GROUP BY 1
)
"""

MARGIN_BY_DISCOUNT_BAND = f"""{_STEPS}
SELECT discount_band, list_position(['0–5%', '5–10%', '10–20%', '20–40%'], discount_band)
           AS band_order,
       count(*) AS row_count, 100 * avg(gross_margin_pct) AS avg_margin_percent
FROM features WHERE discount_band IS NOT NULL GROUP BY 1
"""

DISCOUNT_MARGIN_LINE = f"""{_STEPS}, fit AS (
    SELECT regr_slope(gross_margin_pct, discount_pct) AS slope,
           regr_intercept(gross_margin_pct, discount_pct) AS intercept,
           count(DISTINCT discount_pct) > 1 AS defined
    FROM features WHERE gross_margin_pct IS NOT NULL
)
SELECT number::INT AS point_no, 40 * number / 99 AS discount_percent,
       if(defined, slope * discount_percent + 100 * intercept, NULL) AS margin_percent
FROM fit, range(100) numbers(number)
"""

DISCOUNT_MARGIN_POINTS = f"""{_STEPS}
SELECT 100 * discount_pct AS discount_percent, 100 * gross_margin_pct AS margin_percent, abc_tier
FROM features WHERE discount_pct IS NOT NULL AND gross_margin_pct IS NOT NULL
"""

DISCOUNT_CEILINGS = f"""{_STEPS}, fits AS (
    SELECT category, regr_count(y, x)::BIGINT AS n,
           count(DISTINCT x) FILTER (y IS NOT NULL) > 1 AS defined,
           if(defined, regr_slope(y, x), NULL) AS slope,
           if(defined, regr_intercept(y, x), NULL) AS intercept
    FROM (SELECT category, 100 * discount_pct AS x, 100 * gross_margin_pct AS y FROM features)
    WHERE category IS NOT NULL GROUP BY 1
)
SELECT category, n, intercept AS full_price_margin_percent, minimum AS minimum_margin_percent,
       if(slope < 0, least(greatest((minimum - intercept) / slope, 0), 100), NULL)
           AS max_discount_percent
FROM fits, (SELECT 100 * avg(gross_margin_pct) AS minimum FROM features)
"""

PRICE_ELASTICITY = f"""{_STEPS}
SELECT category, count(*) AS n,
       if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS elasticity,
       if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, regr_r2(y, x), NULL) AS r_squared
FROM (
    SELECT category, ln(sell_price) AS x, ln(units_sold) AS y FROM clean
    WHERE category IS NOT NULL AND sell_price > 0 AND units_sold > 0
)
GROUP BY 1
"""
