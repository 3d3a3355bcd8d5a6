"""Test retail rules against hand-calculated cases, plus statistics plain SQL cannot express."""

import math
from decimal import Decimal
from itertools import combinations

import numpy as np
import pandas as pd
from pytest import approx

from tallyframe.plans.retail import margins, pricing, queries, restocking, sql, tiers
from tallyframe.plans.retail.cleaning import clean_export
from tallyframe.sources.workspace import staged
from tests.findings import expected_findings
from tests.helpers import (
    index_by_key,
    read_rows,
    sql_to_pandas,
    stage_totals,
    table,
    values,
)
from tests.rows import sale
from tests.statistics import correlation_p_value


def make_margins_df(spark, *rows):
    return margins.with_margins(table(spark, "retail_export", rows))


def test_cleaning_steps_are_applied_in_order(spark):
    rows = [
        sale("A", 10.0, 2.0, category="READY-MADE"),
        sale("A", 10.0, 2.0, category="ready-made"),
        sale("B", 110.0, math.nan, category="Ready-Made", discount_pct=0.5),
    ]
    cleaned = clean_export(table(spark, "retail_export", rows))
    assert index_by_key(
        cleaned.rows(), "product_id", "unit_price", "cost_price", "sell_price"
    ) == {
        "A": (10, 2, 10),
        "B": (109, 21.8, 54.5),
    }
    assert values(cleaned.audit()) == [(3, 2, 1, 2, 109, 1, 1, 1, 0, 0)]


def test_margins_handle_losses_and_zero_or_null_prices(spark):
    prices = [(10.0, 12.0), (0.0, 1.0), (0.0, -1.0), (0.0, 0.0), (None, 1.0)]
    sales = make_margins_df(spark, *[sale("P", *pair) for pair in prices])
    assert values(sales, "gross_margin_eur") == [-2, -1, 1, 0, None]
    assert values(sales, "gross_margin_pct") == [0, 0, 1, None, None]


def test_discount_bands_include_upper_bound(spark):
    sales = make_margins_df(
        spark, *[sale(discount_pct=d) for d in (0.0, 0.05, 0.4, 0.41, -0.001, None)]
    )
    assert values(sales, "discount_band") == [
        "0–5%",
        "0–5%",
        "20–40%",
        None,
        None,
        None,
    ]


def test_restock_budget_is_allocated_to_the_cent_by_margin_and_tier(spark):
    sales = make_margins_df(
        spark,
        sale("leader", units_sold=65),
        sale("second", units_sold=20),
        sale("tail", units_sold=7),
        sale("loss", cost_price=11.0, units_sold=5),
        sale("winter", units_sold=3, week_no=2),
    )
    allocations = restocking.seasonal_restock_budget(sales, Decimal("100.00"))
    assert index_by_key(
        allocations, "product_id", "abc_tier", "budget_eur", "restock_units"
    ) == {
        "leader": ("A", 80.15, 20),
        "second": ("B", 17.26, 4),
        "tail": ("C", 2.59, 0),
        "loss": ("C", 0, 0),
        "winter": ("C", 0, 0),
    }


def test_restock_budget_defaults_to_season_cost(spark, data_dir):
    allocations = queries.seasonal_restock_budget(spark, data_dir).toPandas()
    assert allocations.product_id.is_unique and (allocations.budget_eur >= 0).all()
    season_cost = (allocations.season_revenue - allocations.season_margin).sum()
    assert allocations.budget_eur.sum() == approx(season_cost, abs=1e-3)


def test_discount_margin_fit_matches_numpy(spark, data_dir):
    pairs = sql_to_pandas(sql.RETAIL_FEATURES, data_dir)[
        ["discount_pct", "gross_margin_pct"]
    ].dropna()
    x, y = pairs.to_numpy().T
    (slope, intercept), covariance = np.polyfit(x, y, 1, cov=True)
    r = np.corrcoef(x, y)[0, 1]
    expected = (
        len(x),
        r,
        correlation_p_value(r, len(x)),
        slope,
        intercept,
        covariance[0, 0] ** 0.5,
    )
    assert values(queries.discount_margin_fit(spark, data_dir)) == [approx(expected)]


def test_correlations_match_pandas(spark, awkward_dir):
    expected = {}
    for category, rows in sql_to_pandas(sql.RETAIL_FEATURES, awkward_dir).groupby(
        "category"
    ):
        for x, y in combinations(pricing.CORRELATED_COLUMNS, 2):
            pairs = rows[[x, y]].dropna()
            r = pairs[x].corr(pairs[y])
            expected[category, x, y] = approx(
                (len(pairs), r, correlation_p_value(r, len(pairs)))
            )
    matrix = values(queries.retail_correlation_matrix(spark, awkward_dir))
    assert {row[:3]: row[3:] for row in matrix} == expected


def test_findings_match_pandas(spark, data_dir):
    assert values(queries.retail_findings(spark, data_dir)) == [
        expected_findings(data_dir)
    ]


def test_approx_price_quantiles_are_within_rank_tolerance(spark, data_dir):
    export = pd.DataFrame(read_rows(data_dir, "retail_export"))
    export = export[np.isfinite(export.unit_price)]
    by_category = export.unit_price.groupby(export.category.str.lower())
    groups = dict([(None, export.unit_price), *by_category])
    estimates = values(queries.approx_price_quantiles(spark, data_dir))
    assert len(estimates) == 4 * len(groups)
    for category, percentile, n, price in estimates:
        prices = groups[category]
        rank_tolerance = 0.001 * n + 1
        assert n == len(prices)
        assert (prices < price).sum() <= n * percentile / 100 + rank_tolerance
        assert (prices <= price).sum() >= n * percentile / 100 - rank_tolerance


def test_clearance_aggregates_by_product_before_shuffle(spark):
    rows = [sale(f"P{n}", week_no=week) for n in range(20) for week in range(1, 53)]
    sales = staged(make_margins_df(spark, *rows).coalesce(1))
    with stage_totals(spark) as metrics:
        weeks = values(tiers.clearance_candidates(sales), "weeks_listed")
    assert weeks == [52, 52]
    assert 20 <= metrics["rows_shuffled"] < len(rows) / 4


def test_clearance_counts_distinct_non_null_weeks(spark):
    rows = [
        sale("A", units_sold=800),
        *[sale("B", week_no=week) for week in (7, 7, None, -1, 0, 2**31 - 1)],
        sale("C", week_no=None, units_sold=None),
        sale(None, week_no=9),
    ]
    candidates = tiers.clearance_candidates(make_margins_df(spark, *rows))
    assert dict(candidates.dtypes)["weeks_listed"] == "bigint"
    by_product = index_by_key(
        candidates, "product_id", "units_sold", "weeks_listed", "last_week"
    )
    assert by_product == {"A": (800, 1, 30), "B": (6, 4, 2**31 - 1), "C": (0, 0, None)}
    assert values(tiers.clearance_candidates(make_margins_df(spark))) == []
