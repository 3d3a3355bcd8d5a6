import math
import random

import numpy as np
import pytest
from pytest import approx

from tallyframe.operators.distributions import box_stats, histogram
from tallyframe.operators.quantiles import quantiles
from tallyframe.operators.regression import fitted_line, least_squares, linear_fit
from tests.helpers import index_by_key, make_df, values
from tests.statistics import correlation_p_value, fit_least_squares


def make_numeric_df(spark, *items):
    return make_df(spark, "key STRING, x BIGINT", [(None, item) for item in items])


def fit(spark, points):
    return linear_fit(make_df(spark, "x DOUBLE, y DOUBLE", points), "x", "y")


def test_quantiles_match_numpy(spark, large_data_plans):
    rng = random.Random(2)
    groups = {
        "spread": [rng.gauss(0, 1) for _ in range(900)],
        None: [rng.choice([1.0, 1.0, 2.5]) for _ in range(100)],
        "single": [7.0],
    }
    records = [(key, x) for key, group in groups.items() for x in [*group, None]]
    levels = {"lowest": 0, "median": 0.5, "cap": 0.99, "highest": 1}
    result_df = quantiles(
        make_df(spark, "key STRING, x DOUBLE", records), "x", levels, ["key"]
    )
    assert index_by_key(result_df, "key", *levels) == {
        key: approx(np.quantile(group, list(levels.values())), rel=1e-13)
        for key, group in groups.items()
    }


@pytest.mark.parametrize(
    "items, expected",
    [
        ((1, 2, 3, 4, 100), (5, 2, 3, 4, 1, 4, 1)),
        ((1, 2, 3, 4, 7), (5, 2, 3, 4, 1, 7, 0)),
        ((0, 0, 0, 100), (4, 0, 0, 25, 0, 25, 1)),
    ],
    ids=["outlier", "on the fence", "whisker stops at the box"],
)
def test_box_stats(spark, items, expected):
    assert values(box_stats(make_numeric_df(spark, *items), "x", ["key"])) == [
        (None, *expected)
    ]


@pytest.mark.parametrize("items", [(0, 2, 10), (7, 7), (-3, -2, 0, 1, 12, 12)])
def test_histogram_matches_numpy(spark, items):
    counts, edges = np.histogram(items, 5)
    result_df = histogram(make_numeric_df(spark, *items, None), "x", 5).orderBy(
        "bin_no"
    )
    assert values(result_df) == [
        approx(
            (n + 1, edges[n], edges[n + 1], counts[n], np.mean(items), np.median(items))
        )
        for n in range(5)
    ]


def test_linear_fit_matches_hand_computed_values(spark):
    fit_df = fit(
        spark, zip([1, 2, 3, 4, 5, None, 9], [2, 1, 4, 3, 7, 9, None], strict=True)
    )
    assert values(fit_df) == [
        approx((5, 0.824163, 0.086139, 1.2, -0.2, 0.476095), abs=1e-6)
    ]
    assert values(fitted_line(fit_df, 0, 1, 3), "y") == approx([-0.2, 0.4, 1.0])


@pytest.mark.parametrize(
    "points, expected",
    [
        ([], (0, None, None, None, None, None)),
        ([(0.1, y) for y in range(30)], (30, None, None, None, None, None)),
        ([(x, 0.1) for x in range(30)], (30, None, None, 0, approx(0.1), 0)),
        ([(0, 1), (2, 5)], (2, 1, None, 2, 1, None)),
        ([(0, 1), (1, 0), (2, -1)], (3, -1, 0, -1, 1, 0)),
    ],
    ids=["no rows", "constant x", "constant y", "two points", "perfect line"],
)
def test_linear_fit_handles_degenerate_inputs(spark, points, expected):
    assert values(fit(spark, points)) == [expected]


def test_p_values_match_integrated_density(spark):
    rng = random.Random(3)
    records = [
        (f"{size} {slope}", x, slope * x + rng.gauss(0, 1))
        for size in (3, 4, 25, 3000)
        for slope in (0, 0.3, 2)
        for x in (rng.random() for _ in range(size))
    ]
    fits_df = linear_fit(
        make_df(spark, "key STRING, x DOUBLE, y DOUBLE", records), "x", "y", ["key"]
    )
    for n, r, p_value in values(fits_df, "n", "r", "p_value"):
        assert math.isclose(p_value, correlation_p_value(r, n), rel_tol=1e-6)


def test_least_squares_matches_numpy_and_returns_null_when_rank_deficient(spark):
    a, b, noise = np.random.default_rng(5).normal(size=(3, 60))
    y = 1 + 2 * a - b + noise
    groups = {
        "regular": (a + 1000, b, y),
        "collinear": (a, 0.1 * a + 3, y),
        "constant feature": (np.full(60, 0.1), b, y),
        "constant target": (a, b, np.full(60, 0.7)),
    }
    records = [
        (key, *row) for key, group in groups.items() for row in zip(*group, strict=True)
    ]
    df = make_df(spark, "key STRING, a DOUBLE, b DOUBLE, y DOUBLE", records)
    fits_df = least_squares(df, "y", ["a", "b"], keys=["key"])
    assert index_by_key(
        fits_df, "key", "intercept", "a_coef", "b_coef", "r_squared"
    ) == {
        "regular": approx(fit_least_squares([np.ones(60), a + 1000, b], y)),
        "collinear": (None,) * 4,
        "constant feature": (None,) * 4,
        "constant target": (approx(0.7), 0, 0, None),
    }
