import math
from datetime import date, timedelta
from itertools import product

import pytest

from tallyframe.functions import dates, text
from tallyframe.functions.bands import Bands
from tallyframe.functions.values import clip, finite, map_values, parse_number
from tests.helpers import make_df, values


def evaluate_expression(spark, data_type, expr_fn, inputs):
    return values(
        make_df(spark, f"x {data_type}", zip(inputs)).select(expr_fn("x").alias("y"))
    )


def test_only_finite_decimal_numbers_are_parsed(spark):
    valid_inputs = {"12": 12, " 1.5 ": 1.5, "+9": 9, "-.5": -0.5, "3.": 3, "25E-1": 2.5}
    invalid_inputs = [
        None,
        "",
        ".",
        "n/a",
        "3,5",
        "NaN",
        "inf",
        "1d",
        "0x1p1",
        "1e999",
        "٣",
        "2\n",
    ]
    parsed = evaluate_expression(
        spark, "STRING", parse_number, [*valid_inputs, *invalid_inputs]
    )
    assert parsed == [*valid_inputs.values()] + [None] * len(invalid_inputs)


def test_nan_and_infinities_become_null(spark):
    numbers = [1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate_expression(spark, "DOUBLE", finite, numbers) == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_clip_preserves_nulls(spark):
    assert evaluate_expression(
        spark, "INT", lambda x: clip(x, 0, 5), [-1, 3, 9, None]
    ) == [0, 3, 5, None]


def test_unmapped_values_become_null(spark):
    mapped = evaluate_expression(
        spark, "STRING", lambda x: map_values(x, {"a": 1}), ["a", "A", None]
    )
    assert mapped == [1, None, None]


def test_title_case_matches_python(spark):
    words = [
        "".join(chars)
        for length in range(5)
        for chars in product("aZéÖß -3茶_&", repeat=length)
    ]
    assert evaluate_expression(spark, "STRING", text.title_case, [*words, None]) == [
        *map(str.title, words),
        None,
    ]


def test_formats_euro_and_signed_percent_labels(spark):
    amounts = ["12345.60", "980", "-0.05", "0", None]
    euro_labels = evaluate_expression(
        spark,
        "DECIMAL(9,2)",
        lambda x: text.format_euros(text.format_thousands(x)),
        amounts,
    )
    assert euro_labels == ["€ 12,345.6", "€ 980", "€ -0.05", "€ 0", None]
    percent_labels = evaluate_expression(
        spark, "DECIMAL(9,1)", text.signed_percent_label, ["6.2", "0", "-11.7", None]
    )
    assert percent_labels == ["+6.2%", "0.0%", "-11.7%", None]


def test_period_numbers_convert_to_week_start_and_month_label(spark):
    days = [date(1969, 11, 20) + timedelta(days=n) for n in range(0, 21000, 13)]
    week_starts = evaluate_expression(
        spark, "DATE", lambda x: dates.week_start(dates.week_number(x)), days
    )
    assert week_starts == [day - timedelta(days=day.weekday()) for day in days]
    month_labels = evaluate_expression(
        spark, "DATE", lambda x: dates.month_label(dates.month_number(x)), days
    )
    assert month_labels == [f"{day:%Y-%m}" for day in days]


def test_full_months_between_floors_partial_months(spark):
    date_ranges = [
        ("2023-01-31", "2023-02-28"),
        ("2023-01-15", "2023-02-15"),
        ("2023-03-15", "2023-03-01"),
    ]
    months = make_df(spark, "a DATE, b DATE", date_ranges).select(
        dates.full_months_between("a", "b").alias("n")
    )
    assert values(months) == [0, 1, -1]


@pytest.mark.parametrize(
    "upper_included, expected",
    [
        (True, [None, "low", "low", "high", None]),
        (False, ["low", "low", "high", None, None]),
    ],
)
def test_bands_are_half_open_intervals(spark, upper_included, expected):
    bands = Bands((0, 10, 20), ("low", "high"), upper_included)
    labels = evaluate_expression(
        spark, "DOUBLE", bands.label, [0.0, 5.0, 10.0, 20.0, 21.0, None, math.nan]
    )
    assert labels == [*expected, None, None]


@pytest.mark.parametrize("edges", [(0, 1), (0, 2, 1), (0, 1, 1)])
def test_bands_reject_invalid_edges(edges):
    with pytest.raises(ValueError):
        Bands(edges, ("low", "high"))
