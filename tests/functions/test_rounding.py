import math
import random
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest

from tallyframe.functions.rounding import (
    double_to_decimal,
    percent,
    percent_half_even,
    ratio,
    ratio_half_even,
    round_double,
)
from tests.helpers import make_df, values


def round_half_away(value: Fraction, scale: int) -> float:
    return (
        math.copysign(math.floor(abs(value) * 10**scale + Fraction(1, 2)), value)
        / 10**scale
    )


@pytest.mark.parametrize("kind", ["INT", "BIGINT", "DECIMAL(38,2)"])
def test_ratios_match_exact_fractions(spark, kind):
    pairs = [
        (n, d)
        for n in [*range(-60, 61), 2**31 - 1]
        for d in (-400, -8, 3, 8, 16, 200, 2000)
    ]
    result = make_df(spark, f"n {kind}, d {kind}", pairs).select(
        ratio("n", "d", 2).alias("away"),
        ratio_half_even("n", "d", 2).alias("even"),
        percent("n", "d").alias("percent"),
        percent_half_even("n", "d").alias("percent_even"),
    )
    assert values(result) == [
        (
            round_half_away(q, 2),
            float(round(q, 2)),
            round_half_away(100 * q, 1),
            float(round(100 * q, 1)),
        )
        for q in (Fraction(n, d) for n, d in pairs)
    ]


def test_ratio_avoids_double_rounding_near_ties(spark):
    pairs = [(25 * 10**12 + offset, 10**14) for offset in (-1, 0, 1)]
    result = make_df(spark, "n DECIMAL(38,2), d DECIMAL(38,2)", pairs).select(
        ratio("n", "d", 1).alias("away"), ratio_half_even("n", "d", 1).alias("even")
    )
    assert values(result) == [(0.2, 0.2), (0.3, 0.2), (0.3, 0.3)]


def test_ratio_returns_null_for_zero_divisor_or_null_operand(spark):
    df = make_df(spark, "n INT, d INT", [(1, 0), (None, 1), (1, None)])
    result = df.select(
        ratio("n", "d", 1).alias("a"), ratio_half_even("n", "d", 1).alias("b")
    )
    assert values(result) == [(None, None)] * 3


def test_round_double_matches_numpy(spark):
    rng = random.Random(1)
    numbers = [
        0.125,
        1.015,
        -2.675,
        *[rng.randrange(10**6) / 1000 for _ in range(5000)],
    ]
    rounded = make_df(spark, "x DOUBLE", zip(numbers)).select(
        round_double("x", 2).alias("x")
    )
    assert values(rounded) == np.round(numbers, 2).tolist()


def test_double_to_decimal_matches_string_representation(spark):
    result = make_df(spark, "x DOUBLE", [(3.4,), (0.1 + 0.2,)]).select(
        double_to_decimal("x")
    )
    assert [value for (value,) in result.collect()] == [
        Decimal("3.4"),
        Decimal(repr(0.1 + 0.2)),
    ]
