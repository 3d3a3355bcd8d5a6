import math

import pytest
from pyspark.sql import functions as F
from pytest import approx

from tallyframe.operators import constraints
from tallyframe.operators.cleaning import cap_outliers, impute_by_ratio
from tallyframe.operators.dedup import keep_first, keep_last
from tallyframe.operators.pareto import abc_classify
from tallyframe.operators.periods import fill_periods
from tallyframe.operators.profiling import null_report, profile
from tests.helpers import index_by_key, make_df, values


def test_caps_only_values_above_interpolated_quantile(spark):
    capped_df = cap_outliers(make_df(spark, "x DOUBLE", zip([1, 2, 4, 10, None])), "x")
    assert values(capped_df, "x") == [1, 2, 4, approx(9.82), None]
    assert values(capped_df, "x_capped") == [False, False, False, True, False]


def test_imputes_nulls_by_ratio_of_medians(spark):
    complete = [
        (0, "a", 10, 2),
        (0, "a", 20, 15),
        (0, "a", 40, 8),
        (0, "free", 0, 1),
        (0, None, 1, 1),
    ]
    missing_cost = [
        (1, "a", 30),
        (2, None, 10),
        (3, "new", 10),
        (4, "free", 10),
        (5, "a", None),
    ]
    schema = "id INT, kind STRING, price DOUBLE, cost DOUBLE"
    df = make_df(spark, schema, [*complete, *[(*row, None) for row in missing_cost]])
    imputed_df = impute_by_ratio(df, "cost", "price", "kind", fallback=0.55).filter(
        "id > 0"
    )
    assert index_by_key(imputed_df, "id", "cost", "cost_source") == {
        1: (12, "ratio"),
        2: (5.5, "fallback"),
        3: (5.5, "fallback"),
        4: (5.5, "fallback"),
        5: (None, "unfilled"),
    }


def test_deduplication_preserves_nulls_in_selected_row(spark):
    records = [("a", 2, "late"), ("a", 1, None), (None, 4, None), (None, 3, "early")]
    df = make_df(spark, "key STRING, position INT, note STRING", records)
    first_df, last_df = (
        deduplicate(df, ["key"], ["position"])
        for deduplicate in (keep_first, keep_last)
    )
    assert index_by_key(first_df, "key", "position", "note") == {
        "a": (1, None),
        None: (3, "early"),
    }
    assert index_by_key(last_df, "key", "position", "note") == {
        "a": (2, "late"),
        None: (4, None),
    }


@pytest.mark.parametrize(
    "amounts, tiers",
    [
        ((70, 20, 10), "ABC"),
        ((80, 20), "BC"),
        ((5, -5), "CC"),
        ((-10, -30, -60), "AAC"),
    ],
)
def test_abc_cumulative_share_includes_current_key_and_excludes_null_key(
    spark, amounts, tiers
):
    totals_df = make_df(
        spark, "key INT, amount BIGINT", [*enumerate(amounts), (None, 1000)]
    )
    actual = index_by_key(
        abc_classify(totals_df, "key", "amount"), "key", "amount_rank", "abc_tier"
    )
    assert actual == {None: (None, "C")} | {
        n: (n + 1, tier) for n, tier in enumerate(tiers)
    }


def test_missing_periods_are_filled_with_zeros(spark):
    df = make_df(
        spark, "key STRING, period INT, n INT", [("a", 2, 5), ("a", 4, 6), ("b", 1, 7)]
    )
    filled_df = fill_periods(df, "period", ["key"])
    assert sorted(values(filled_df)) == [
        ("a", 2, 5),
        ("a", 3, 0),
        ("a", 4, 6),
        ("b", 1, 7),
    ]
    padded_df = fill_periods(df, "period", ["key"], first=F.lit(1), last=F.lit(5))
    assert values(padded_df.orderBy("key", "period"), "n") == [
        0,
        5,
        0,
        6,
        0,
        7,
        0,
        0,
        0,
        0,
    ]


def test_profiles_treat_nan_as_missing_but_not_empty_strings(spark):
    df = make_df(
        spark, "x DOUBLE, note STRING", [(math.nan, ""), (None, ""), (1.0, "NaN")]
    )
    assert values(null_report(df)) == [("x", 2)]
    assert values(profile(df)) == [
        ("x", "double", 2, 3, 2, 1),
        ("note", "string", 0, 3, 2, 1),
    ]


def test_reports_all_constraint_violations_per_row(spark):
    foreign_key = constraints.References("parent", make_df(spark, "id INT", [(1,)]))
    unique = constraints.Unique(("code",), ignore_case=True)
    max_length = constraints.MaxLength("code", 2)
    records = [
        (1, "abc", 1),
        (2, "ABC", 9),
        (3, None, None),
        (4, None, 1),
        (5, "😀😀", 1),
    ]
    df = make_df(spark, "id INT, code STRING, parent INT", records)
    validated_df = constraints.with_violation_reasons(
        df, "id", [max_length, unique, foreign_key]
    )
    assert index_by_key(validated_df, "id", "reasons") == {
        1: [max_length.reason],
        2: [max_length.reason, unique.reason, foreign_key.reason],
        3: [],
        4: [],
        5: [],
    }
