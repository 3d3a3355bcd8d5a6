import numpy as np
from pyspark.sql import functions as F
from pytest import approx

from tallyframe.operators.sampling import sample_exactly
from tallyframe.operators.sketches import (
    approx_distinct_cube,
    approx_percentiles,
    heavy_hitters,
)
from tests.helpers import index_by_key, values


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(5000)
    sampled_ids = values(sample_exactly(df, 500, "id", seed=1))
    assert len(set(sampled_ids)) == 500
    assert np.mean(np.array(sampled_ids) < 2500) == approx(0.5, abs=0.1)
    assert values(sample_exactly(df.repartition(7), 500, "id", seed=1)) == sampled_ids
    assert set(values(sample_exactly(df, 500, "id", seed=2))) != set(sampled_ids)
    assert sample_exactly(spark.range(3), 500, "id", seed=1).count() == 3


def test_sample_selects_lowest_hashes_from_large_table(spark):
    df = spark.range(200_000)
    expected_df = df.orderBy(F.xxhash64(F.lit(1), "id")).limit(500)
    assert values(sample_exactly(df, 500, "id", seed=1)) == values(expected_df)


def test_heavy_hitters_meet_error_bounds_when_cardinality_exceeds_sketch_size(spark):
    # Three values cover a third, exactly 0.5% and just under 0.4% of rows; all others are unique.
    row_id = F.col("id")
    value = (
        F.when(row_id < 100_000, -1)
        .when(row_id < 101_500, -2)
        .when(row_id >= 300_000 - 1199, -3)
        .otherwise(row_id)
    )
    df = spark.range(300_000, numPartitions=5).select(value.alias("value"))
    result_df = heavy_hitters(df, "value", share=0.005, slack=0.001)
    assert index_by_key(result_df, "value", "estimated_rows", "total_rows") == {
        -1: (approx(100_000, abs=150), 300_000),
        -2: (approx(1500, abs=150), 300_000),
    }


def test_cube_subtotals_do_not_double_count_distinct_values(spark):
    df = spark.range(120_000).selectExpr(
        "id % 40000 AS value", "id DIV 60000 AS half", "1 AS n"
    )
    cube_df = approx_distinct_cube(df, "value", ["half"], sums=["n"])
    expected_distinct = approx(40_000, rel=0.03)
    assert index_by_key(cube_df, "half", "n", "distinct_values") == {
        0: (60_000, expected_distinct),
        1: (60_000, expected_distinct),
        None: (120_000, expected_distinct),
    }


def test_null_group_rows_count_only_in_overall_percentiles(spark):
    df = spark.range(100_000).selectExpr(
        "id AS x", "IF(id < 50000, 'low', NULL) AS kind"
    )
    medians_df = approx_percentiles(df, "x", "kind", [50])
    assert index_by_key(medians_df, "kind", "n", "x") == {
        "low": (50_000, approx(25_000, abs=6)),
        None: (100_000, approx(50_000, abs=11)),
    }


def test_sketches_merge_across_empty_partitions_and_tables(spark, large_data_plans):
    df = spark.range(1, numPartitions=3).selectExpr("id AS x", "'only' AS kind")
    assert values(heavy_hitters(df, "x", share=0.5, slack=0.1)) == [(0, 1, 1)]
    assert index_by_key(approx_percentiles(df, "x", "kind", [50]), "kind", "x") == {
        "only": 0,
        None: 0,
    }
    empty_df = df.filter("x < 0")
    assert values(heavy_hitters(empty_df, "x", share=0.5, slack=0.1)) == []
    assert values(approx_percentiles(empty_df, "x", "kind", [50])) == []
