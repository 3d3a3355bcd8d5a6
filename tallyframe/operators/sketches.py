"""Approximate aggregations using mergeable sketches, whose size is independent of data volume."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.values import zero_if_null

# Merge sketches in two stages so that no reducer receives one from every task of a large scan.
MERGE_GROUPS = 1024


def approx_percentiles(
    df: DataFrame,
    value_col: str,
    group_col: str,
    percentiles: Sequence[int],
    rank_error: float = 1e-4,
) -> DataFrame:
    """Estimate percentiles per non-null group, and over all rows (reported under a null group).

    Returns `group_col`, `percent_level`, the exact count `n` and the estimate as `value_col`.
    Each estimate is an input value selected by a KLL sketch. The probability that its rank is off
    by more than `rank_error * n` is well below 1%.
    """
    sketch = F.col("_sketch")
    dtype = df.schema[value_col].dataType
    estimates = [
        F.kll_sketch_get_quantile_double(sketch, F.lit(level / 100))
        for level in percentiles
    ]
    sketch_size = math.ceil(4 / rank_error)
    return (
        df.filter(F.col(value_col).isNotNull())
        .withColumn("_merge_group", _merge_group())
        .groupBy(group_col, "_merge_group")
        .agg(
            F.kll_sketch_agg_double(F.col(value_col).cast("double"), sketch_size).alias(
                "_sketch"
            )
        )
        .rollup(group_col)
        .agg(
            (F.grouping(group_col) == 1).alias("_overall"),
            F.kll_merge_agg_double(sketch, sketch_size).alias("_sketch"),
        )
        .filter(F.col("_overall") | F.col(group_col).isNotNull())
        .select(
            group_col,
            F.kll_sketch_get_n_double(sketch).alias("n"),
            F.explode(
                F.map_from_arrays(F.lit(list(percentiles)), F.array(*estimates))
            ).alias("percent_level", value_col),
        )
        .select(group_col, "percent_level", "n", F.col(value_col).cast(dtype))
    )


def approx_distinct_cube(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str],
    sums: Sequence[str] = (),
    precision: int = 14,
) -> DataFrame:
    """Compute a cube over `keys` with exact `sums` and a HyperLogLog `distinct_values` estimate.

    A null key marks a subtotal. Subtotals merge the finest-grained sketches, so the input is read
    once. The standard error is about `1.04 / sqrt(2 ** precision)`, 0.8% by default.
    """
    sum_exprs = [F.sum(name).alias(name) for name in sums]
    sketches_df = df.groupBy(*keys).agg(
        *sum_exprs, F.hll_sketch_agg(value_col, precision).alias("sketch")
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    cube_df = sketches_df.cube(*keys).agg(*sum_exprs, estimate.alias("distinct_values"))
    # Spark omits the grand total for empty input, so add a placeholder row for it.
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select()
    return (
        cube_df.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            *[
                zero_if_null(F.max(name)).alias(name)
                for name in (*sums, "distinct_values")
            ]
        )
    )


def heavy_hitters(
    df: DataFrame, value_col: str, share: float, slack: float
) -> DataFrame:
    """Find non-null values that occur in at least `share` of the rows, without shuffling the table.

    Returns `value_col`, `estimated_rows` and the exact `total_rows`. No value with a relative
    frequency below `share - slack` is returned, and the estimation error is less than
    `slack * total_rows / 2`, regardless of input order or partitioning.
    """
    if not 0 < slack < share <= 1:
        raise ValueError(
            f"need 0 < slack < share <= 1, got slack {slack} and share {share}"
        )
    # Upper bound on the number of values that can each occur in `share - slack` of the rows.
    max_candidates = math.ceil(1 / (share - slack)) + 1
    # The frequent-items sketch has an error of at most 3.5 / num_counters of the row count.
    num_counters = max(max_candidates, math.ceil(8 / slack))
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col(value_col), F.lit(num_counters)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(num_counters)
    )
    top_k = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(max_candidates)
    )
    return (
        df.withColumn("_merge_group", _merge_group())
        .groupBy("_merge_group")
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        # Without a grouping key, an empty partition would emit an empty sketch that fails to merge.
        .groupBy(F.lit("all"))
        .agg(top_k.alias("top"), F.sum("rows").alias("total_rows"))
        .select(F.inline("top").alias(value_col, "estimated_rows"), "total_rows")
        .filter(F.col(value_col).isNotNull())
        .filter(F.col("estimated_rows") >= F.col("total_rows") * (share - slack / 2))
    )


def _merge_group() -> Column:
    return F.spark_partition_id() % MERGE_GROUPS
