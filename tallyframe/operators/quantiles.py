"""Exact quantiles computed without collecting a group's values in a single task.

Spark's `percentile` collects all distinct values of a group in one buffer. This module counts equal
values before the shuffle and range-partitions them into slices. The per-slice totals identify the
slices that contain the target ranks, and only those are sorted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.values import ColumnOrName, as_column
from tallyframe.operators.ordered import with_running_totals
from tallyframe.sources.workspace import eager_checkpoint


def compute_frequencies(
    df: DataFrame, value: ColumnOrName, keys: Sequence[str] = ()
) -> DataFrame:
    """Return a checkpointed table of the keys, each non-null `value` and its `frequency`."""
    return eager_checkpoint(_count_values(df, value, keys))


def quantiles(
    df: DataFrame,
    value: ColumnOrName,
    levels: Mapping[str, float],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute each named quantile per group as a double, interpolated at `level * (n - 1)`."""
    return quantiles_from_frequencies(_count_values(df, value, keys), levels, keys)


def quantiles_from_frequencies(
    freq_df: DataFrame, levels: Mapping[str, float], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute `quantiles` from the output of `compute_frequencies`."""
    if not all(0 <= level <= 1 for level in levels.values()):
        raise ValueError(f"quantile levels must be between 0 and 1, got {dict(levels)}")

    def contains_target_rank(
        start_offset: Column, end_offset: Column, row_count: Column
    ) -> Column:
        positions = F.array(
            *[(row_count - 1) * float(level) for level in levels.values()]
        )
        return F.exists(
            positions,
            lambda pos: (start_offset <= F.ceil(pos)) & (end_offset > F.floor(pos)),
        )

    ranked_df = with_running_totals(
        freq_df, ["value"], {"rows": "frequency"}, keys, contains_target_rank
    )
    return ranked_df.groupBy(*keys).agg(
        *[_interpolate_quantile(level).alias(name) for name, level in levels.items()]
    )


def _count_values(df: DataFrame, value: ColumnOrName, keys: Sequence[str]) -> DataFrame:
    return (
        df.select(*keys, as_column(value).alias("value"))
        .filter(F.col("value").isNotNull())
        .groupBy(*keys, "value")
        .agg(F.count("*").alias("frequency"))
    )


def _interpolate_quantile(level: float) -> Column:
    position = (F.col("total_rows") - 1) * float(level)
    value = F.col("value").cast("double")
    lower = F.min(F.when(F.col("running_rows") > F.floor(position), value))
    upper = F.min(F.when(F.col("running_rows") > F.ceil(position), value))
    weight = F.max(position % 1)
    return F.when(weight == 0.5, (lower + upper) / 2).otherwise(
        lower + (upper - lower) * weight
    )
