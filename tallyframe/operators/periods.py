"""Operators for time series with one row per calendar period.

The input is already aggregated by period, so the number of periods bounds each window partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_periods(
    df: DataFrame,
    period_col: str,
    keys: Sequence[str] = (),
    first: Column | None = None,
    last: Column | None = None,
) -> DataFrame:
    """Fill gaps in the integer column `period_col` with zero-valued rows.

    Each series covers its own range of periods, extended to `first` and `last` if provided.
    """
    window = Window.partitionBy(*keys).orderBy(period_col)
    period = F.col(period_col)
    start = period
    if first is not None:
        start = F.when(
            F.lag(period_col).over(window).isNull(), F.least(first, period)
        ).otherwise(period)
    series_end = period if last is None else F.greatest(last, period)
    end = F.coalesce(F.lead(period_col).over(window) - 1, series_end)
    amount_cols = [name for name in df.columns if name not in (*keys, period_col)]
    return (
        df.withColumn("_covered", F.sequence(start, end))
        .withColumn("_period", F.explode("_covered"))
        .select(
            *keys,
            F.col("_period").alias(period_col),
            *[
                F.when(F.col("_period") == period, F.col(name)).otherwise(0).alias(name)
                for name in amount_cols
            ],
        )
    )


def run_id(period_col: str, keys: Sequence[str] = ()) -> Column:
    """Return an id for each run of consecutive integer periods in a series (gaps and islands)."""
    return F.col(period_col) - F.row_number().over(
        Window.partitionBy(*keys).orderBy(period_col)
    )
