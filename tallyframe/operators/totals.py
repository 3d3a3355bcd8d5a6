"""Attach global aggregates to every row of a DataFrame."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.sources.workspace import eager_checkpoint


def with_global_aggregates(rows: DataFrame, **aggregates: Column) -> DataFrame:
    """Add global aggregates as columns on each row, for computing shares and comparisons.

    The input is computed once and stays distributed, whereas an unpartitioned window would
    shuffle all rows to a single partition.
    """
    rows = eager_checkpoint(rows)
    global_aggs = rows.agg(
        F.struct(*[expr.alias(name) for name, expr in aggregates.items()])
    )
    return rows.withColumn("_overall", global_aggs.scalar()).select(
        *rows.columns, "_overall.*"
    )
