"""Deduplication to one row per key.

Rows are selected by aggregation, so each task partially aggregates before the shuffle and a heavily
skewed key costs no more than any other. Null keys are treated as equal. Rows with the same key that
tie on `order` must be exact duplicates.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Keep the first row per key by `order`. Per-key `aggregates` add or replace columns."""
    return _deduplicate_by(F.min_by, rows, keys, order, aggregates)


def keep_last(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Keep the last row per key by `order`. Per-key `aggregates` add or replace columns."""
    return _deduplicate_by(F.max_by, rows, keys, order, aggregates)


def _deduplicate_by(
    agg_func: Callable[[str, Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    sort_key = F.struct(*order) if len(order) > 1 else F.col(order[0])
    # One aggregate per column, instead of one over the whole row, lets Spark prune unused columns.
    agg_exprs = {
        name: agg_func(name, sort_key) for name in rows.columns if name not in keys
    } | aggregates
    deduped_df = rows.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )
    return deduped_df.select(*dict.fromkeys([*rows.columns, *aggregates]))
