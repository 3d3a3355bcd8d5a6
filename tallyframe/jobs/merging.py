"""Shared steps for incremental jobs: discover new batches and write only their changes.

Aggregates by date are small, so their quarterly partitions are overwritten. Tables keyed by booking
or product are append-only; they are merged per key on read, and `compact_table` persists that merge.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.dates import month_number
from tallyframe.sources.folders import Folder
from tallyframe.sources.store import Append, Change, Replace, ReplacePartitions, Store
from tallyframe.sources.workspace import staging

# Part of the storage layout: changing this value requires rebuilding existing tables.
UNDATED_PARTITION = -1

MERGED_BATCHES = "merged_batches"


def merge_pending(
    store: Store, inbox: str, merge_batch: Callable[[str], Mapping[str, Change]]
) -> None:
    """Merge all unprocessed batches in the inbox, in name order.

    Each batch is recorded in `merged_batches` in the same commit as its changes, so an interrupted
    run resumes from the first uncommitted batch. Producers should write a batch under a name
    prefixed with `_` and rename it once it is complete.
    """
    pending = set(Folder(store.spark, inbox).names())
    if MERGED_BATCHES in store:
        merged_df = store.read(MERGED_BATCHES).filter(F.col("batch").isin(*pending))
        pending -= {batch for (batch,) in merged_df.collect()}
    for batch in sorted(pending):
        marker_df = store.spark.range(1, numPartitions=1).select(
            F.lit(batch).alias("batch")
        )
        with staging():
            store.commit(
                {**merge_batch(f"{inbox}/{batch}"), MERGED_BATCHES: Append(marker_df)}
            )


def exclude_existing_keys(df: DataFrame, stored_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of `df` whose key is not in `stored_df`, using null-safe equality.

    A semi join first filters the stored keys to those in `df`. If `df` is staged and small enough
    for Spark to broadcast, the stored table is scanned but not shuffled.
    """
    join_condition = F.col(key).eqNullSafe(F.col("_stored"))
    existing_keys = stored_df.select(F.col(key).alias("_stored")).join(
        df.select(key), join_condition, "left_semi"
    )
    return df.join(existing_keys, join_condition, "left_anti")


def compact_table(
    store: Store, table: str, combine: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compact an append-only change table to its current rows to speed up later reads."""
    store.commit({table: Replace(combine(store.read(table)))})
    return store.read(table)


def quarter_partition(date_col: str) -> Column:
    """Return the partition number for a date's calendar quarter."""
    return F.coalesce(F.floor(month_number(date_col) / 3), F.lit(UNDATED_PARTITION))


def get_affected_partitions(df: DataFrame, partition: Column) -> list[int]:
    """Collect the distinct partition values; low-cardinality partitioning keeps this list short."""
    return [value for (value,) in df.select(partition).distinct().collect()]


def upsert(
    store: Store,
    table: str,
    updates: DataFrame,
    partition: Column,
    combine: Callable[[DataFrame], DataFrame],
) -> ReplacePartitions:
    """Build a change that upserts into the affected partitions without reading the others.

    `combine` reduces the union of the stored rows and the updates to one row per key. The updates
    are evaluated twice, so stage them if they are expensive to compute.
    """
    affected_partitions = get_affected_partitions(updates, partition)
    df = (
        store.read(table, affected_partitions).unionByName(updates)
        if table in store
        else updates
    )
    return ReplacePartitions(combine(df), partition, affected_partitions)


def make_sum_combiner(
    *keys: str, **custom_aggs: Column
) -> Callable[[DataFrame], DataFrame]:
    """Return a combiner that groups by `keys` and sums other columns not set in `custom_aggs`."""

    def combine(df: DataFrame) -> DataFrame:
        aggs = {
            name: F.sum(name) for name in df.columns if name not in keys
        } | custom_aggs
        return df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in aggs.items()])

    return combine
