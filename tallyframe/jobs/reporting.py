"""Helpers for publishing reports and computing control totals for reconciliation."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.values import zero_if_null
from tallyframe.operators.cleaning import union_by_name
from tallyframe.sources.store import Replace, Store
from tallyframe.sources.workspace import run_concurrently


def publish_reports(
    store: Store, builders: Mapping[str, Callable[[], DataFrame]]
) -> None:
    """Build the reports concurrently and replace their previous versions in a single commit."""

    def write_report(name: str) -> None:
        store.prepare(name, Replace(builders[name]()))

    run_concurrently(
        store.spark, {name: partial(write_report, name) for name in builders}
    )
    store.commit({})


def control_totals(store: Store, control_columns: Mapping[str, str]) -> DataFrame:
    """Return each published report's `row_count` and `control_total` (exact sum of one column)."""
    return union_by_name(
        store.read(report).agg(
            F.lit(report).alias("report"),
            F.count("*").alias("row_count"),
            zero_if_null(F.sum(column)).cast("double").alias("control_total"),
        )
        for report, column in control_columns.items()
    )
