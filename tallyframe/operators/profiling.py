"""Data profiling for raw tables before cleaning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.rounding import percent
from tallyframe.functions.values import zero_if_null
from tallyframe.sources.workspace import eager_checkpoint


def null_report(rows: DataFrame) -> DataFrame:
    """Return `column_name` and `null_count` for each column with nulls, counting NaN as null."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(value.isNull()).alias("null_count"),
        )
        for name, value in _nan_to_null_columns(rows).items()
    ]
    counts_df = rows.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )
    return counts_df.filter(F.col("null_count") > 0)


def profile(rows: DataFrame) -> DataFrame:
    """Return one row per column with its data type, null count and the table's shape.

    `duplicate_rows` counts identical rows after their first occurrence, treating missing values
    (null or NaN) as equal.
    """
    grouped = rows.withColumns(_nan_to_null_columns(rows)).groupBy(*rows.columns)
    occurrences = F.col("_copies")
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("data_type"),
            zero_if_null(F.sum(F.when(F.col(name).isNull(), occurrences))).alias(
                "null_count"
            ),
        )
        for name, dtype in rows.dtypes
    ]
    return (
        grouped.agg(F.count("*").alias("_copies"))
        .agg(
            F.array(*column_stats).alias("columns"),
            zero_if_null(F.sum(occurrences)).alias("row_count"),
            zero_if_null(F.sum(occurrences - 1)).alias("duplicate_rows"),
        )
        .select(
            F.inline("columns"),
            "row_count",
            F.lit(len(column_stats)).alias("column_count"),
            "duplicate_rows",
        )
    )


def value_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `column_name`, `raw_value`, `row_count` and `share_pct` for each distinct value.

    Null is listed as a value, but percentages are relative to the column's non-null row count. All
    columns are counted in a single scan.
    """
    strings_df = rows.select(*[F.col(name).cast("string") for name in columns])
    counts_df = eager_checkpoint(
        strings_df.unpivot([], list(columns), "column_name", "raw_value")
        .groupBy("column_name", "raw_value")
        .agg(F.count("*").alias("row_count"))
    )
    non_null_count = F.when(F.col("raw_value").isNotNull(), F.col("row_count"))
    totals_df = counts_df.groupBy("column_name").agg(
        F.sum(non_null_count).alias("_filled")
    )
    return counts_df.join(F.broadcast(totals_df), "column_name").select(
        *counts_df.columns, percent(non_null_count, "_filled", 2).alias("share_pct")
    )


def _nan_to_null_columns(rows: DataFrame) -> dict[str, Column]:
    return {
        name: (
            F.nanvl(name, F.lit(None)) if dtype in ("double", "float") else F.col(name)
        )
        for name, dtype in rows.dtypes
    }
