"""Data cleaning for raw exports: malformed numbers, outliers, nulls and missing columns."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.values import finite, parse_number
from tallyframe.operators.quantiles import quantiles
from tallyframe.sources.workspace import staged


def coerce_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse string columns as doubles; anything but a finite decimal number becomes null."""
    return df.withColumns({name: parse_number(name) for name in columns})


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return df.withColumns({name: finite(name) for name in float_cols})


def cap_outliers(df: DataFrame, column: str, level: float = 0.99) -> DataFrame:
    """Cap `column` at its exact quantile at `level`.

    Adds `<column>_cap`, the quantile, and `<column>_capped`, which flags the capped rows. The
    input is read twice, so stage it if it is expensive to compute.
    """
    cap = F.lit(quantiles(df, column, {"cap": level}).first()["cap"]).cast("double")
    exceeds_cap = F.coalesce(F.col(column) > cap, F.lit(False))
    return df.withColumns(
        {
            column: F.when(exceeds_cap, cap).otherwise(F.col(column)),
            f"{column}_cap": cap,
            f"{column}_capped": exceeds_cap,
        }
    )


def impute_by_ratio(
    df: DataFrame, target: str, basis: str, group_col: str, fallback: float
) -> DataFrame:
    """Impute a null `target` as `basis * median(target) / median(basis)` within each group.

    Both medians use only rows with a non-null target. A null group, null median or zero divisor
    falls back to `basis * fallback`. Adds `<target>_source`: `given`, `ratio`, `fallback`, or
    `unfilled` if the basis is also null. The input is read twice.
    """
    observed_df = df.filter(F.col(target).isNotNull() & F.col(group_col).isNotNull())
    unpivoted_df = observed_df.unpivot(group_col, [target, basis], "_column", "_value")
    medians_df = (
        quantiles(unpivoted_df, "_value", {"median": 0.5}, [group_col, "_column"])
        .groupBy(group_col)
        .agg(
            F.max(F.when(F.col("_column") == target, F.col("median"))).alias("_target"),
            F.max(F.when(F.col("_column") == basis, F.col("median"))).alias("_basis"),
        )
    )
    ratio_estimate = F.try_divide(F.col(basis) * F.col("_target"), F.col("_basis"))
    source = (
        F.when(F.col(target).isNotNull(), "given")
        .when(ratio_estimate.isNotNull(), "ratio")
        .when(F.col(basis).isNotNull(), "fallback")
        .otherwise("unfilled")
    )
    imputed_value = F.coalesce(target, ratio_estimate, F.col(basis) * fallback)
    return (
        df.join(staged(medians_df), group_col, "left")
        .withColumns({target: imputed_value, f"{target}_source": source})
        .select(*df.columns, f"{target}_source")
    )


def add_missing_columns(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add missing columns with their default values. Nulls in existing columns are not filled."""
    missing_cols = {
        name: value for name, value in defaults.items() if name not in df.columns
    }
    return df.withColumns(missing_cols)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicate rows."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
