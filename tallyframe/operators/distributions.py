"""Summary statistics for box plots, histograms and bar charts of bands."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.bands import Bands
from tallyframe.functions.rounding import integer_divide
from tallyframe.functions.values import ColumnOrName, zero_if_null
from tallyframe.operators.quantiles import (
    compute_frequencies,
    quantiles_from_frequencies,
)

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Represents any BIGINT exactly, and other numbers to nine decimal places.
_BIN_DECIMAL_TYPE = "decimal(29,9)"


def box_stats(
    df: DataFrame, value: ColumnOrName, keys: Sequence[str], iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return `n`, `q1`, `median`, `q3`, `whisker_low`, `whisker_high` and `outliers` per group.

    Whiskers extend to the furthest values within `iqr_multiplier` interquartile ranges of the box,
    and never end inside it. Values beyond the whiskers are outliers. The input is scanned once.
    """
    keyed_df = df.withColumn("_group", F.struct(*keys))
    freq_df = compute_frequencies(keyed_df, value, ["_group"])
    quartiles_df = quantiles_from_frequencies(freq_df, QUARTILES, ["_group"])
    fence_offset = (F.col("q3") - F.col("q1")) * iqr_multiplier
    is_inlier = F.col("value").between(
        F.col("q1") - fence_offset, F.col("q3") + fence_offset
    )
    return (
        freq_df.join(quartiles_df, "_group")
        .select("_group.*", "value", "frequency", *QUARTILES)
        .groupBy(*keys, *QUARTILES)
        .agg(
            F.sum("frequency").alias("n"),
            F.least(F.min(F.when(is_inlier, F.col("value"))), "q1").alias(
                "whisker_low"
            ),
            F.greatest(F.max(F.when(is_inlier, F.col("value"))), "q3").alias(
                "whisker_high"
            ),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("frequency"))).alias("outliers"),
        )
        .select(*keys, "n", *QUARTILES, "whisker_low", "whisker_high", "outliers")
    )


def histogram(df: DataFrame, value: ColumnOrName, bins: int) -> DataFrame:
    """Compute equal-width bins: `bin_no`, `bin_low`, `bin_high`, `frequency`, `mean` and `median`.

    Each bin includes its lower edge, and the last also includes its upper edge. Empty bins are
    kept. The range of a constant column is padded by 0.5 on each side. Empty or all-null input
    returns no rows.
    """
    if bins < 1:
        raise ValueError(f"a histogram needs at least one bin, got {bins}")
    freq_df = compute_frequencies(df, value)
    decimal_value = F.col("value").cast(_BIN_DECIMAL_TYPE)
    padding = F.when(
        F.min(decimal_value) == F.max(decimal_value), Decimal("0.5")
    ).otherwise(Decimal(0))
    stats = freq_df.agg(
        F.struct(
            (F.min(decimal_value) - padding).alias("low"),
            (F.max(decimal_value) - F.min(decimal_value) + padding * 2).alias("span"),
            (
                F.sum(decimal_value.cast("double") * F.col("frequency"))
                / F.sum("frequency")
            ).alias("mean"),
        )
    ).scalar()
    median = quantiles_from_frequencies(freq_df, {"median": 0.5}).scalar()

    bin_index = integer_divide((decimal_value - stats["low"]) * bins, stats["span"])
    binned_df = freq_df.select(
        F.least(bin_index + 1, F.lit(bins)).alias("number"), "frequency"
    )
    low = stats["low"].cast("double")
    span = stats["span"].cast("double")
    return (
        _fill_empty_bins(binned_df, bins)
        .select(
            F.col("number").alias("bin_no"),
            (low + span * (F.col("number") - 1) / bins).alias("bin_low"),
            (low + span * F.col("number") / bins).alias("bin_high"),
            "frequency",
            stats["mean"].alias("mean"),
            median.alias("median"),
        )
        .filter(F.col("mean").isNotNull())
    )


def band_counts(df: DataFrame, value: ColumnOrName, bands: Bands) -> DataFrame:
    """Count rows per band, including empty bands. Returns `label`, `number` and `frequency`."""
    banded_df = df.select(
        bands.number(value).alias("number"), F.lit(1).alias("frequency")
    )
    return (
        _fill_empty_bins(banded_df, len(bands.labels))
        .filter(F.col("number").isNotNull())
        .select(bands.label_of("number").alias("label"), "number", "frequency")
    )


def _fill_empty_bins(binned_df: DataFrame, bins: int) -> DataFrame:
    all_bins_df = binned_df.sparkSession.range(1, bins + 1, numPartitions=1).toDF(
        "number"
    )
    return (
        binned_df.unionByName(all_bins_df, allowMissingColumns=True)
        .groupBy(F.col("number").cast("int").alias("number"))
        .agg(zero_if_null(F.sum("frequency")).alias("frequency"))
    )
