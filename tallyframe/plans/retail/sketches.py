"""Approximate statistics computed on the raw export before cleaning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.values import finite
from tallyframe.operators.sketches import approx_percentiles


def approx_price_quantiles(
    raw: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 99)
) -> DataFrame:
    """Estimate price percentiles per lowercased category; a null category denotes all rows."""
    prices = raw.select(
        F.lower("category").alias("category"), finite("unit_price").alias("price")
    )
    return approx_percentiles(prices, "price", "category", percentiles)
