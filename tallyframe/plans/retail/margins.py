"""Row-level and aggregate revenue and margin metrics for cleaned sales.

Revenue and margins are rounded per row, so they are summed as integer cents and basis points.
This keeps totals exact and independent of partitioning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.bands import Bands
from tallyframe.functions.money import cents_to_euros
from tallyframe.functions.rounding import (
    double_to_decimal,
    from_scaled,
    percent_half_even,
    ratio_half_even,
    round_double,
    to_scaled,
)
from tallyframe.functions.values import ColumnOrName, as_column, clip, zero_if_null
from tallyframe.operators.distributions import QUARTILES, box_stats, histogram
from tallyframe.operators.totals import with_global_aggregates

MARGIN_PLACES = 4

# Doubles lose third-decimal precision above this magnitude, so an exact mean is unnecessary.
EXACT_MEAN_LIMIT = 1e13

# Edges are discount fractions. The first is just below zero to include full-price sales.
DISCOUNT_BANDS = Bands(
    edges=(-0.001, 0.05, 0.10, 0.20, 0.40), labels=("0–5%", "5–10%", "10–20%", "20–40%")
)


def with_margins(sales: DataFrame) -> DataFrame:
    """Add `gross_margin_eur`, `gross_margin_pct`, `revenue` and `discount_band` to cleaned sales.

    The margin in euros may be negative. `gross_margin_pct` is a fraction clipped to [0, 1], even
    when the sell price is zero.
    """
    sell_price = F.col("sell_price")
    units = F.col("units_sold")
    unit_profit = sell_price - F.col("cost_price")
    margin = (
        F.when(sell_price != 0, clip(F.try_divide(unit_profit, sell_price), 0.0, 1.0))
        .when(unit_profit < 0, 0.0)
        .when(unit_profit > 0, 1.0)
    )
    return sales.withColumns(
        {
            "gross_margin_eur": round_double(unit_profit * units, 2),
            "gross_margin_pct": round_double(margin, MARGIN_PLACES),
            "revenue": round_double(sell_price * units, 2),
            "discount_band": DISCOUNT_BANDS.label("discount_pct"),
        }
    )


def total_euros(amount: ColumnOrName) -> Column:
    """Return the exact sum of amounts rounded to cents, or 0 if there are no non-null values."""
    return cents_to_euros(
        zero_if_null(F.sum(F.rint(as_column(amount) * 100).cast("decimal(38,0)")))
    )


def total_margin() -> Column:
    """Return the exact sum of `gross_margin_pct`, used as the numerator for mean margins."""
    return from_scaled(
        F.sum(to_scaled("gross_margin_pct", MARGIN_PLACES)), MARGIN_PLACES
    )


def filter_categorised(sales: DataFrame) -> DataFrame:
    """Drop rows with a null category, which only count towards overall metrics."""
    return sales.filter(F.col("category").isNotNull())


def retail_category_summary(sales: DataFrame) -> DataFrame:
    """Aggregate SKU count, revenue and unweighted mean margin, discount and units by category.

    Results are sorted by revenue descending.
    """
    return (
        filter_categorised(sales)
        .groupBy("category")
        .agg(
            F.count_distinct("product_id").alias("skus"),
            total_euros("revenue").alias("total_revenue"),
            ratio_half_even(total_margin(), F.count("gross_margin_pct"), 3).alias(
                "avg_margin"
            ),
            _rounded_mean("discount_pct").alias("avg_discount"),
            _rounded_mean("units_sold").alias("avg_units"),
        )
        .orderBy(F.desc("total_revenue"), "category")
    )


def retail_category_revenue(sales: DataFrame) -> DataFrame:
    """Return revenue per category in ascending order."""
    totals = (
        filter_categorised(sales)
        .groupBy("category")
        .agg(total_euros("revenue").alias("revenue"))
    )
    return totals.orderBy("revenue", "category")


def supplier_cost_breakdown(sales: DataFrame) -> DataFrame:
    """Return cost of goods, revenue and share of total cost per supplier, highest cost first.

    The margin is revenue-weighted. Rows with a null `supplier` or `gross_margin_eur` are excluded.
    """
    supplier_totals = (
        sales.dropna(subset=["supplier", "gross_margin_eur"])
        .groupBy("supplier")
        .agg(
            F.sum("units_sold").alias("units_sold"),
            total_euros("revenue").alias("revenue"),
            (total_euros("revenue") - total_euros("gross_margin_eur")).alias(
                "cost_of_goods"
            ),
        )
    )
    cost = F.col("cost_of_goods")
    return (
        with_global_aggregates(supplier_totals, all_costs=F.sum(cost))
        .select(
            *supplier_totals.columns,
            percent_half_even(cost, "all_costs").alias("cost_share_pct"),
            percent_half_even(F.col("revenue") - cost, "revenue").alias("margin_pct"),
        )
        .orderBy(cost.desc(), "supplier")
    )


def margin_box_stats(sales: DataFrame) -> DataFrame:
    """Compute box plot statistics for margin percentage per category, highest median first."""
    # Use integer basis points so quartiles and fences are exactly representable as doubles.
    basis_points = to_scaled("gross_margin_pct", MARGIN_PLACES)
    stats = box_stats(filter_categorised(sales), basis_points, ["category"])
    percent_cols = {
        name: F.col(name) / 100 for name in (*QUARTILES, "whisker_low", "whisker_high")
    }
    return stats.withColumns(percent_cols).orderBy(F.desc("median"), "category")


def units_histogram(sales: DataFrame, bins: int = 30) -> DataFrame:
    """Compute a histogram of units sold, with the overall mean and median on every row."""
    return (
        histogram(sales, "units_sold", bins)
        .withColumnsRenamed({"mean": "mean_units", "median": "median_units"})
        .orderBy("bin_no")
    )


def _rounded_mean(column: str) -> Column:
    """Return the mean, rounded half to even at three decimal places.

    Uses decimal arithmetic unless any value's magnitude reaches `EXACT_MEAN_LIMIT`.
    """
    in_range = F.abs(F.col(column).cast("double")) < EXACT_MEAN_LIMIT
    exact_mean = ratio_half_even(
        F.sum(F.when(in_range, double_to_decimal(column))), F.count(column), 3
    )
    return F.when(F.bool_and(in_range), exact_mean).otherwise(
        F.bround(F.avg(column), 3)
    )
