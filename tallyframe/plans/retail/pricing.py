"""Analysis of how discounts and prices relate to margin and demand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.rounding import percent_half_even
from tallyframe.functions.values import clip
from tallyframe.operators.regression import correlation_matrix, fitted_line, linear_fit
from tallyframe.plans.retail.margins import (
    DISCOUNT_BANDS,
    filter_categorised,
    total_margin,
)
from tallyframe.plans.retail.tiers import LOWEST_TIER

CORRELATED_COLUMNS = ("unit_price", "discount_pct", "units_sold", "gross_margin_pct")


def supplier_discount(sales: DataFrame) -> DataFrame:
    """Return the mean discount percentage per supplier in ascending order."""
    return (
        sales.filter(F.col("supplier").isNotNull())
        .groupBy("supplier")
        .agg((100 * F.avg("discount_pct")).alias("avg_discount_percent"))
        .orderBy(F.asc_nulls_last("avg_discount_percent"), "supplier")
    )


def margin_by_discount_band(sales: DataFrame) -> DataFrame:
    """Return the mean margin percentage per non-empty discount band, lowest discount first."""
    mean_percent = F.try_divide(
        (total_margin() * 100).cast("double"), F.count("gross_margin_pct")
    )
    return (
        sales.groupBy(DISCOUNT_BANDS.number("discount_pct").alias("band_order"))
        .agg(F.count("*").alias("row_count"), mean_percent.alias("avg_margin_percent"))
        .filter(F.col("band_order").isNotNull())
        .select(DISCOUNT_BANDS.label_of("band_order").alias("discount_band"), "*")
        .orderBy("band_order")
    )


def discount_margin_fit(sales: DataFrame) -> DataFrame:
    """Regress margin on discount; return correlation, p-value and OLS coefficients in one row."""
    return linear_fit(sales, "discount_pct", "gross_margin_pct")


def discount_margin_line(
    fit: DataFrame, deepest: float = 0.40, points: int = 100
) -> DataFrame:
    """Predict margin percentages from `discount_margin_fit` for discounts from 0 to `deepest`."""
    return fitted_line(fit, 0.0, deepest, points).select(
        "point_no",
        (100 * F.col("x")).alias("discount_percent"),
        (100 * F.col("y")).alias("margin_percent"),
    )


def discount_margin_points(tiered_sales: DataFrame) -> DataFrame:
    """Return each row's discount percentage, margin percentage and tier for a scatter plot."""
    return tiered_sales.select(
        (100 * F.col("discount_pct")).alias("discount_percent"),
        (100 * F.col("gross_margin_pct")).alias("margin_percent"),
        "abc_tier",
    ).dropna()


def discount_ceilings(
    sales: DataFrame, minimum_margin: float | None = None
) -> DataFrame:
    """Compute the maximum discount per category at which the fitted margin meets the minimum.

    `minimum_margin` is a fraction and defaults to the overall mean margin. The ceiling is 0 if the
    full-price margin is already below the minimum, and null if the fitted slope is not negative.
    """
    threshold = F.coalesce(
        F.lit(minimum_margin), sales.agg(F.avg("gross_margin_pct")).scalar()
    )
    negative_slope = F.when(F.col("slope") < 0, F.col("slope"))
    max_discount = clip(
        (F.col("minimum") - F.col("intercept")) / negative_slope, 0.0, 1.0
    )
    return (
        linear_fit(
            filter_categorised(sales), "discount_pct", "gross_margin_pct", ["category"]
        )
        .withColumn("minimum", threshold)
        .select(
            "category",
            "n",
            (100 * F.col("intercept")).alias("full_price_margin_percent"),
            (100 * F.col("minimum")).alias("minimum_margin_percent"),
            (100 * max_discount).alias("max_discount_percent"),
        )
    )


def price_elasticity(sales: DataFrame) -> DataFrame:
    """Estimate price elasticity per category with a log-log regression of units sold on price.

    An elasticity of -1.5 means a 1% higher price corresponds to 1.5% fewer units sold.
    """
    positive_sales = filter_categorised(sales).filter(
        (F.col("sell_price") > 0) & (F.col("units_sold") > 0)
    )
    return linear_fit(
        positive_sales, F.log("sell_price"), F.log("units_sold"), ["category"]
    ).select(
        "category",
        "n",
        F.col("slope").alias("elasticity"),
        "intercept",
        (F.col("r") * F.col("r")).alias("r_squared"),
    )


def retail_correlation_matrix(sales: DataFrame) -> DataFrame:
    """Compute pairwise correlations of price, discount, units sold and margin per category."""
    return correlation_matrix(
        filter_categorised(sales), CORRELATED_COLUMNS, ["category"]
    )


def retail_findings(
    tiered_sales: DataFrame, fit: DataFrame, summary: DataFrame
) -> DataFrame:
    """Build a single-row summary from `discount_margin_fit` and `retail_category_summary` results.

    The best category has the highest rounded mean margin, with ties broken by highest revenue.
    """
    best_category = (
        summary.filter(F.col("avg_margin").isNotNull())
        .orderBy(F.desc("avg_margin"), F.desc("total_revenue"), "category")
        .limit(1)
        .select(F.struct("category", "avg_margin"))
        .scalar()
    )
    is_lowest_tier = F.col("abc_tier") == LOWEST_TIER
    overall_stats = tiered_sales.agg(
        F.struct(
            F.count("*").alias("rows"),
            F.count_if(is_lowest_tier).alias("weak_rows"),
            F.count_distinct(F.when(is_lowest_tier, F.col("product_id"))).alias(
                "weak_products"
            ),
            percent_half_even(total_margin(), F.count("gross_margin_pct")).alias(
                "margin_pct"
            ),
        )
    ).scalar()
    return fit.select(
        overall_stats["rows"].alias("clean_rows"),
        F.bround("r", 3).alias("r"),
        F.bround("p_value", 4).alias("p_value"),
        best_category["category"].alias("best_category"),
        (best_category["avg_margin"] * 100).alias("best_margin_pct"),
        overall_stats["weak_rows"].alias("c_tier_rows"),
        overall_stats["weak_products"].alias("c_tier_skus"),
        overall_stats["margin_pct"].alias("overall_margin_pct"),
    )
