"""Entry points for running the retail reports on a directory of extracts."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyframe.plans.output import cast_numeric_types
from tallyframe.plans.retail import (
    cleaning,
    margins,
    pricing,
    restocking,
    sketches,
    tiers,
)
from tallyframe.sources.extracts import read_extract


def clean_retail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated export with price outliers capped and missing costs imputed."""
    return cleaning.clean_export(_read_retail_export(spark, data_dir)).rows()


def retail_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows changed by each cleaning step."""
    return cleaning.clean_export(_read_retail_export(spark, data_dir)).audit()


def retail_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned rows enriched with margin, revenue, discount band and product tier."""
    return tiers.with_abc_tier(_load_sales(spark, data_dir))


def retail_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SKU count, revenue and mean margin, discount and units sold per category."""
    return cast_numeric_types(
        margins.retail_category_summary(_load_sales(spark, data_dir))
    )


def retail_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per category."""
    return cast_numeric_types(
        margins.retail_category_revenue(_load_sales(spark, data_dir))
    )


def margin_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute margin box plot statistics per category."""
    return margins.margin_box_stats(_load_sales(spark, data_dir))


def units_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of units sold."""
    return margins.units_histogram(
        cleaning.normalize_and_deduplicate(_read_retail_export(spark, data_dir))
    )


def abc_product_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue and assign ABC tiers."""
    return cast_numeric_types(tiers.abc_product_tiers(_load_sales(spark, data_dir)))


def abc_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and SKU counts per ABC tier."""
    return cast_numeric_types(tiers.abc_distribution(_load_sales(spark, data_dir)))


def clearance_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lowest-tier products to consider for clearance."""
    return cast_numeric_types(tiers.clearance_candidates(_load_sales(spark, data_dir)))


def seasonal_restock_budget(
    spark: SparkSession,
    data_dir: str,
    budget: Decimal | None = None,
    first_week: int = restocking.THIRD_QUARTER_WEEKS[0],
    last_week: int = restocking.THIRD_QUARTER_WEEKS[-1],
) -> DataFrame:
    """Allocate a restock budget across products, defaulting to the season's cost of goods sold."""
    sales = _load_sales(spark, data_dir)
    weeks = restocking.season_weeks(first_week, last_week)
    return cast_numeric_types(restocking.seasonal_restock_budget(sales, budget, weeks))


def supplier_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean discount per supplier."""
    return pricing.supplier_discount(
        cleaning.normalize_and_deduplicate(_read_retail_export(spark, data_dir))
    )


def supplier_cost_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down cost of goods sold by supplier."""
    return cast_numeric_types(
        margins.supplier_cost_breakdown(_load_sales(spark, data_dir))
    )


def margin_by_discount_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean margin per discount band."""
    return pricing.margin_by_discount_band(_load_sales(spark, data_dir))


def discount_margin_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of margin on discount, including correlation and p-value."""
    return pricing.discount_margin_fit(_load_sales(spark, data_dir))


def discount_margin_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted margin for discounts up to 40%."""
    return pricing.discount_margin_line(discount_margin_fit(spark, data_dir))


def discount_margin_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot data for margin against discount."""
    return pricing.discount_margin_points(retail_features(spark, data_dir))


def discount_ceilings(
    spark: SparkSession, data_dir: str, min_margin: float | None = None
) -> DataFrame:
    """Compute the maximum discount per category at which the fitted margin meets the minimum.

    `min_margin` is a fraction and defaults to the overall mean margin.
    """
    return pricing.discount_ceilings(_load_sales(spark, data_dir), min_margin)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand per category."""
    return pricing.price_elasticity(clean_retail(spark, data_dir))


def retail_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of price, discount, units sold and margin per category."""
    return pricing.retail_correlation_matrix(_load_sales(spark, data_dir))


def retail_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key findings of the retail analysis as a single row."""
    sales = _load_sales(spark, data_dir)
    fit = pricing.discount_margin_fit(sales)
    summary = margins.retail_category_summary(sales)
    return cast_numeric_types(
        pricing.retail_findings(tiers.with_abc_tier(sales), fit, summary)
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quartiles and the outlier cap in a single pass over the raw export."""
    return sketches.approx_price_quantiles(_read_retail_export(spark, data_dir))


def _read_retail_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir, "retail_export")


def _load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return margins.with_margins(clean_retail(spark, data_dir))
