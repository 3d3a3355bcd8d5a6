"""ABC classification of products by revenue and selection of clearance candidates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.rounding import percent_half_even
from tallyframe.functions.values import zero_if_null
from tallyframe.operators.pareto import abc_classify
from tallyframe.plans.retail.margins import total_euros, total_margin
from tallyframe.sources.workspace import eager_checkpoint, staged

LOWEST_TIER = "C"


def classify_products(sales: DataFrame, **measures: Column) -> DataFrame:
    """Aggregate revenue and `measures` per product, then assign a revenue rank and ABC tier."""
    products = sales.groupBy("product_id").agg(
        total_euros("revenue").alias("revenue"),
        *[expr.alias(name) for name, expr in measures.items()],
    )
    # Ranking reads its input twice; checkpoint to avoid repeating the shuffle read and aggregation.
    return abc_classify(eager_checkpoint(products), "product_id", "revenue")


def abc_product_tiers(sales: DataFrame) -> DataFrame:
    """Return each product's revenue, rank, cumulative revenue share and ABC tier."""
    return classify_products(sales.filter(F.col("product_id").isNotNull()))


def with_abc_tier(sales: DataFrame) -> DataFrame:
    """Add the product's `abc_tier` to each row; a null `product_id` gets the lowest tier."""
    tiers = abc_product_tiers(sales).select("product_id", "abc_tier")
    # Most products are in the lowest tier, so filling it in as the default keeps the lookup small.
    upper_tiers = staged(tiers.filter(F.col("abc_tier") != LOWEST_TIER))
    return (
        sales.join(upper_tiers, "product_id", "left")
        .fillna({"abc_tier": LOWEST_TIER})
        .select(*sales.columns, "abc_tier")
    )


def abc_distribution(sales: DataFrame) -> DataFrame:
    """Return row count, row percentage and SKU count per tier, highest row count first."""
    total_rows = F.sum("row_count").over(Window.partitionBy())
    return (
        classify_products(sales, row_count=F.count("*"))
        .groupBy("abc_tier")
        .agg(F.sum("row_count").alias("row_count"), F.count("product_id").alias("skus"))
        .withColumn("row_pct", percent_half_even("row_count", total_rows, 0))
        .select("abc_tier", "row_count", "row_pct", "skus")
        .orderBy(F.desc("row_count"), "abc_tier")
    )


def clearance_candidates(sales: DataFrame) -> DataFrame:
    """Return lowest-tier products, flagging those with a mean margin below the overall mean."""
    margin_aggs = {
        "margin_total": total_margin(),
        "margin_rows": F.count("gross_margin_pct"),
    }
    # `count_distinct` would shuffle every partial aggregate per product and week. The collected
    # set is bounded by the number of weeks in a year.
    week_count = F.size(F.collect_set("week_no")).cast("long")
    products = classify_products(
        sales.filter(F.col("product_id").isNotNull()),
        gross_margin_eur=total_euros("gross_margin_eur"),
        units_sold=zero_if_null(F.sum("units_sold")),
        weeks_listed=week_count,
        last_week=F.max("week_no"),
        **margin_aggs,
    )
    overall_stats = sales.agg(
        F.struct(*[expr.alias(name) for name, expr in margin_aggs.items()])
    ).scalar()
    margin_sum = F.col("margin_total")
    margin_count = F.col("margin_rows")
    return products.filter(F.col("abc_tier") == LOWEST_TIER).select(
        "product_id",
        "revenue",
        "gross_margin_eur",
        "units_sold",
        "weeks_listed",
        "last_week",
        F.try_divide(margin_sum.cast("double"), margin_count).alias("avg_margin"),
        (
            margin_sum * overall_stats["margin_rows"]
            < overall_stats["margin_total"] * margin_count
        ).alias("below_average"),
    )
