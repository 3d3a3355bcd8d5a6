"""Seasonal restock budget allocation by product."""

from collections.abc import Collection, Mapping
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.rounding import percent, integer_divide, ratio
from tallyframe.functions.values import map_values, zero_if_null
from tallyframe.operators.ordered import with_running_totals
from tallyframe.plans.retail.margins import total_euros
from tallyframe.plans.retail.tiers import classify_products
from tallyframe.sources.workspace import eager_checkpoint

THIRD_QUARTER_WEEKS = range(27, 40)

# Percentage multiplier applied to a product's allocation weight, by tier.
TIER_PRIORITY = {"A": 100, "B": 70, "C": 30}


def season_weeks(first_week: int, last_week: int) -> list[int]:
    """Return week numbers from `first_week` to `last_week` inclusive, wrapping at year end."""
    if not (1 <= first_week <= 53 and 1 <= last_week <= 53):
        raise ValueError(f"weeks run from 1 to 53, got {first_week} and {last_week}")
    return [
        (first_week + offset - 1) % 53 + 1
        for offset in range((last_week - first_week) % 53 + 1)
    ]


def seasonal_restock_budget(
    sales: DataFrame,
    budget: Decimal | None = None,
    weeks: Collection[int] = THIRD_QUARTER_WEEKS,
    tier_priority: Mapping[str, int] = TIER_PRIORITY,
) -> DataFrame:
    """Allocate the budget by product and compute restock units at the season's mean unit cost.

    A product's allocation weight is its gross margin in `weeks` (units sold times unit margin),
    scaled by its tier priority. Products with no sales or a negative margin are allocated zero.
    Allocations sum to the budget to the cent. `budget` defaults to the season's cost of goods
    sold.
    """
    is_season_sale = F.col("week_no").isin(*weeks) & (F.col("units_sold") > 0)
    is_eligible = is_season_sale & F.col("gross_margin_eur").isNotNull()
    products = classify_products(
        sales.filter(F.col("product_id").isNotNull()),
        season_units=zero_if_null(F.sum(F.when(is_eligible, F.col("units_sold")))),
        season_revenue=total_euros(F.when(is_eligible, F.col("revenue"))),
        season_margin=total_euros(F.when(is_eligible, F.col("gross_margin_eur"))),
    )
    cost = F.col("season_revenue") - F.col("season_margin")
    weight = F.greatest("season_margin", F.lit(0)) * zero_if_null(
        map_values("abc_tier", tier_priority)
    )
    running_totals = with_running_totals(
        eager_checkpoint(products), ["product_id"], {"claim": weight, "cost": cost}
    )

    # Take differences of rounded running totals; rounding each allocation could lose cents.
    total_budget = F.col("total_cost") if budget is None else F.lit(budget)
    running_allocation, prev_running_allocation = (
        ratio(total_budget * running_weight, "total_claim", 2)
        for running_weight in (F.col("running_claim"), F.col("running_claim") - weight)
    )
    allocation = F.col("budget_eur")
    restock_units = integer_divide(
        allocation * F.col("season_units"), F.when(cost > 0, cost)
    )
    return (
        running_totals.withColumn(
            "budget_eur", zero_if_null(running_allocation - prev_running_allocation)
        )
        .select(
            "product_id",
            "abc_tier",
            "season_units",
            "season_revenue",
            "season_margin",
            zero_if_null(percent(weight, "total_claim", 4)).alias("budget_share_pct"),
            "budget_eur",
            zero_if_null(restock_units).alias("restock_units"),
        )
        .orderBy(allocation.desc(), "product_id")
    )
