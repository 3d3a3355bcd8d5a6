"""Monthly financial projections for planned stores, during ramp-up and at full sales volume."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.money import cents, cents_to_euros
from tallyframe.functions.rounding import percent, ratio, ratio_sort_key
from tallyframe.functions.text import normalize_label
from tallyframe.functions.values import zero_if_null
from tallyframe.sources.workspace import eager_checkpoint

# Multiplier applied to planned sales in each scenario.
SALES_FACTORS = {
    "optimistic": Decimal("1.2"),
    "base": Decimal(1),
    "pessimistic": Decimal("0.8"),
}
HORIZON_MONTHS = 36
DAYS_PER_MONTH = 30

_UNIT_AMOUNTS = {
    "revenue": "unit_price",
    "goods_cost": "unit_cost",
    "freight_cost": "unit_freight",
}


def store_product_mix(plans: DataFrame, plan_lines: DataFrame) -> DataFrame:
    """Compute monthly revenue, costs and margin per plan, category and supply source.

    `best_category` flags the rows of all categories that tie for the plan's highest exact margin.
    Percentages are null unless the revenue in the denominator is positive.
    """
    source_totals = eager_checkpoint(
        plan_lines.groupBy(
            "plan_id",
            *[normalize_label(name).alias(name) for name in ("category", "source")],
        )
        .agg(*_monthly_amounts())
        .join(plans, "plan_id", "left_semi")
    )
    category_totals = (
        source_totals.groupBy("plan_id", "category")
        .agg(F.sum("revenue").alias("sales"), F.sum("gross_profit").alias("profit"))
        .withColumn("margin", ratio_sort_key("profit", _positive_or_null("sales")))
    )
    plan_totals = category_totals.groupBy("plan_id").agg(
        F.sum("sales").alias("plan_revenue"), F.max("margin").alias("best_margin")
    )
    return source_totals.join(
        category_totals.join(plan_totals, "plan_id"), ["plan_id", "category"]
    ).select(
        *source_totals.columns,
        percent("gross_profit", _positive_or_null("revenue")).alias("margin_pct"),
        percent("profit", _positive_or_null("sales")).alias("category_margin_pct"),
        percent("revenue", _positive_or_null("plan_revenue")).alias(
            "revenue_share_pct"
        ),
        F.coalesce(F.col("margin") == F.col("best_margin"), F.lit(False)).alias(
            "best_category"
        ),
    )


def store_break_even(
    plans: DataFrame,
    product_mix: DataFrame,
    sales_factors: Mapping[str, Decimal] = SALES_FACTORS,
    months: int = HORIZON_MONTHS,
) -> DataFrame:
    """Project profit and cash per plan, scenario and month, with milestones repeated on each row.

    Sales follow the plan's ramp-up, defaulting to 100% where it has no value. Break-even is the
    first month without a loss, and payback is the first month in which cumulative profits cover
    the start-up cost. `daily_target` is the daily revenue needed to cover fixed costs. Amounts are
    rounded only once.
    """
    if months < 1 or not sales_factors:
        raise ValueError("at least one scenario and one month are needed")
    if any(factor != round(factor, 4) for factor in sales_factors.values()):
        raise ValueError("sales factors may have four decimals at most")
    plan_totals = product_mix.groupBy("plan_id").agg(
        F.sum("revenue").alias("sales"), F.sum("gross_profit").alias("margin")
    )
    scenarios = F.create_map(
        *[F.lit(part) for entry in sales_factors.items() for part in entry]
    )
    # Window partition size is bounded by the forecast horizon.
    scenario_window = Window.partitionBy("plan_id", "scenario")
    month, factor = F.col("month_no"), F.col("factor")
    ramp_pct = F.coalesce(F.try_element_at("ramp_pct", month), F.lit(100))
    fixed_cost, startup_cost, capital = (
        zero_if_null(cents(name))
        for name in ("monthly_fixed_cost", "startup_cost", "capital")
    )
    # Multiplying euros by a percentage yields cents, so no division is needed.
    margin = zero_if_null("margin") * factor
    profit = margin * ramp_pct - fixed_cost
    cumulative_profit = (
        margin * F.sum(ramp_pct).over(scenario_window.orderBy(month))
        - fixed_cost * month
        - startup_cost
    )
    capital_needed = F.greatest(
        F.lit(0), startup_cost, -F.min("earned").over(scenario_window)
    )
    daily_target = ratio(
        F.col("monthly_fixed_cost") * _positive_or_null("sales"),
        _positive_or_null("margin") * DAYS_PER_MONTH,
        2,
    )

    def to_euros(amount_cents: Column) -> Column:
        return cents_to_euros(F.round(amount_cents, 0))

    return (
        plans.fillna({"monthly_fixed_cost": 0})
        .join(plan_totals, "plan_id", "left")
        .select("*", F.explode(scenarios).alias("scenario", "factor"))
        .withColumn("month_no", F.explode(F.sequence(F.lit(1), F.lit(months))))
        .withColumn("earned", cumulative_profit)
        .select(
            "plan_id",
            "scenario",
            "month_no",
            to_euros(zero_if_null("sales") * factor * ramp_pct).alias("revenue"),
            to_euros(profit).alias("profit"),
            to_euros(F.col("earned")).alias("cumulative_profit"),
            to_euros(F.col("earned") + capital).alias("cash_position"),
            F.min(F.when(profit >= 0, month))
            .over(scenario_window)
            .alias("break_even_month"),
            F.min(F.when(F.col("earned") >= 0, month))
            .over(scenario_window)
            .alias("payback_month"),
            to_euros(capital_needed).alias("capital_needed"),
            daily_target.alias("daily_target"),
        )
    )


def _monthly_amounts() -> list[Column]:
    sums = {
        name: zero_if_null(F.sum(F.col("monthly_units") * F.col(unit_amount_col)))
        for name, unit_amount_col in _UNIT_AMOUNTS.items()
    }
    sums["gross_profit"] = sums["revenue"] - sums["goods_cost"] - sums["freight_cost"]
    return [total.alias(name) for name, total in sums.items()]


def _positive_or_null(col_name: str) -> Column:
    return F.when(F.col(col_name) > 0, F.col(col_name))
