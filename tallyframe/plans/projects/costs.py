"""Project cost forecasts and cash flow. All cost lines are counted, including credits."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.dates import week_number, week_start
from tallyframe.functions.rounding import percent
from tallyframe.functions.text import normalize_label
from tallyframe.functions.values import zero_if_null
from tallyframe.operators.ordered import with_running_totals
from tallyframe.operators.periods import fill_periods
from tallyframe.sources.workspace import eager_checkpoint, staged


@dataclass(frozen=True)
class Scenario:
    """Cost assumptions: labour multiplier, overall contingency rate and materials waste rate."""

    name: str
    labour_multiplier: Decimal
    contingency: Decimal
    waste: Decimal


SCENARIOS = (
    Scenario(
        "optimistic",
        Decimal("0.92"),
        contingency=Decimal("0.05"),
        waste=Decimal("0.03"),
    ),
    Scenario(
        "base", Decimal("1.00"), contingency=Decimal("0.10"), waste=Decimal("0.05")
    ),
    Scenario(
        "pessimistic",
        Decimal("1.15"),
        contingency=Decimal("0.15"),
        waste=Decimal("0.08"),
    ),
)


def project_scenario_costs(
    cost_lines: DataFrame, scenarios: Sequence[Scenario] = SCENARIOS
) -> DataFrame:
    """Compute total cost and budget headroom per project and scenario.

    Costs are linear in the line amounts, so the lines are aggregated once for all scenarios.
    Amounts stay exact until they are rounded to cents in the output.
    """
    if not scenarios:
        raise ValueError("at least one scenario is needed")
    cost_type = normalize_label("cost_type")
    estimate = F.col("base_estimate")
    totals = (
        cost_lines.filter(F.col("project_id").isNotNull())
        .groupBy("project_id")
        .agg(
            zero_if_null(F.sum(estimate)).alias("base_total"),
            zero_if_null(F.sum(F.when(cost_type == "labour", estimate))).alias(
                "labour"
            ),
            zero_if_null(F.sum(F.when(cost_type == "materials", estimate))).alias(
                "materials"
            ),
            zero_if_null(F.max("change_orders")).alias("change_orders"),
            F.max("budget").alias("budget"),
        )
    )
    return totals.select(
        "project_id", F.inline(F.array(*map(_scenario_cost_struct, scenarios)))
    )


def project_cumulative_spend(cost_lines: DataFrame) -> DataFrame:
    """Compute weekly spend, cumulative spend and remaining budget per project.

    Gaps in the weekly series are filled with zero spend.
    """
    lines = cost_lines.filter(F.col("project_id").isNotNull())
    budgets = lines.groupBy("project_id").agg(F.max("budget").alias("budget"))
    weekly_totals = (
        lines.filter(F.col("spend_date").isNotNull())
        .groupBy("project_id", week_number("spend_date").alias("week"))
        .agg(zero_if_null(F.sum("base_estimate")).alias("weekly_spend"))
    )
    cumulative_spend = F.sum("weekly_spend").over(
        Window.partitionBy("project_id").orderBy("week")
    )
    return (
        fill_periods(weekly_totals, "week", ["project_id"])
        .join(budgets, "project_id")
        .select(
            "project_id",
            week_start("week").alias("week_start"),
            "weekly_spend",
            cumulative_spend.alias("cumulative_spend"),
            (F.col("budget") - cumulative_spend).alias("budget_left"),
        )
    )


def project_budget_overruns(cost_lines: DataFrame) -> DataFrame:
    """Return projects that ever exceeded their budget, with first overrun week and peak overrun.

    `final_overrun` is negative if credits later brought the project back within its budget.
    """
    overrun = -F.col("budget_left")
    return (
        project_cumulative_spend(cost_lines)
        .groupBy("project_id")
        .agg(
            F.min(F.when(overrun > 0, F.col("week_start"))).alias("first_week_over"),
            F.count_if(overrun > 0).alias("weeks_over"),
            F.count("*").alias("weeks"),
            F.max(overrun).alias("peak_overrun"),
            F.max_by(overrun, "week_start").alias("final_overrun"),
        )
        .filter(F.col("weeks_over") > 0)
        .orderBy(F.desc("peak_overrun"), "project_id")
    )


def project_overrun_by_cost_type(cost_lines: DataFrame) -> DataFrame:
    """Break down the overrun by cost type for projects that ever exceeded their budget.

    Lines are accumulated in date and ID order. Each line is attributed the change it causes in the
    over-budget amount, so the overruns per cost type sum to the project's final overrun.
    """
    lines = cost_lines.filter(F.col("project_id").isNotNull())
    budgets = staged(
        lines.groupBy("project_id").agg(F.max("budget").alias("budget")).dropna()
    )
    dated_lines = lines.filter(F.col("spend_date").isNotNull()).drop(
        "budget", "change_orders"
    )
    measures = {"spend": "base_estimate", "lines": F.lit(1)}
    running_totals = with_running_totals(
        dated_lines, ["spend_date", "line_id"], measures, ["project_id"]
    )

    def get_overrun(spend: Column) -> Column:
        return F.greatest(spend - F.col("budget"), F.lit(0))

    running_spend = F.col("running_spend")
    amount = zero_if_null("base_estimate")
    delta = get_overrun(running_spend) - F.when(
        F.col("running_lines") > 1, get_overrun(running_spend - amount)
    ).otherwise(0)
    type_totals = eager_checkpoint(
        running_totals.join(budgets, "project_id")
        # Grouping directly on the join key would stop Spark from splitting skewed partitions.
        .groupBy(
            F.struct(
                "project_id", normalize_label("cost_type").alias("cost_type")
            ).alias("key")
        )
        .agg(
            F.sum(amount).alias("spend"),
            F.sum(delta).alias("overrun"),
            percent(F.sum(delta), F.max(get_overrun(F.col("total_spend")))).alias(
                "overrun_pct"
            ),
            F.min(F.when(delta > 0, F.col("spend_date"))).alias("first_over_date"),
        )
        .select("key.*", "spend", "overrun", "overrun_pct", "first_over_date")
    )
    return type_totals.join(
        type_totals.dropna(subset="first_over_date"), "project_id", "left_semi"
    )


def _scenario_cost_struct(scenario: Scenario) -> Column:
    adjusted_base = F.col("base_total") + F.col("labour") * (
        scenario.labour_multiplier - 1
    )
    cost = adjusted_base * (1 + scenario.contingency)
    waste = F.col("materials") * scenario.waste
    total = cost + waste + F.col("change_orders")
    return F.struct(
        F.lit(scenario.name).alias("scenario"),
        "base_total",
        F.round(cost, 2).alias("scenario_cost"),
        F.round(waste, 2).alias("waste_allowance"),
        "change_orders",
        F.round(total, 2).alias("grand_total"),
        "budget",
        F.round(F.col("budget") - total, 2).alias("headroom"),
        (total > F.col("budget")).alias("over_budget"),
    )
