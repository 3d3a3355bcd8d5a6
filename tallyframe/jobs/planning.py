"""What-if analysis comparing the planning reports under custom and default assumptions."""

from collections.abc import Callable
from functools import partial
from posixpath import split

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.values import flag, zero_if_null
from tallyframe.jobs.assumptions import Assumptions, parse_assumptions
from tallyframe.jobs.reporting import publish_reports
from tallyframe.plans.dashboard.queries import kpi_period_comparison
from tallyframe.plans.projects.costs import project_scenario_costs
from tallyframe.plans.retail.margins import with_margins
from tallyframe.plans.retail.pricing import discount_ceilings
from tallyframe.plans.retail.queries import clean_retail
from tallyframe.plans.retail.restocking import season_weeks, seasonal_restock_budget
from tallyframe.plans.sales.inventory import STOCK_OK
from tallyframe.plans.sales.queries import reorder_alerts
from tallyframe.plans.stores.finance import (
    HORIZON_MONTHS,
    store_break_even,
    store_product_mix,
)
from tallyframe.sources.extracts import read_extracts
from tallyframe.sources.folders import Folder
from tallyframe.sources.store import Store
from tallyframe.sources.workspace import (
    run_concurrently,
    resolve_output_folder,
    staged,
    staging,
)


@staging()
def planning_what_if_job(
    spark: SparkSession,
    input_dir: str,
    assumptions_file: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the planning reports under revised assumptions and compare them with the defaults.

    Returns one headline metric per report, with its default and revised values. Also publishes the
    restocking budget and the assumptions used. See `parse_assumptions` for the file format; an
    invalid file fails the job before anything is computed.
    """
    parent_dir, name = split(assumptions_file)
    revised = parse_assumptions(Folder(spark, parent_dir or ".").read_text(name))
    weeks = season_weeks(revised.first_week, revised.last_week)
    store = Store(spark, resolve_output_folder(spark, output_dir))
    cost_lines, plans, plan_lines = read_extracts(
        spark, input_dir, "cost_lines", "store_plans", "store_plan_lines"
    )
    mix = staged(store_product_mix(plans, plan_lines))
    sales = with_margins(clean_retail(spark, input_dir))

    def make_builders(assumptions: Assumptions) -> dict[str, Callable[[], DataFrame]]:
        reorder_kwargs = {
            "demand_days": assumptions.demand_days,
            "cover_days": assumptions.cover_days,
        }
        period_kwargs = {
            "start": assumptions.period_start,
            "as_of": assumptions.period_end,
        }
        return {
            "project_scenario_costs": partial(
                project_scenario_costs, cost_lines, assumptions.project_scenarios
            ),
            "store_break_even": partial(
                store_break_even, plans, mix, assumptions.store_scenarios
            ),
            "reorder_alerts": partial(
                reorder_alerts, spark, input_dir, **reorder_kwargs
            ),
            "discount_ceilings": partial(
                discount_ceilings, sales, assumptions.min_margin
            ),
            "kpi_period_comparison": partial(
                kpi_period_comparison, spark, input_dir, **period_kwargs
            ),
        }

    def compare(report: str, build_default: Callable[[], DataFrame]) -> tuple:
        metric = zero_if_null(F.sum(_headline_metric(report))).cast("double")
        return report, *(
            df.agg(metric).first()[0] for df in (build_default(), store.read(report))
        )

    build_budget = partial(
        seasonal_restock_budget, sales, revised.restock_budget, weeks
    )
    build_assumptions = partial(
        spark.createDataFrame, revised.listed(), "assumption STRING, value STRING"
    )
    extra_builders = {
        "seasonal_restock_budget": build_budget,
        "assumptions": build_assumptions,
    }
    publish_reports(store, make_builders(revised) | extra_builders)
    tasks = {
        name: partial(compare, name, build)
        for name, build in make_builders(Assumptions()).items()
    }
    comparisons = list(run_concurrently(spark, tasks).values())
    return spark.createDataFrame(
        comparisons, "report STRING, default_value DOUBLE, revised_value DOUBLE"
    )


def _headline_metric(report: str) -> Column:
    """Return the per-row expression that is summed to get a report's headline metric."""
    change = F.round(F.col("current_value") - F.col("prior_value"), 2)
    return {
        "project_scenario_costs": F.col("grand_total"),
        "store_break_even": F.when(
            F.col("month_no") == HORIZON_MONTHS, F.col("cumulative_profit")
        ),
        "reorder_alerts": flag(F.col("stock_status") != STOCK_OK),
        "discount_ceilings": F.col("max_discount_percent") / 100,
        "kpi_period_comparison": F.when(F.col("kpi") == "revenue", change),
    }[report].cast("decimal(38,15)")
