"""Scenario costing job for fit-out projects."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyframe.plans.output import cast_numeric_types
from tallyframe.plans.projects import costs
from tallyframe.sources.extracts import read_extract
from tallyframe.sources.store import Replace, Store
from tallyframe.sources.workspace import resolve_output_folder


def project_scenario_costs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    scenarios: Sequence[costs.Scenario] = costs.SCENARIOS,
) -> DataFrame:
    """Publish and return every project's cost and budget headroom under each scenario."""
    store = Store(spark, resolve_output_folder(spark, output_dir))
    costs_df = costs.project_scenario_costs(
        read_extract(spark, input_dir, "cost_lines"), scenarios
    )
    store.commit({"project_scenario_costs": Replace(costs_df)})
    return cast_numeric_types(store.read("project_scenario_costs"))
