"""Run the project reports on a directory of extracts."""

from pyspark.sql import DataFrame, SparkSession

from tallyframe.plans.output import cast_numeric_types
from tallyframe.plans.projects import costs
from tallyframe.sources.extracts import read_extract


def project_cumulative_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly cash flow for each project."""
    cost_lines = read_extract(spark, data_dir, "cost_lines")
    return cast_numeric_types(costs.project_cumulative_spend(cost_lines))


def project_budget_overruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return projects that exceeded their budget, with the first week of the overrun."""
    cost_lines = read_extract(spark, data_dir, "cost_lines")
    return cast_numeric_types(costs.project_budget_overruns(cost_lines))


def project_overrun_by_cost_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the budget overrun and first overrun date per project and cost type."""
    cost_lines = read_extract(spark, data_dir, "cost_lines")
    return cast_numeric_types(costs.project_overrun_by_cost_type(cost_lines))
