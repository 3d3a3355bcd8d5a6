"""Entry points that run the store reports on a directory of extracts."""

from pyspark.sql import DataFrame, SparkSession

from tallyframe.plans.output import cast_numeric_types
from tallyframe.plans.stores import finance
from tallyframe.sources.extracts import read_extracts


def store_product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each planned store's revenue, costs and margin by category and supply source."""
    tables = read_extracts(spark, data_dir, "store_plans", "store_plan_lines")
    return cast_numeric_types(finance.store_product_mix(*tables))
