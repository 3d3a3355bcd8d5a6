"""Financial projection job for proposed stores."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyframe.plans.output import cast_numeric_types
from tallyframe.plans.stores import finance
from tallyframe.sources.extracts import read_extracts
from tallyframe.sources.store import Replace, Store
from tallyframe.sources.workspace import resolve_output_folder


def store_break_even(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    sales_factors: Mapping[str, Decimal] = finance.SALES_FACTORS,
    months: int = finance.HORIZON_MONTHS,
) -> DataFrame:
    """Publish each planned store's product mix and monthly projection, and return the latter."""
    store = Store(spark, resolve_output_folder(spark, output_dir))
    plans, plan_lines = read_extracts(
        spark, input_dir, "store_plans", "store_plan_lines"
    )
    mix = store.prepare(
        "store_product_mix", Replace(finance.store_product_mix(plans, plan_lines))
    )
    projection = finance.store_break_even(plans, mix, sales_factors, months)
    store.commit({"store_break_even": Replace(projection)})
    return cast_numeric_types(store.read("store_break_even"))
