"""Model jobs. Each predictive model publishes `scores` and an `evaluation` against a baseline."""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyframe.models import (
    attrition_risk,
    demand_forecast,
    project_overrun,
    repeat_purchase,
    segments,
)
from tallyframe.plans.output import cast_numeric_types
from tallyframe.sources.extracts import PERIOD_END, read_extract, read_extracts
from tallyframe.sources.store import Replace, Store
from tallyframe.sources.workspace import resolve_output_folder, staging

log = logging.getLogger(__name__)

# Default cut-offs: the start dates of the last year, quarter and fortnight of the reporting period,
# so that actual outcomes are available for evaluation.
LAST_YEAR = date(2023, 7, 1)
LAST_QUARTER = date(2024, 4, 1)
LAST_FORTNIGHT = date(2024, 6, 17)


@staging()
def attrition_risk_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cut_off: date = LAST_YEAR,
) -> DataFrame:
    """Score each employee's risk of resigning in the year from the cut-off."""
    tables = read_extracts(
        spark, input_dir, "employees", "performance_reviews", "separations"
    )
    scores = attrition_risk.attrition_risk(*tables, cut_off)
    return _publish_scores(scores, attrition_risk.evaluate, output_dir).drop(
        "pay_position"
    )


@staging()
def repeat_purchase_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cut_off: date = LAST_QUARTER,
) -> DataFrame:
    """Score each past buyer's probability of ordering in the quarter from the cut-off."""
    scores = repeat_purchase.repeat_purchase(
        read_extract(spark, input_dir, "shop_orders"), cut_off
    )
    return _publish_scores(scores, repeat_purchase.evaluate, output_dir)


@staging()
def product_demand_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cut_off: date = LAST_FORTNIGHT,
) -> DataFrame:
    """Forecast each product's unit demand for the 14 days from the cut-off."""
    tables = read_extracts(spark, input_dir, "shop_orders", "order_items", "products")
    forecast = demand_forecast.demand_forecast(*tables, cut_off)
    return _publish_scores(forecast, demand_forecast.evaluate, output_dir)


@staging()
def project_overrun_warning(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cut_off: date = LAST_YEAR,
) -> DataFrame:
    """Score the budget overrun risk of projects started in the six months from the cut-off."""
    scores = project_overrun.overrun_risk(
        read_extract(spark, input_dir, "cost_lines"), cut_off
    )
    return _publish_scores(scores, project_overrun.evaluate, output_dir)


@staging()
def customer_segments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = PERIOD_END,
) -> DataFrame:
    """Assign each buyer to one of four segments for targeted marketing."""
    store = Store(spark, resolve_output_folder(spark, output_dir))
    tables = read_extracts(spark, input_dir, "shop_orders", "order_items")
    store.commit(
        {"customer_segments": Replace(segments.customer_segments(*tables, as_of))}
    )
    return cast_numeric_types(store.read("customer_segments"))


def _publish_scores(
    scores: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
    output_dir: str | None,
) -> DataFrame:
    store = Store(
        scores.sparkSession, resolve_output_folder(scores.sparkSession, output_dir)
    )
    prepared_scores = store.prepare("scores", Replace(scores))
    store.commit({"evaluation": Replace(evaluate(prepared_scores))})
    if log.isEnabledFor(logging.INFO):
        for result in store.read("evaluation").collect():
            log.info("evaluation: %s", result.asDict())
    return prepared_scores
