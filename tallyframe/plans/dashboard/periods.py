"""Period-over-period comparison of the headline KPIs."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.money import cents_to_euros
from tallyframe.functions.rounding import percent, ratio
from tallyframe.functions.values import zero_if_null
from tallyframe.plans.sales import facts
from tallyframe.plans.sales.buyers import REPEAT_BUYER_MIN_ORDERS


def year_to_date(as_of: date) -> tuple[date, date]:
    """Return the date range from 1 January to `as_of`."""
    return as_of.replace(month=1, day=1), as_of


def kpi_period_comparison(
    orders: DataFrame, order_sales: DataFrame, start: date, end: date
) -> DataFrame:
    """Compare KPIs for `start`..`end` with the preceding period of equal length.

    The KPIs are revenue, order count, average order value and repeat rate. `delta` is the percent
    change (percentage points for the repeat rate), computed from unrounded values.
    Orders without line items count towards the repeat rate only.
    """
    if end < start:
        raise ValueError(f"the period ends on {end}, before it starts on {start}")
    prior_start = start - (end - start) - timedelta(days=1)
    in_date_range = F.col("order_date").between(prior_start, end)
    period_flag = (F.col("order_date") >= start).alias("is_current")
    sales = order_sales.filter(in_date_range).select(period_flag, "revenue_cents")
    buyer_order_counts = (
        facts.completed(orders.filter(in_date_range))
        .groupBy(period_flag, "customer_id")
        .agg(F.count("*").alias("placed"))
    )
    is_current = F.col("is_current")
    totals = sales.unionByName(buyer_order_counts, allowMissingColumns=True).agg(
        _period_totals(is_current).alias("now"),
        _period_totals(~is_current).alias("before"),
    )
    return totals.select(F.inline(F.array(*_build_kpis(F.col("now"), F.col("before")))))


def _period_totals(in_period: Column) -> Column:
    revenue_cents = F.when(in_period, F.col("revenue_cents"))
    order_count = F.when(in_period, F.col("placed"))
    metrics = {
        "revenue": cents_to_euros(F.sum(revenue_cents)),
        "orders": F.count(revenue_cents),
        "buyers": F.count(order_count),
        "repeaters": F.count_if(order_count >= REPEAT_BUYER_MIN_ORDERS),
    }
    # Cast to decimal because cross-multiplied counts can overflow a 64-bit integer.
    return F.struct(
        *[
            zero_if_null(expr).cast("decimal(38,2)").alias(name)
            for name, expr in metrics.items()
        ]
    )


def _build_kpis(current: Column, prior: Column) -> list[Column]:
    """Build one struct per KPI, cross-multiplying ratio deltas so each needs one exact division."""
    order_value_delta = percent(
        current["revenue"] * prior["orders"] - prior["revenue"] * current["orders"],
        prior["revenue"] * current["orders"],
    )
    repeat_rate_delta = percent(
        current["repeaters"] * prior["buyers"] - prior["repeaters"] * current["buyers"],
        current["buyers"] * prior["buyers"],
    )
    order_values = [
        ratio(period["revenue"], period["orders"], 2) for period in (current, prior)
    ]
    repeat_rates = [
        percent(period["repeaters"], period["buyers"]) for period in (current, prior)
    ]
    return [
        *[
            _kpi_struct(
                name,
                current[name],
                prior[name],
                percent(current[name] - prior[name], prior[name]),
            )
            for name in ("revenue", "orders")
        ],
        _kpi_struct("avg_order_value", *order_values, order_value_delta),
        _kpi_struct("repeat_rate", *repeat_rates, repeat_rate_delta),
    ]


def _kpi_struct(name: str, current: Column, prior: Column, delta: Column) -> Column:
    return F.struct(
        F.lit(name).alias("kpi"),
        current.alias("current_value"),
        prior.alias("prior_value"),
        delta.alias("delta"),
    )
