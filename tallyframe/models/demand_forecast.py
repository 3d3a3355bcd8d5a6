"""Top-down forecast of short-term demand per product.

Recent sales are noisy per product but stable for the whole shop, so expected demand is a product's
longer-term sales share times the shop's recent volume. The forecast scales that estimate and
subtracts a small deduction, because the median minimizes absolute error and is below the mean for
slow-moving products. The share metric, scale and deduction are selected by backtesting on all prior
periods, in a single-pass grid search.
"""

import math
from datetime import date, timedelta
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.rounding import to_scaled
from tallyframe.functions.values import zero_if_null
from tallyframe.operators.periods import fill_periods
from tallyframe.plans.sales import facts
from tallyframe.plans.sales.inventory import DEMAND_DAYS
from tallyframe.sources.workspace import staged

# Lookback windows in days; each is rounded up to whole periods.
SHOP_LEVEL_DAYS = 28
SHARE_DAYS = (364, DEMAND_DAYS, SHOP_LEVEL_DAYS)

# Share of order lines, unlike share of units, is robust to a single bulk order.
SHARES = {
    f"{metric}_{days}": (metric, days)
    for days in SHARE_DAYS
    for metric in ("lines", "units")
}

# Candidate (scale, units to deduct) pairs. The no-op comes first so it is preferred on ties.
ADJUSTMENTS = tuple(product((1.0, 0.95, 1.05, 0.9, 1.1), (0.0, 0.4, 0.8, 1.2)))


def demand_forecast(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    start: date,
    horizon_days: int = 14,
) -> DataFrame:
    """Forecast units per product for `horizon_days` from `start`, with the baseline and actuals."""
    product_ids = products.select("product_id")
    history = staged(
        _build_sales_history(orders, items, start, horizon_days).join(
            product_ids, "product_id"
        )
    )
    expected_demand = _with_expected_demand(history, horizon_days)
    share, scale, deduction = _select_best_rule(
        expected_demand.filter(F.col("period") < 0)
    )
    forecast = expected_demand.filter(F.col("period") == 0).select(
        "product_id",
        _adjust_forecast(F.col(f"expected_by_{share}"), scale, deduction).alias(
            "forecast_units"
        ),
        (F.col("recent_units") * horizon_days / DEMAND_DAYS).alias("baseline_units"),
        "actual_units",
    )
    return product_ids.join(forecast, "product_id", "left").fillna(0)


def evaluate(forecast: DataFrame) -> DataFrame:
    """Return one row comparing total absolute error for the forecast and the 90-day average."""
    forecast_error, baseline_error = (
        F.sum(F.abs(F.col(name) - F.col("actual_units")))
        for name in ("forecast_units", "baseline_units")
    )
    return forecast.agg(
        F.count("*").alias("products"),
        forecast_error.alias("forecast_error"),
        baseline_error.alias("baseline_error"),
        F.try_divide(forecast_error, baseline_error).alias("error_ratio"),
    )


def _build_sales_history(
    orders: DataFrame, items: DataFrame, start: date, period_days: int
) -> DataFrame:
    """Compute sales and trailing totals per product and period, starting from its first sale.

    Period 0 is the forecast period. The windows run over period totals, so partition size is
    bounded by the number of periods.
    """
    day_offset = F.datediff("order_date", F.lit(start))
    recent_quantity = F.when(
        day_offset.between(-DEMAND_DAYS, -1), F.col("quantity")
    ).otherwise(0)
    period_sales = (
        facts.sale_lines(
            orders.filter(F.col("order_date") < start + timedelta(period_days)), items
        )
        .groupBy("product_id", F.floor(day_offset / period_days).alias("period"))
        .agg(
            F.count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum(recent_quantity).alias("recent_units"),
        )
    )
    window = Window.partitionBy("product_id").orderBy("period")
    return fill_periods(period_sales, "period", ["product_id"], last=F.lit(0)).select(
        "product_id",
        "period",
        F.col("units").alias("actual_units"),
        F.sum("recent_units").over(window).alias("recent_units"),
        *[
            zero_if_null(
                F.sum(metric).over(
                    window.rowsBetween(-math.ceil(lookback / period_days), -1)
                )
            ).alias(name)
            for name, (metric, lookback) in SHARES.items()
        ],
    )


def _with_expected_demand(history: DataFrame, period_days: int) -> DataFrame:
    shop_totals = history.groupBy("period").agg(
        *[F.sum(name).alias(f"shop_{name}") for name in SHARES]
    )
    avg_shop_units = F.col(f"shop_units_{SHOP_LEVEL_DAYS}") / math.ceil(
        SHOP_LEVEL_DAYS / period_days
    )
    return history.join(F.broadcast(shop_totals), "period").withColumns(
        {
            f"expected_by_{name}": zero_if_null(F.try_divide(name, f"shop_{name}"))
            * avg_shop_units
            for name in SHARES
        }
    )


def _adjust_forecast(expected: Column, scale: float, deduction: float) -> Column:
    return F.greatest(expected * scale - deduction, F.lit(0.0))


def _select_best_rule(backtest_df: DataFrame) -> tuple[str, float, float]:
    """Return the (share, scale, deduction) with the lowest absolute error in the backtest.

    Errors are summed as scaled integers, so the result does not depend on row order.
    """
    by_share = backtest_df.select(
        "actual_units", *[F.col(f"expected_by_{name}").alias(name) for name in SHARES]
    ).unpivot("actual_units", list(SHARES), "share", "expected")
    abs_errors = [
        F.abs(_adjust_forecast(F.col("expected"), *adjustment) - F.col("actual_units"))
        for adjustment in ADJUSTMENTS
    ]
    totals = by_share.groupBy("share").agg(
        F.array(*[F.sum(to_scaled(abs_error, 3)) for abs_error in abs_errors])
    )
    error_by_rule = {
        (share, *adjustment): error
        for share, share_errors in totals.collect()
        for adjustment, error in zip(ADJUSTMENTS, share_errors, strict=True)
    }
    rules = [(share, *adjustment) for share in SHARES for adjustment in ADJUSTMENTS]
    return min(rules, key=lambda rule: error_by_rule.get(rule, 0))
