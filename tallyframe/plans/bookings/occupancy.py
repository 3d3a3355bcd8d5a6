"""Desk occupancy reports. A booking's latest log entry defines its current state."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.bands import Bands
from tallyframe.functions.dates import month_label, month_number, month_start
from tallyframe.functions.rounding import percent
from tallyframe.functions.values import zero_if_null
from tallyframe.operators.dedup import keep_last
from tallyframe.operators.periods import fill_periods
from tallyframe.sources.workspace import eager_checkpoint

ENTRY_ORDER = ("logged_at", "entry_id")
UNKNOWN_TIER = "unknown"
NOTICE_HOURS = 48

# Calendar days from the cancellation date to the booking date.
NOTICE_BANDS = Bands(
    edges=(-math.inf, 0, 2, 7, math.inf),
    labels=("same day or later", "1–2 days", "3–7 days", "over a week"),
)


def get_current_bookings(log: DataFrame) -> DataFrame:
    """Return the latest entry per booking with `first_logged_at`; `cancelled` defaults to false."""
    latest = keep_last(
        log, ["booking_id"], ENTRY_ORDER, first_logged_at=F.min("logged_at")
    )
    return latest.fillna({"cancelled": False})


def site_capacity(log: DataFrame) -> DataFrame:
    """Return the maximum desk count logged for each site as `desks`."""
    site_entries = log.filter(F.col("site_id").isNotNull())
    return site_entries.groupBy("site_id").agg(
        F.max("site_desks").cast("long").alias("desks")
    )


def booking_monthly_summary(log: DataFrame) -> DataFrame:
    """Aggregate bookings, cancellations, revenue and occupancy by month and tier.

    Occupancy is the booked share of desk-days across all sites. Every tier has a row for every
    month from the first booking to the last.
    """
    monthly_totals = eager_checkpoint(
        _get_dated_bookings(log)
        .groupBy("tier", month_number("booking_date").alias("month"))
        .agg(
            F.count("*").alias("bookings"),
            F.count_if("cancelled").alias("cancellations"),
            _sum_non_cancelled("amount").alias("revenue"),
            _sum_non_cancelled("units").alias("kept_units"),
        )
    )
    first_month, last_month = (
        monthly_totals.agg(fn("month")).scalar() for fn in (F.min, F.max)
    )
    total_desks = site_capacity(log).agg(F.sum("desks")).scalar()
    desk_days = total_desks * F.dayofmonth(F.last_day(month_start("month")))
    return fill_periods(
        monthly_totals, "month", ["tier"], first_month, last_month
    ).select(
        month_label("month").alias("month"),
        "tier",
        "bookings",
        "cancellations",
        zero_if_null(F.try_divide("cancellations", "bookings")).alias(
            "cancellation_rate"
        ),
        "revenue",
        "kept_units",
        F.try_divide("kept_units", desk_days).alias("occupancy"),
    )


def booking_off_peak_quarters(
    log: DataFrame, notice_hours: int = NOTICE_HOURS
) -> DataFrame:
    """Aggregate occupancy and cancellations by site and quarter.

    A quarter is off-peak if its desks sold per day are below the site's average over all quarters.
    A cancellation is short notice if logged less than `notice_hours` before the booked day starts.
    """
    notice_deadline = F.col("booking_date").cast("timestamp_ntz") - F.make_dt_interval(
        hours=F.lit(notice_hours)
    )
    quarterly_totals = (
        get_current_bookings(log)
        .dropna(subset=["site_id", "booking_date"])
        .groupBy("site_id", F.trunc("booking_date", "quarter").alias("quarter_start"))
        .agg(
            _sum_non_cancelled("units").alias("kept_units"),
            F.count_if("cancelled").alias("cancellations"),
            F.count_if(
                F.col("cancelled") & (F.col("logged_at") > notice_deadline)
            ).alias("short_notice"),
        )
    )
    site_window = Window.partitionBy("site_id")
    units = F.col("kept_units")
    days = F.datediff(F.add_months("quarter_start", 3), "quarter_start")
    return quarterly_totals.join(site_capacity(log), "site_id").select(
        "site_id",
        "quarter_start",
        "kept_units",
        F.try_divide(units, F.col("desks") * days).alias("occupancy"),
        (
            units * F.sum(days).over(site_window)
            < F.sum(units).over(site_window) * days
        ).alias("off_peak"),
        "cancellations",
        "short_notice",
    )


def booking_cancellation_notice(log: DataFrame) -> DataFrame:
    """Aggregate cancellation counts, shares and cancelled revenue by tier and notice band."""
    notice_days = F.datediff("booking_date", F.col("logged_at").cast("date"))
    tier_total = F.sum("cancellations").over(Window.partitionBy("tier"))
    return (
        _get_dated_bookings(log)
        .filter("cancelled")
        .groupBy("tier", NOTICE_BANDS.number(notice_days).alias("band_order"))
        .agg(
            F.count("*").alias("cancellations"),
            zero_if_null(F.sum("amount")).alias("amount"),
        )
        .select(
            "tier",
            NOTICE_BANDS.label_of("band_order").alias("notice_band"),
            "band_order",
            "cancellations",
            percent("cancellations", tier_total).alias("share_pct"),
            F.col("amount").alias("cancelled_amount"),
        )
        .orderBy("tier", "band_order")
    )


def _get_dated_bookings(log: DataFrame) -> DataFrame:
    return (
        get_current_bookings(log)
        .dropna(subset="booking_date")
        .fillna({"tier": UNKNOWN_TIER})
    )


def _sum_non_cancelled(column: str) -> Column:
    return zero_if_null(F.sum(F.when(~F.col("cancelled"), F.col(column))))
