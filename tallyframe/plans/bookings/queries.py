"""Run the co-working reports on a directory of extracts."""

from pyspark.sql import DataFrame, SparkSession

from tallyframe.plans.bookings import occupancy
from tallyframe.plans.output import cast_numeric_types
from tallyframe.sources.extracts import read_extract


def booking_off_peak_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return occupancy, an off-peak flag and short-notice cancellations per site and quarter."""
    return occupancy.booking_off_peak_quarters(
        read_extract(spark, data_dir, "booking_log")
    )


def booking_cancellation_notice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of cancellation notice periods per membership tier."""
    log = read_extract(spark, data_dir, "booking_log")
    return cast_numeric_types(occupancy.booking_cancellation_notice(log))
