"""Jobs that maintain the co-working chain's bookings table and monthly summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.jobs.merging import compact_table, merge_pending
from tallyframe.operators.dedup import keep_last
from tallyframe.plans.bookings import occupancy
from tallyframe.plans.output import cast_numeric_types
from tallyframe.sources.extracts import read_extract
from tallyframe.sources.store import Append, Change, Replace, Store
from tallyframe.sources.workspace import resolve_output_folder


def booking_log_merge(spark: SparkSession, inbox: str, output_dir: str) -> DataFrame:
    """Merge new booking log batches into the `bookings` table and return its current state.

    Each batch is a folder in the inbox containing a `booking_log` extract. The latest entry takes
    precedence regardless of arrival time, so batches may be late, out of order or duplicated. Each
    batch appends one row per booking it contains, so use `read_bookings` to deduplicate on read.
    """
    store = Store(spark, output_dir)

    def merge_batch(batch_dir: str) -> dict[str, Change]:
        entries = read_extract(spark, batch_dir, "booking_log").drop("site_desks")
        return {"bookings": Append(occupancy.get_current_bookings(entries))}

    merge_pending(store, inbox, merge_batch)
    return read_bookings(spark, output_dir)


def read_bookings(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the current state of every stored booking."""
    return cast_numeric_types(
        _get_latest_states(Store(spark, output_dir).read("bookings"))
    )


def fold_bookings(spark: SparkSession, output_dir: str) -> DataFrame:
    """Compact the `bookings` table by dropping superseded states. Run it between merges."""
    return compact_table(Store(spark, output_dir), "bookings", _get_latest_states)


def booking_monthly_summary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return bookings, cancellations, revenue and occupancy per month and tier."""
    store = Store(spark, resolve_output_folder(spark, output_dir))
    summary = occupancy.booking_monthly_summary(
        read_extract(spark, input_dir, "booking_log")
    )
    store.commit({"booking_monthly_summary": Replace(summary)})
    return cast_numeric_types(store.read("booking_monthly_summary"))


def _get_latest_states(states: DataFrame) -> DataFrame:
    first_logged_at = F.min("first_logged_at")
    latest_df = keep_last(
        states, ["booking_id"], occupancy.ENTRY_ORDER, first_logged_at=first_logged_at
    )
    leading_cols = ["booking_id", "entry_id", "logged_at", "first_logged_at"]
    return latest_df.select(
        *leading_cols, *[name for name in latest_df.columns if name not in leading_cols]
    )
