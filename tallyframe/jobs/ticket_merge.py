"""Incremental merge of monthly exports into the `tickets` table."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.dates import month_label, month_number
from tallyframe.jobs.merging import exclude_existing_keys
from tallyframe.operators.dedup import keep_first
from tallyframe.plans.support import tickets
from tallyframe.sources.extracts import read_extract
from tallyframe.sources.store import Append, Store
from tallyframe.sources.workspace import (
    StagedPartitions,
    resolve_output_folder,
    staged,
    stage_partitioned,
    staging,
)

LEDGER_SCHEMA = """
    export_month STRING, rows_read BIGINT, rows_invalid BIGINT, rows_repeated BIGINT,
    rows_inserted BIGINT, late_inserted BIGINT, stored_total BIGINT
"""


def ticket_monthly_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge pending monthly exports, oldest first, and return their reconciliation counts.

    An export consists of the rows whose `exported_at` falls in one calendar month. Valid rows are
    appended to `tickets` unless the ticket already exists; invalid rows go to `quarantine`. Returns
    the `merged_exports` table, with one row per export. A previously merged export is skipped, but
    fails the job if its row count has changed, since rows would otherwise be silently missed.
    Each export is committed separately, so an interrupted run resumes at the first pending export.
    """
    store = Store(spark, resolve_output_folder(spark, output_dir))
    exports = read_extract(spark, input_dir, "support_tickets")
    if pending := _count_pending_rows_by_month(store, exports):
        _merge_backlog(store, exports, pending)
    if "merged_exports" not in store:
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return store.read("merged_exports").orderBy("export_month")


def _count_pending_rows_by_month(store: Store, exports: DataFrame) -> dict[int, int]:
    """Return the row count of each pending export, keyed by month, oldest first."""
    merged = {}
    if "merged_exports" in store:
        merged = dict(
            store.read("merged_exports").select("export_month", "rows_read").collect()
        )
    counts_df = exports.groupBy(
        month_number("exported_at").alias("export_month")
    ).count()
    pending = {}
    for month, count, label in counts_df.withColumn(
        "label", month_label("export_month")
    ).collect():
        if month is None:
            raise ValueError(f"{count} rows have no exported_at")
        if label not in merged:
            pending[month] = count
        elif count != merged[label]:
            raise ValueError(
                f"export {label} has {count} rows but was merged with {merged[label]}"
            )
    return dict(sorted(pending.items()))


@staging()
def _merge_backlog(store: Store, exports: DataFrame, pending: dict[int, int]) -> None:
    """Partition the pending exports by month once, then merge each from its own partition.

    Filtering the input instead would rescan every month, because Spark does not push
    TIMESTAMP_NTZ predicates down to Parquet.
    """
    export_month = month_number("exported_at")
    pending_df = exports.filter(export_month.isin(*pending))
    valid = stage_partitioned(tickets.get_valid_tickets(pending_df), export_month)
    invalid = stage_partitioned(
        pending_df.filter(~tickets.is_valid_raw_ticket()), export_month
    )
    invalid_counts = dict(invalid.whole().groupBy(export_month).count().collect())
    resent = stage_partitioned(
        _find_resent_tickets(valid.whole()), F.col("export_month")
    )
    stored_ids = (
        store.read("tickets").select("ticket_id") if "tickets" in store else None
    )
    for month, num_read in pending.items():
        with staging():
            existing_ids = _read_month_partition(resent, month).select("ticket_id")
            if stored_ids is not None:
                existing_ids = existing_ids.union(stored_ids)
            new_df = staged(_deduplicate_tickets(_read_month_partition(valid, month)))
            if "tickets" in store:
                new_df = exclude_existing_keys(new_df, existing_ids, "ticket_id")
            invalid_df = _read_month_partition(invalid, month)
            _merge_export(
                store, new_df, invalid_df, month, num_read, invalid_counts.get(month, 0)
            )


def _read_month_partition(partitions: StagedPartitions, month: int) -> DataFrame:
    """Read only the given month's partition directory."""
    return partitions.part(month)


def _find_resent_tickets(valid_df: DataFrame) -> DataFrame:
    """Return each ticket's export months after the first, by which time it is already stored."""
    months = F.collect_set(month_number("exported_at"))
    later_months = F.array_remove("months", F.array_min("months"))
    months_by_ticket = valid_df.groupBy("ticket_id").agg(months.alias("months"))
    return months_by_ticket.select(
        "ticket_id", F.explode(later_months).alias("export_month")
    )


def _deduplicate_tickets(valid_df: DataFrame) -> DataFrame:
    """Keep the row with the lowest `row_id` for each ticket.

    The other columns are packed into a struct so `row_id` is shuffled once, not once per column.
    """
    details = F.struct(*valid_df.drop("ticket_id", "row_id").columns).alias("details")
    deduped = keep_first(
        valid_df.select("ticket_id", "row_id", details), ["ticket_id"], ["row_id"]
    )
    return deduped.select("ticket_id", "row_id", "details.*").select(*valid_df.columns)


def _merge_export(
    store: Store,
    new_df: DataFrame,
    invalid_df: DataFrame,
    month: int,
    num_read: int,
    num_invalid: int,
) -> None:
    """Commit one export's new tickets, quarantined rows and ledger entry.

    The store's bookmark tracks the total number of stored tickets.
    """
    metrics = Observation()
    is_late = month_number("created_date") < month
    observed_df = new_df.observe(
        metrics, F.count("*").alias("rows"), F.count_if(is_late).alias("late")
    )
    store.prepare("tickets", Append(tickets.ticket_features(observed_df)))
    num_inserted = metrics.get["rows"]
    num_late = metrics.get["late"]
    total = (store.bookmark or 0) + num_inserted
    counts = (
        num_read,
        num_invalid,
        num_read - num_invalid - num_inserted,
        num_inserted,
        num_late,
        total,
    )
    entry = F.struct(month_label(F.lit(month)), *map(F.lit, counts)).cast(
        f"struct<{LEDGER_SCHEMA}>"
    )
    ledger = store.spark.range(1, numPartitions=1).select(F.inline(F.array(entry)))
    store.commit(
        {"quarantine": Append(invalid_df), "merged_exports": Append(ledger)},
        bookmark=total,
    )
