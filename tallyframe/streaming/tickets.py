"""Daily KPIs and agent alerts from a stream of ticket exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyframe.functions.dates import week_number, week_start
from tallyframe.functions.rounding import double_to_decimal, percent_half_even
from tallyframe.jobs.merging import quarter_partition, make_sum_combiner, upsert
from tallyframe.operators.dedup import keep_first
from tallyframe.plans.output import cast_numeric_types
from tallyframe.plans.support.kpis import BREACH_ALERT_PCT
from tallyframe.plans.support.tickets import ticket_features, get_valid_tickets
from tallyframe.sources.store import Change, ReplacePartitions, Store
from tallyframe.streaming import micro_batches
from tallyframe.streaming.micro_batches import DEFAULT_STREAM_OPTIONS, StreamOptions

ALLOWED_LATENESS_DAYS = 7
WINDOW_WEEKS = 4
MIN_TICKETS_FOR_ALERT = 5


def deduplicate_ticket_stream(raw_tickets: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of each ticket's first valid row, emitted once in update mode.

    `dropDuplicates` would keep an arbitrary row within a micro-batch. This aggregation keeps the
    lowest `row_id` from the earliest batch and partially aggregates hot keys before the shuffle.
    """
    tickets = ticket_features(get_valid_tickets(raw_tickets)).select(
        "ticket_id", "row_id", F.current_timestamp().alias("batch_time"), *columns
    )
    deduplicated = keep_first(
        tickets, ["ticket_id"], ["batch_time", "row_id"], latest=F.max("batch_time")
    )
    return deduplicated.filter(F.col("batch_time") == F.col("latest")).select(*columns)


def start_support_kpis(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> list[StreamingQuery]:
    """Start a stream that upserts ticket totals per day and channel.

    Each ticket is counted once, no matter how late it arrives.
    """
    store = Store(spark, output_dir)
    raw_tickets = micro_batches.read_inbox_stream(
        spark, inbox, "support_tickets", options
    )
    group_keys = ("created_date", "channel")
    metric_cols = ("fcr_flag", "sla_breach", "handle_time_min", "csat_score")
    increments = deduplicate_ticket_stream(
        raw_tickets, *group_keys, *metric_cols
    ).select(
        *group_keys,
        F.lit(1).alias("tickets"),
        F.col("fcr_flag").alias("resolved_first"),
        F.col("sla_breach").alias("breaches"),
        double_to_decimal("handle_time_min").alias("minutes"),
        double_to_decimal("csat_score").alias("points"),
    )
    sum_by_day = make_sum_combiner(*group_keys)

    def merge_batch(batch_totals: DataFrame) -> dict[str, Change]:
        partition = quarter_partition("created_date")
        return {
            "daily_totals": upsert(
                store, "daily_totals", batch_totals, partition, sum_by_day
            )
        }

    return [
        micro_batches.start_merge_stream(
            increments, store, sum_by_day, merge_batch, options
        )
    ]


def read_support_kpis(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the KPIs per day and channel as of the last completed micro-batch."""
    totals = Store(spark, output_dir).read("daily_totals")
    return totals.withColumns(
        {
            "avg_handle_time": F.col("minutes").cast("double") / F.col("tickets"),
            "avg_csat": F.col("points").cast("double") / F.col("tickets"),
        }
    ).drop("minutes", "points")


def start_agent_sla_alerts(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> list[StreamingQuery]:
    """Start streams that maintain alerts for agents whose SLA breach rate exceeds the threshold.

    Rates are computed over four-week sliding windows that start on Mondays. An alert is retracted
    if later tickets bring the window's rate back within the threshold. Rows exported more than a
    week after ticket creation are written to `<output_dir>/late_rows` and are not counted.
    """
    store = Store(spark, output_dir)
    raw_tickets = micro_batches.read_inbox_stream(
        spark, inbox, "support_tickets", options
    )
    assigned_tickets = raw_tickets.dropna(subset=["agent", "created_date"])
    is_late = (
        F.datediff(F.col("exported_at").cast("date"), "created_date")
        > ALLOWED_LATENESS_DAYS
    )
    week = week_number("created_date")
    increments = (
        deduplicate_ticket_stream(
            assigned_tickets.filter(~is_late), "agent", "created_date", "sla_breach"
        )
        .withColumn(
            "first_week", F.explode(F.sequence(week - (WINDOW_WEEKS - 1), week))
        )
        .select(
            "agent",
            week_start("first_week").alias("span_start"),
            F.lit(1).alias("tickets"),
            F.col("sla_breach").alias("breaches"),
        )
    )
    sum_by_window = make_sum_combiner("agent", "span_start")

    def merge_batch(batch_totals: DataFrame) -> dict[str, Change]:
        totals = upsert(
            store,
            "span_totals",
            batch_totals,
            quarter_partition("span_start"),
            sum_by_window,
        )
        alerts = ReplacePartitions(
            _build_sla_alerts(totals.rows), totals.partition, totals.touched
        )
        return {"span_totals": totals, "alerts": alerts}

    late_writer = assigned_tickets.filter(is_late).writeStream.format("parquet")
    late_writer = late_writer.option("path", f"{output_dir}/late_rows")
    return [
        micro_batches.start_merge_stream(
            increments, store, sum_by_window, merge_batch, options
        ),
        micro_batches.start(
            spark, late_writer, f"{output_dir}/_checkpoints/late_rows", options
        ),
    ]


def read_agent_sla_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the active alerts as of the last completed micro-batch."""
    return cast_numeric_types(Store(spark, output_dir).read("alerts"))


def _build_sla_alerts(window_totals: DataFrame) -> DataFrame:
    return (
        window_totals.filter(F.col("tickets") >= MIN_TICKETS_FOR_ALERT)
        .withColumn("breach_pct", percent_half_even("breaches", "tickets"))
        .filter(F.col("breach_pct") > BREACH_ALERT_PCT)
    )
