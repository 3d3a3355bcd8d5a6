"""Parse, validate, deduplicate and enrich raw support tickets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.bands import Bands
from tallyframe.functions.dates import month_key
from tallyframe.functions.values import flag, is_number
from tallyframe.operators.cleaning import coerce_numbers
from tallyframe.operators.dedup import keep_first

# Numeric columns that the help desk exports as free text.
NUMERIC_COLUMNS = ("handle_time_min", "csat_score")

MAX_HANDLE_MINUTES = 120
LOWEST_SCORE, HIGHEST_SCORE = 1, 5

# Handle time bands in minutes. Upper bounds are inclusive, so 10 minutes falls in `<10 min`.
HANDLE_BANDS = Bands(
    edges=(0, 10, 20, 30, 60, MAX_HANDLE_MINUTES),
    labels=("<10 min", "10-20 min", "20-30 min", "30-60 min", ">60 min"),
)


def parse_tickets(raw_tickets: DataFrame) -> DataFrame:
    """Parse numeric columns, keeping all rows. `coerced_fields` counts values coerced to null."""
    non_null_count = sum(flag(F.col(name).isNotNull()) for name in NUMERIC_COLUMNS)
    return coerce_numbers(
        raw_tickets.withColumn("coerced_fields", non_null_count), NUMERIC_COLUMNS
    ).withColumn("coerced_fields", F.col("coerced_fields") - non_null_count)


def is_valid_raw_ticket() -> Column:
    """Return a non-null predicate checking that handle time and CSAT are numeric and in range."""
    minutes, score = (F.col(name).try_cast("double") for name in NUMERIC_COLUMNS)
    is_parseable = is_number("handle_time_min") & is_number("csat_score")
    time_in_range = (minutes > 0) & (minutes <= MAX_HANDLE_MINUTES)
    return F.coalesce(
        is_parseable & time_in_range & score.between(LOWEST_SCORE, HIGHEST_SCORE),
        F.lit(False),
    )


def get_valid_tickets(raw_tickets: DataFrame) -> DataFrame:
    """Filter to valid rows and cast numeric columns, keeping duplicates.

    Unrated tickets are invalid, so they are excluded from every KPI.
    """
    numeric_casts = {name: F.col(name).try_cast("double") for name in NUMERIC_COLUMNS}
    return raw_tickets.filter(is_valid_raw_ticket()).withColumns(numeric_casts)


def ticket_features(tickets: DataFrame) -> DataFrame:
    """Add `fcr_flag` (first-contact resolution), `sla_breach`, `month` and `handle_band`."""
    return tickets.withColumns(
        {
            "fcr_flag": flag(F.col("reopened") == 0),
            "sla_breach": flag(F.col("handle_time_min") > F.col("sla_target_min")),
            "month": month_key("created_date"),
            "handle_band": HANDLE_BANDS.label("handle_time_min"),
        }
    )


def clean_tickets(raw_tickets: DataFrame) -> DataFrame:
    """Keep the first valid row per ticket and add features. All null IDs count as one ticket."""
    deduplicated = keep_first(
        get_valid_tickets(raw_tickets).drop("exported_at"), ["ticket_id"], ["row_id"]
    )
    return ticket_features(deduplicated)
