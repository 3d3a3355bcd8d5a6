"""ABC (Pareto) classification of keys by their cumulative share of a total."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.values import flag
from tallyframe.operators.ordered import with_running_totals


def abc_classify(
    totals_df: DataFrame,
    key_col: str,
    value_col: str,
    a_share: Decimal = Decimal("0.70"),
    b_share: Decimal = Decimal("0.90"),
) -> DataFrame:
    """Add `<value_col>_rank`, `cumulative_share` and `abc_tier` to a table with one row per key.

    Keys are ranked by descending integer or decimal value, with ties broken by key. A key is in
    tier A if its inclusive cumulative share is at most `a_share`, or else in B if it is at most
    `b_share`; both comparisons are exact. The remaining keys are in C, as are all keys if the total
    is zero. A null key is in C and is excluded from ranks and shares.
    """
    has_key = F.col(key_col).isNotNull()
    amounts = {"keys": flag(has_key), "value": F.when(has_key, F.col(value_col))}
    ranked_df = with_running_totals(totals_df, [F.desc(value_col), key_col], amounts)
    total = F.when(has_key & (F.col("total_value") != 0), F.col("total_value"))
    running_total = F.col("running_value")
    sign_adjusted_running_total = F.when(total > 0, running_total).otherwise(
        -running_total
    )
    tier = (
        F.when(sign_adjusted_running_total <= F.abs(total) * a_share, "A")
        .when(sign_adjusted_running_total <= F.abs(total) * b_share, "B")
        .otherwise("C")
    )
    return ranked_df.select(
        *totals_df.columns,
        F.when(has_key, F.col("running_keys")).alias(f"{value_col}_rank"),
        (running_total.cast("double") / total.cast("double")).alias("cumulative_share"),
        tier.alias("abc_tier"),
    )
