"""Money conversions: integer cents for aggregations and shuffles, decimal euros for results.

Spark sums high-precision decimals as objects but longs in place, and both are exact. Totals can
reach 9 * 10^16 euros; beyond that, overflow fails the job in ANSI mode, which is Spark's default.
"""

from pyspark.sql import Column

from tallyframe.functions.rounding import from_scaled, to_scaled
from tallyframe.functions.values import ColumnOrName, as_column


def cents(amount: ColumnOrName) -> Column:
    """Convert an amount with two decimal places to cents as a long; exact below 10^13 euros."""
    return to_scaled(as_column(amount).cast("double"), 2)


def cents_to_euros(amount_in_cents: ColumnOrName) -> Column:
    """Convert integer cents to a decimal euro amount."""
    return from_scaled(amount_in_cents, 2)


def cents_to_wide_euros(amount_in_cents: ColumnOrName) -> Column:
    """Convert cents to euros as `decimal(38,2)`, so a stored total keeps its type as it grows."""
    return cents_to_euros(amount_in_cents).cast("decimal(38,2)")
