"""Ratios with correct rounding of ties, and rounding helpers for doubles.

Spark divides integers as doubles and rounds a decimal quotient to as few as six places, so
rounding its result again can cause double-rounding errors. The ratios here use integer division,
which is exact for results of up to 16 digits. They take integer or decimal operands and return
null on division by zero.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyframe.functions.values import ColumnOrName, as_column


def integer_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator` as a long, truncated toward zero."""
    return F.call_function("div", as_column(numerator), _null_if_zero(denominator))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName, places: int) -> Column:
    """Return `numerator / denominator` as a decimal, rounded half away from zero."""
    return _divide_half_up(numerator, denominator, places, factor=1)


def percent(part: ColumnOrName, total: ColumnOrName, places: int = 1) -> Column:
    """Return `100 * part / total` as a decimal, rounded half away from zero."""
    return _divide_half_up(part, total, places, factor=100)


def ratio_half_even(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int
) -> Column:
    """Return `numerator / denominator` as a decimal, rounded half to even."""
    numerator = as_column(numerator)
    divisor = _null_if_zero(denominator) * _decimal_unit(places + 1)
    quotient = integer_divide(numerator, divisor)
    # Append a sticky digit, nonzero only for an inexact quotient, to tell ties from near ties.
    sticky_digit = F.when(
        numerator % divisor != 0, F.signum(quotient).cast("long")
    ).otherwise(0)
    return F.bround(from_scaled(quotient * 10 + sticky_digit, places + 2), places)


def percent_half_even(
    part: ColumnOrName, total: ColumnOrName, places: int = 1
) -> Column:
    """Return `100 * part / total` as a decimal, rounded half to even."""
    return ratio_half_even(_multiply_as_long(part, 100), total, places)


def ratio_sort_key(numerator: ColumnOrName, denominator: Column) -> Column:
    """Build a sort key that preserves the ordering and ties of the exact ratio.

    The key holds the integer part and 39 decimal places, computed by long division. The
    denominator must be positive or null.
    """
    dividend, digit_groups = as_column(numerator), []
    for _ in range(4):
        remainder = F.pmod(dividend, denominator)
        digit_groups.append(F.call_function("div", dividend - remainder, denominator))
        dividend = _multiply_as_long(remainder, 10**13)
    return F.when(denominator.isNotNull(), F.array(*digit_groups))


def round_double(value: ColumnOrName, places: int) -> Column:
    """Round a double as NumPy does: scale it, round half to even and scale it back."""
    return F.rint(as_column(value) * 10**places) / 10**places


def double_to_decimal(value: ColumnOrName) -> Column:
    """Cast a double to its printed decimal value, so that sums do not depend on row order."""
    return as_column(value).cast("decimal(38,18)")


def to_scaled(value: ColumnOrName, places: int) -> Column:
    """Convert a double with `places` decimal places to a fixed-point long, such as cents."""
    return F.rint(as_column(value) * 10**places).cast("long")


def from_scaled(value: ColumnOrName, places: int) -> Column:
    """Convert a fixed-point value from `to_scaled`, or a sum of them, to an exact decimal."""
    return as_column(value) * _decimal_unit(places)


def _divide_half_up(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int, factor: int
) -> Column:
    scaled = _multiply_as_long(numerator, factor * 10 ** (places + 1))
    return F.round(from_scaled(integer_divide(scaled, denominator), places + 1), places)


def _multiply_as_long(value: ColumnOrName, factor: int) -> Column:
    """Multiply by a long literal to avoid integer overflow on 32-bit columns."""
    return as_column(value) * F.expr(f"{factor}L")


def _null_if_zero(value: ColumnOrName) -> Column:
    value = as_column(value)
    return F.when(value != 0, value)


def _decimal_unit(places: int) -> Decimal:
    return Decimal(1).scaleb(-places)
