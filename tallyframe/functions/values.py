"""Expressions for flags, null handling and parsing numeric strings."""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# ASCII digits with an optional sign, decimal point and exponent; surrounding spaces are allowed.
DECIMAL_NUMBER = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null, so the mean is a rate."""
    return F.when(condition, 1).otherwise(0)


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite doubles with null."""
    value = as_column(value)
    return F.when(F.abs(value) < math.inf, value)


def clip(value: ColumnOrName, low: Column | float, high: Column | float) -> Column:
    """Clamp the value to `low`..`high`. Unlike `least` and `greatest`, this preserves nulls."""
    value = as_column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def is_number(text: ColumnOrName) -> Column:
    """Check if text is a decimal number. Stricter than a cast, which accepts `1d` and `NaN`."""
    return as_column(text).rlike(DECIMAL_NUMBER)


def parse_number(text: ColumnOrName) -> Column:
    """Parse text as a double, returning null unless it is a finite decimal number."""
    return F.when(is_number(text), finite(as_column(text).try_cast("double")))


def map_values(value: ColumnOrName, mapping: Mapping) -> Column:
    """Look up the value in a small dictionary, returning null for missing keys."""
    entries = [F.lit(item) for pair in mapping.items() for item in pair]
    return F.try_element_at(F.create_map(*entries), value)
