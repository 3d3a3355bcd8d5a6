"""Calendar expressions.

Reports group by integer period indexes and format them afterwards: integers are cheaper to shuffle
than strings, can be subtracted, and do not depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyframe.functions.values import ColumnOrName, as_column, flag

# Days from 1970-01-01 to the first Monday after it.
_FIRST_MONDAY = 4


def month_number(date_col: ColumnOrName) -> Column:
    """Return the date's month index: the number of months since January of year 0."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_start(month_index: ColumnOrName) -> Column:
    """Return the first day of the month for a `month_number` index."""
    return F.add_months(F.expr("DATE'0000-01-01'"), as_column(month_index))


def month_label(month_index: ColumnOrName) -> Column:
    """Format a `month_number` index as `yyyy-MM`."""
    return month_key(month_start(month_index))


def month_key(date_col: ColumnOrName) -> Column:
    """Format a date as `yyyy-MM`."""
    return F.date_format(date_col, "yyyy-MM")


def week_number(date_col: ColumnOrName) -> Column:
    """Return the date's sequential week index, with weeks starting on Monday."""
    return F.floor((F.unix_date(date_col) - _FIRST_MONDAY) / 7).cast("int")


def week_start(week_index: ColumnOrName) -> Column:
    """Return the Monday of the week for a `week_number` index."""
    return F.date_from_unix_date(as_column(week_index) * 7 + _FIRST_MONDAY)


def full_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count complete months between two dates; 31 January to 28 February counts as 0."""
    is_partial_month = flag(F.dayofmonth(end) < F.dayofmonth(start))
    return month_number(end) - month_number(start) - is_partial_month
