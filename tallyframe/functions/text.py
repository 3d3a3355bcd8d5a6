"""String expressions for case conversion and display formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyframe.functions.values import ColumnOrName, as_column

_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_WORD_OR_GAP = f"[{_CASED}]+|[^{_CASED}]+"


def title_case(text: ColumnOrName) -> Column:
    """Title-case each sequence of letters: `READY-MADE` gives `Ready-Made`, `3in1` gives `3In1`.

    Spark's `initcap` treats only spaces as word boundaries, so it suffices only for simple labels.
    """
    tokens = F.regexp_extract_all(text, F.lit(_WORD_OR_GAP), 0)
    title_cased = F.array_join(F.transform(tokens, lambda token: F.initcap(token)), "")
    return F.when(as_column(text).rlike("[^A-Za-z &]|&[^ ]"), title_cased).otherwise(
        F.initcap(text)
    )


def normalize_label(text: ColumnOrName) -> Column:
    """Trim and lowercase a label, replacing null with `unknown`."""
    return F.coalesce(F.lower(F.trim(text)), F.lit("unknown"))


def format_thousands(number: ColumnOrName) -> Column:
    """Format a number with thousands separators and up to two decimals, such as `12,345.6`."""
    return F.call_function("format_number", as_column(number), F.lit("#,##0.##"))


def format_euros(amount_text: Column) -> Column:
    """Prefix a formatted amount with a euro sign, preserving nulls."""
    return F.concat(F.lit("€ "), amount_text)


def signed_percent_label(change: ColumnOrName) -> Column:
    """Format a decimal percentage change as `+6.2%`, `0.0%` or `-11.7%`, preserving nulls."""
    change = as_column(change)
    return F.concat(
        F.when(change > 0, "+").otherwise(""), change.cast("string"), F.lit("%")
    )
