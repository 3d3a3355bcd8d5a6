"""Lossless reading and writing of CSV exports with a header row.

Quotes are escaped by doubling (RFC 4180), and quoted values may span lines. An unquoted empty field
is null, while a quoted empty field is an empty string. Multi-line CSV files are not splittable, so
a large export should be delivered as many files.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # The default is the NUL character, which would be stripped from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A cast alone would accept `2024` or `2024-01-05 junk` as a date.
_ISO_DATE_PATTERN = (
    r"\A *[+-]?\d{4,}-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)? *\z"
)


class ExportError(ValueError):
    """Raised when an export is missing columns required by the schema."""


def write_export(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new folder as CSV, with one file per partition."""
    df.write.options(
        **_CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    ).csv(path)


def read_export(
    spark: SparkSession, path: str | list[str], schema: str | StructType
) -> DataFrame:
    """Read CSV files with the given schema, matching columns by name and ignoring extra columns.

    A missing column raises `ExportError` immediately. A header mismatch between files, or a value
    that cannot be cast to its declared type, fails at execution time with an error naming the
    file. Line endings may be LF or CRLF, but must be consistent across files.
    """
    expected_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    reader = spark.read.options(
        **_CSV_OPTIONS,
        multiLine=True,
        # With auto-detection, the parser would also normalize CRLF inside quoted values.
        lineSep=_detect_line_separator(spark, path),
        enforceSchema=False,
        mode="FAILFAST",
        # With the default null marker (the empty string), Spark also reads `""` as null.
        nullValue=uuid4().hex,
    )
    raw_df = reader.csv(path)
    missing_cols = [
        name for name in expected_schema.names if name not in raw_df.columns
    ]
    if missing_cols:
        raise ExportError(
            f"the export at {path} lacks the column(s) {', '.join(missing_cols)}"
        )
    return raw_df.select(
        *[_parse_field(field).alias(field.name) for field in expected_schema]
    )


def _detect_line_separator(spark: SparkSession, path: str | list[str]) -> str:
    lines_df = spark.read.text(path, lineSep="\n")
    header = lines_df.filter(F.col("_metadata.file_block_start") == 0).first()
    return "\r\n" if header and header["value"].endswith("\r") else "\n"


def _parse_field(field: StructField) -> Column:
    raw_value = F.col(field.name)
    if isinstance(field.dataType, StringType):
        return raw_value
    parsed_value = raw_value.try_cast(field.dataType)
    if isinstance(field.dataType, DateType | TimestampNTZType):
        parsed_value = F.when(raw_value.rlike(_ISO_DATE_PATTERN), parsed_value)
    error_message = F.format_string(
        f"unreadable {field.dataType.simpleString()} '%s' in column {field.name} of %s",
        raw_value,
        "_metadata.file_path",
    )
    return F.when(
        F.trim(raw_value) != "", F.coalesce(parsed_value, F.raise_error(error_message))
    )
