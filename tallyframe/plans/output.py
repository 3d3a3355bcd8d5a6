"""Column type conversions for report output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, ShortType

_PLAIN_TYPES = {DecimalType: "double", ShortType: "int"}


def cast_numeric_types(report: DataFrame) -> DataFrame:
    """Cast decimal columns to double and short columns to int for charting tool compatibility."""
    return report.withColumns(
        {
            field.name: F.col(field.name).cast(_PLAIN_TYPES[type(field.dataType)])
            for field in report.schema
            if type(field.dataType) in _PLAIN_TYPES
        }
    )
