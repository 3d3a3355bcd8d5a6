"""Parquet extracts: one `<table>.parquet` file or folder per table in a data folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyframe.sources.schemas import SCHEMAS

# End of the reporting period, used as the default as-of date for reports.
PERIOD_END = date(2024, 6, 30)


def read_extract(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table's Parquet extract with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(extract_path(data_dir, table))


def read_extracts(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several extracts and return their DataFrames in the order given."""
    return [read_extract(spark, data_dir, table) for table in tables]


def extract_path(data_dir: str, table: str) -> str:
    """Return the path of a table's extract under `data_dir`."""
    return f"{data_dir}/{table}.parquet"
