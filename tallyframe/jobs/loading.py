"""Shared database load steps: validate extracts, quarantine invalid rows, reconcile row counts."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.cleaning import union_by_name
from tallyframe.operators.constraints import (
    Constraint,
    NotNull,
    References,
    with_violation_reasons,
)
from tallyframe.plans.quality.rules import DOMAIN_RULES, OPTIONAL_COLUMNS
from tallyframe.sources.extracts import read_extract
from tallyframe.sources.schemas import id_column
from tallyframe.sources.store import Replace, Store
from tallyframe.sources.workspace import staged


@dataclass(frozen=True)
class ValidatedExtract:
    """An extract whose `reasons` column lists each row's constraint violations."""

    name: str
    rows: DataFrame

    @property
    def accepted(self) -> DataFrame:
        return self.rows.filter(F.size("reasons") == 0).drop("reasons")

    @property
    def rejected(self) -> DataFrame:
        return self.rows.filter(F.size("reasons") > 0)

    def as_parent(self) -> References:
        """Return a foreign key constraint from a child's same-named column to the accepted ids."""
        return References(id_column(self.name), self.accepted)


def check_extract(
    spark: SparkSession, input_dir: str, name: str, *constraints: Constraint
) -> ValidatedExtract:
    """Validate an extract against not-null checks, domain rules and the given constraints."""
    df = read_extract(spark, input_dir, name)
    not_null_checks = map(NotNull, df.drop(*OPTIONAL_COLUMNS.get(name, ())).columns)
    all_constraints = [*not_null_checks, *DOMAIN_RULES.get(name, ()), *constraints]
    return ValidatedExtract(
        name, staged(with_violation_reasons(df, id_column(name), all_constraints))
    )


def surrogate_key(*columns: str) -> Column:
    """Hash columns into a 64-bit key for a lookup row. Needs no join and is stable across runs."""
    return F.xxhash64(*columns)


def quarantine_table_name(extract: str) -> str:
    """Return the name of the table that stores an extract's rejected rows."""
    return f"quarantine/{extract}"


def replace_database(
    database: Store,
    tables: Mapping[str, DataFrame],
    extracts: Iterable[ValidatedExtract],
) -> None:
    """Atomically overwrite the given tables and the extracts' quarantine tables."""
    quarantine_tables = {
        quarantine_table_name(extract.name): extract.rejected for extract in extracts
    }
    database.commit(
        {name: Replace(df) for name, df in {**tables, **quarantine_tables}.items()}
    )


def reconcile(
    database: Store, input_dir: str, target_tables: Mapping[str, str]
) -> DataFrame:
    """Return the number of rows read, loaded and quarantined for each extract."""

    def count_rows(extract: str, table: str) -> DataFrame:
        sources = {
            "rows_read": read_extract(database.spark, input_dir, extract),
            "rows_loaded": database.read(table),
            "rows_rejected": database.read(quarantine_table_name(extract)),
        }
        tagged_df = union_by_name(
            df.select(F.lit(name).alias("of")) for name, df in sources.items()
        )
        return tagged_df.agg(
            F.lit(extract).alias("table_name"),
            *[F.count_if(F.col("of") == name).alias(name) for name in sources],
        )

    return union_by_name(
        count_rows(extract, table) for extract, table in target_tables.items()
    )
