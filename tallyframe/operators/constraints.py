"""Table constraints for auditing data quality and separating valid from invalid rows.

As in SQL, a null passes every rule except `NotNull`, and never counts as a duplicate key or a
foreign key violation.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class NotNull:
    """Require the column to be non-null."""

    column: str

    @property
    def reason(self) -> str:
        return f"{self.column} is missing"

    def violated(self) -> Column:
        return F.col(self.column).isNull()


@dataclass(frozen=True)
class OneOf:
    """Require the column to match one of the allowed strings exactly."""

    column: str
    allowed: tuple[str, ...]

    @property
    def reason(self) -> str:
        return f"{self.column} is not one of {', '.join(self.allowed)}"

    def violated(self) -> Column:
        return ~F.col(self.column).isin(*self.allowed)


@dataclass(frozen=True)
class Between:
    """Require the column to be within an inclusive range."""

    column: str
    low: int
    high: int

    @property
    def reason(self) -> str:
        return f"{self.column} is outside {self.low}..{self.high}"

    def violated(self) -> Column:
        return ~F.col(self.column).between(self.low, self.high)


@dataclass(frozen=True)
class MaxLength:
    """Limit the column to `length` code points, including leading and trailing spaces."""

    column: str
    length: int

    @property
    def reason(self) -> str:
        return f"{self.column} is longer than {self.length} characters"

    def violated(self) -> Column:
        return F.length(self.column) > self.length


Rule = NotNull | OneOf | Between | MaxLength


@dataclass(frozen=True)
class Unique:
    """Require the columns to form a unique key. Among duplicates, only the lowest id is valid."""

    columns: tuple[str, ...]
    ignore_case: bool = False

    @property
    def reason(self) -> str:
        return f"{' and '.join(self.columns)} already used by an earlier row"

    def present(self) -> Column:
        """Return a condition that is true when all key columns are non-null."""
        return ~F.array_contains(
            F.array(*[F.isnull(name) for name in self.columns]), True
        )

    def holders(self, df: DataFrame, id_col: str) -> DataFrame:
        """Return `key_value` (`|`-delimited), `row_count` and `first_id` per non-null key."""
        key_cols = [
            F.lower(name).alias(name) if self.ignore_case else name
            for name in self.columns
        ]
        return (
            df.filter(self.present())
            .groupBy(*key_cols)
            .agg(F.count("*").alias("row_count"), F.min(id_col).alias("first_id"))
            .select(
                F.concat_ws("|", *self.columns).alias("key_value"),
                "row_count",
                "first_id",
            )
        )


@dataclass(frozen=True)
class References:
    """Foreign key constraint referencing the parent table's first column, which must be unique."""

    column: str
    parent: DataFrame = field(compare=False)

    @property
    def reason(self) -> str:
        return f"{self.column} refers to a missing or rejected row"

    def parent_keys(self) -> DataFrame:
        """Return the parent's keys, aliased to the foreign key column name."""
        return self.parent.select(F.col(self.parent.columns[0]).alias(self.column))


Constraint = Rule | Unique | References


def find_duplicate_keys(df: DataFrame, id_col: str, unique_key: Unique) -> DataFrame:
    """Return `key_value`, `row_count` and `first_id` for each duplicate key."""
    return unique_key.holders(df, id_col).filter(F.col("row_count") > 1)


def find_orphan_rows(df: DataFrame, foreign_key: References) -> DataFrame:
    """Return the rows whose non-null foreign key has no matching parent row."""
    non_null_df = df.filter(F.col(foreign_key.column).isNotNull())
    return non_null_df.join(foreign_key.parent_keys(), foreign_key.column, "left_anti")


def count_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return `column_name`, `rows_checked` and `violations` for each rule in a single scan."""
    results = [
        F.struct(
            F.lit(rule.column).alias("column_name"),
            F.count("*").alias("rows_checked"),
            F.count_if(rule.violated()).alias("violations"),
        )
        for rule in rules
    ]
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))


def with_violation_reasons(
    df: DataFrame, id_col: str, constraints: Sequence[Constraint]
) -> DataFrame:
    """Add `reasons`, an array of the row's constraint violations that is empty for valid rows."""
    joined_df = df
    reasons = []
    is_invalid = F.lit(False)
    for i, constraint in enumerate(constraints):
        match_col = f"_found_{i}"
        match constraint:
            case Unique():
                # Join on the id rather than the key to avoid skew from heavily duplicated keys.
                first_ids_df = constraint.holders(df, id_col).select(
                    F.col("first_id").alias(id_col)
                )
                joined_df = joined_df.join(
                    first_ids_df.withColumn(match_col, F.lit(True)), id_col, "left"
                )
                is_violated = constraint.present() & F.isnull(match_col)
            case References(column):
                parent_keys_df = constraint.parent_keys().withColumn(
                    match_col, F.lit(True)
                )
                joined_df = joined_df.join(parent_keys_df, column, "left")
                is_violated = F.isnotnull(column) & F.isnull(match_col)
            case _:
                is_violated = constraint.violated()
        reasons.append(
            F.when(is_violated, F.lit([constraint.reason])).otherwise(F.array())
        )
        is_invalid |= is_violated
    reasons_array = F.when(is_invalid, F.concat(*reasons)).otherwise(F.array())
    return joined_df.select(*df.columns, reasons_array.alias("reasons"))
