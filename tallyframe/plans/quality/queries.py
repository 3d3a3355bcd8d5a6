"""Report-only data quality checks on a directory of extracts. Only database loads reject rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import constraints, profiling
from tallyframe.operators.cleaning import union_by_name
from tallyframe.plans.output import cast_numeric_types
from tallyframe.plans.quality import rules
from tallyframe.sources.extracts import read_extract
from tallyframe.sources.schemas import id_column

# Added at ingestion, so they differ even between duplicates of the same exported row.
INGESTION_METADATA_COLUMNS = ("row_id", "exported_at")

LABEL_COLUMNS = {
    "support_tickets": ("issue_type", "channel", "agent"),
    "retail_export": ("product_id", "category", "supplier"),
}


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate values in keys that should be unique."""

    def find_duplicates(
        check_name: str, table: str, key: constraints.Unique
    ) -> DataFrame:
        df = read_extract(spark, data_dir, table)
        duplicates = constraints.find_duplicate_keys(df, id_column(table), key)
        return duplicates.select(F.lit(check_name).alias("check_name"), "*")

    return union_by_name(
        find_duplicates(name, *spec) for name, spec in rules.UNIQUE_KEYS.items()
    )


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan rows whose foreign key has no matching parent row."""

    def find_orphans(child_table: str, column: str, parent_table: str) -> DataFrame:
        foreign_key = constraints.References(
            column, read_extract(spark, data_dir, parent_table)
        )
        child_df = read_extract(spark, data_dir, child_table)
        return constraints.find_orphan_rows(child_df, foreign_key).select(
            F.lit(f"{child_table}.{column}").alias("relation"),
            F.col(id_column(child_table)).alias("child_id"),
            F.col(column).alias("missing_key"),
        )

    return union_by_name(find_orphans(*relation) for relation in rules.FOREIGN_KEYS)


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each allowed-value, range, length and not-null rule."""

    def check_table(table: str, table_rules: list[constraints.Rule]) -> DataFrame:
        counts = constraints.count_violations(
            read_extract(spark, data_dir, table), table_rules
        )
        rule_name = F.concat(F.lit(f"{table}."), "column_name")
        return counts.select(rule_name.alias("rule_name"), "rows_checked", "violations")

    audit_rules = rules.DOMAIN_RULES | {
        "products": rules.DOMAIN_RULES["products"] + rules.STOCK_NOT_NULL_RULES
    }
    return union_by_name(check_table(*entry) for entry in audit_rules.items())


def export_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the shape, data types, missing values and duplicates of the two raw exports."""

    def profile_table(table: str) -> DataFrame:
        df = read_extract(spark, data_dir, table).drop(*INGESTION_METADATA_COLUMNS)
        return profiling.profile(df).select(F.lit(table).alias("table_name"), "*")

    return union_by_name(map(profile_table, LABEL_COLUMNS))


def export_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for each label column of the raw exports, most frequent first."""
    counts = union_by_name(
        profiling.value_counts(read_extract(spark, data_dir, table), columns)
        for table, columns in LABEL_COLUMNS.items()
    )
    return cast_numeric_types(
        counts.orderBy("column_name", F.desc("row_count"), "raw_value")
    )
