"""Cleaning pipeline and audit metrics for the retail export."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.rounding import round_double
from tallyframe.functions.text import title_case
from tallyframe.functions.values import zero_if_null
from tallyframe.operators.cleaning import (
    cap_outliers,
    nullify_non_finite,
    impute_by_ratio,
)
from tallyframe.sources.workspace import staged

PRICE_CAP_LEVEL = 0.99

# Cost-to-price ratio used for imputation when no category-level ratio is available.
FALLBACK_COST_RATIO = 0.55


@dataclass(frozen=True)
class CleanedExport:
    """The raw export and its cleaned rows, including the audit columns added during cleaning."""

    raw: DataFrame
    marked: DataFrame

    def rows(self) -> DataFrame:
        """Return the cleaned rows with only the original export columns."""
        return self.marked.select(*self.raw.columns)

    def audit(self) -> DataFrame:
        """Return a single-row summary of how many rows each cleaning step changed."""
        is_recased = title_case("category") != F.col("category")
        raw_stats = (
            self.raw.groupBy("category")
            .count()
            .agg(
                F.struct(
                    zero_if_null(F.sum("count")).alias("rows"),
                    zero_if_null(F.sum(F.when(is_recased, F.col("count")))).alias(
                        "recased"
                    ),
                )
            )
            .scalar()
        )
        cost_source = F.col("cost_price_source")
        clean_stats = self.marked.agg(
            F.count("*").alias("clean_rows"),
            F.max("unit_price_cap").alias("price_cap"),
            F.count_if("unit_price_capped").alias("prices_capped"),
            F.count_if(cost_source != "given").alias("costs_missing"),
            F.count_if(cost_source == "ratio").alias("costs_by_ratio"),
            F.count_if(cost_source == "fallback").alias("costs_by_fallback"),
            F.count_if(cost_source == "unfilled").alias("costs_unfilled"),
        )
        return clean_stats.select(
            raw_stats["rows"].alias("raw_rows"),
            raw_stats["recased"].alias("categories_recased"),
            (raw_stats["rows"] - F.col("clean_rows")).alias("duplicates_removed"),
            *clean_stats.columns,
        )


def normalize_and_deduplicate(raw: DataFrame) -> DataFrame:
    """Title-case categories, replace non-finite values with null and drop duplicate rows.

    Later steps in `clean_export` only modify prices and costs, so all other columns are final.
    """
    return nullify_non_finite(
        raw.withColumn("category", title_case("category"))
    ).distinct()


def clean_export(
    raw: DataFrame,
    cap_quantile: float = PRICE_CAP_LEVEL,
    fallback_ratio: float = FALLBACK_COST_RATIO,
) -> CleanedExport:
    """Title-case categories, deduplicate, cap prices, impute costs and recompute sell prices.

    Order matters: duplicates that differ only in case count once towards the price cap, and costs
    are imputed from capped prices. Only deduplication shuffles full rows.
    """
    capped = cap_outliers(
        staged(normalize_and_deduplicate(raw)), "unit_price", cap_quantile
    )
    imputed = impute_by_ratio(
        capped, "cost_price", "unit_price", "category", fallback_ratio
    )
    sell_price = round_double(F.col("unit_price") * (1 - F.col("discount_pct")), 2)
    return CleanedExport(raw, imputed.withColumn("sell_price", sell_price))
