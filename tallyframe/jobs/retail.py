"""End-to-end retail pricing analysis over a directory of CSV exports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyframe.jobs.reporting import publish_reports
from tallyframe.operators.profiling import profile
from tallyframe.plans.output import cast_numeric_types
from tallyframe.plans.retail import margins, pricing, tiers
from tallyframe.plans.retail.cleaning import clean_export
from tallyframe.sources.csv_exports import read_export
from tallyframe.sources.schemas import SCHEMAS
from tallyframe.sources.store import Replace, Store
from tallyframe.sources.workspace import resolve_output_folder, staged, staging


@staging()
def retail_pricing_job(
    spark: SparkSession, export_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile, clean and enrich a retail export, publish all summaries, and return the findings."""
    store = Store(spark, resolve_output_folder(spark, output_dir))
    raw_df = staged(read_export(spark, export_dir, SCHEMAS["retail_export"]))
    cleaned = clean_export(raw_df)
    features = tiers.with_abc_tier(margins.with_margins(cleaned.rows()))
    sales = store.prepare("retail_features", Replace(features))
    margin_fit = store.prepare(
        "discount_margin_fit", Replace(pricing.discount_margin_fit(sales))
    )
    publish_reports(
        store,
        {
            "raw_profile": partial(profile, raw_df),
            "retail_cleaning_audit": cleaned.audit,
            "retail_category_summary": partial(margins.retail_category_summary, sales),
            "retail_category_revenue": partial(margins.retail_category_revenue, sales),
            "abc_distribution": partial(tiers.abc_distribution, sales),
            "supplier_discount": partial(pricing.supplier_discount, sales),
            "margin_by_discount_band": partial(pricing.margin_by_discount_band, sales),
            "discount_margin_line": partial(pricing.discount_margin_line, margin_fit),
            "discount_margin_points": partial(pricing.discount_margin_points, sales),
            "margin_box_stats": partial(margins.margin_box_stats, sales),
            "units_histogram": partial(margins.units_histogram, sales),
        },
    )
    summary = store.read("retail_category_summary")
    return cast_numeric_types(pricing.retail_findings(sales, margin_fit, summary))
