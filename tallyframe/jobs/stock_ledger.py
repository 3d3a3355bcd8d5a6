"""Monthly stock ledger job for the shop's warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.jobs.loading import quarantine_table_name
from tallyframe.plans.sales.ledger import stock_ledger, validate_stock_log
from tallyframe.sources.extracts import PERIOD_END, read_extracts
from tallyframe.sources.store import Replace, Store
from tallyframe.sources.workspace import resolve_output_folder, staged, staging


@staging()
def stock_ledger_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = PERIOD_END,
) -> DataFrame:
    """Publish and return every product's monthly stock ledger, and quarantine invalid log rows."""
    store = Store(spark, resolve_output_folder(spark, output_dir))
    stock_log, products, orders, items = read_extracts(
        spark, input_dir, "stock_log", "products", "shop_orders", "order_items"
    )
    validated = staged(validate_stock_log(stock_log, products))
    is_valid = F.size("reasons") == 0
    store.commit(
        {
            quarantine_table_name("stock_log"): Replace(validated.filter(~is_valid)),
            "stock_ledger": Replace(
                stock_ledger(validated.filter(is_valid), orders, items, as_of)
            ),
        }
    )
    return store.read("stock_ledger")
