"""Data quality and reconciliation queries for the input tables."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import audit, demand, feed, inventory, quality
from shelfcast.operators.cleaning import clean_sales
from shelfcast.plans.retail import Retail, resolve_result_folder
from shelfcast.schemas import SALE_FIELDS
from shelfcast.session import run_concurrently
from shelfcast.sources.inputs import read_dimensions

DAY_AFTER_SNAPSHOT = date(2026, 1, 1)


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report table sizes, duplicate rows, null counts and unknown IDs for the six non-sales inputs."""
    return quality.quality_report(read_dimensions(spark, data_dir))


def foreign_key_violations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return SKU and store IDs in inventory and flags that have no master record, and quarantine their rows."""
    table_names = [
        "inventory_snapshot",
        "sku_inventory_flags",
        "sku_master",
        "store_master",
    ]
    tables = read_dimensions(spark, data_dir, table_names)
    out = resolve_result_folder(spark, out_dir)
    run_concurrently(
        spark,
        (
            partial(out.quarantine, check.name, quality.offending_rows(tables, check))
            for check in quality.KEY_CHECKS
        ),
    )
    return quality.unknown_keys(tables)


def master_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys with conflicting records in a master table or the inventory snapshot."""
    tables = read_dimensions(
        spark, data_dir, [*quality.MASTER_OF.values(), "inventory_snapshot"]
    )
    return quality.master_key_conflicts(tables)


def sales_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cleaned sales lines with a null or unknown SKU, store, customer or promotion ID, and their revenue."""
    master_tables = read_dimensions(spark, data_dir, list(quality.MASTER_OF.values()))
    return quality.sales_key_check(Retail(spark, data_dir).lines(), master_tables)


def promotion_usage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each promotion was applied outside its date range or category."""
    retail = Retail(spark, data_dir)
    return quality.promotion_usage(
        retail.lines(), retail.table("promotions"), retail.catalog
    )


def sales_cleaning_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize retained and dropped sales by reason, and quarantine each dropped row with its outcome."""
    cleaning_audit = audit.audit_cleaning(Retail(spark, data_dir).sales)
    resolve_result_folder(spark, out_dir).quarantine(
        "sales_transactions", cleaning_audit.dropped
    )
    return cleaning_audit.totals()


def sales_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each sales column for missing values, cardinality and skew."""
    return quality.column_profile(Retail(spark, data_dir).sales.select(*SALE_FIELDS))


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each POS file with sales history, reporting malformed, invalid, existing, duplicate and new lines."""
    retail = Retail(spark, data_dir)
    return feed.reconcile_feed(retail.table("sales_feed"), retail.sales)


def late_sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much late-arriving sales increased each week's demand after it was first reported."""
    return demand.compute_late_arrival_impact(Retail(spark, data_dir).sales)


def stock_count_reconciliation(
    spark: SparkSession, data_dir: str, first_day: date = DAY_AFTER_SNAPSHOT
) -> DataFrame:
    """Reconcile each store recount with the previous count and intervening sales to find unexplained variance."""
    retail = Retail(spark, data_dir)
    lines = clean_sales(feed.parse_feed(retail.table("sales_feed")))
    recounts = retail.table("inventory_recounts")
    snapshot = retail.table("inventory_snapshot")
    return inventory.reconcile_counts(recounts, snapshot, lines, first_day)
