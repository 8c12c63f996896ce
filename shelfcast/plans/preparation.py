"""Queries that clean and aggregate raw inputs for planning."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import catalog, cleaning, demand, feed
from shelfcast.plans.retail import Retail, resolve_result_folder
from shelfcast.schemas import SALE_FIELDS


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, deduplicated sales with week start and promotion flag columns."""
    return Retail(spark, data_dir).lines()


def parse_sales_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the point-of-sale (POS) feed into typed sales columns and quarantine malformed lines."""
    raw_lines = Retail(spark, data_dir).table("sales_feed")
    resolve_result_folder(spark, out_dir).quarantine(
        "sales_feed", feed.malformed_lines(raw_lines)
    )
    return feed.parse_feed(raw_lines).select("line_id", "file_name", *SALE_FIELDS)


def sku_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return one validated row per SKU with its category code, and quarantine rejected master rows."""
    retail = Retail(spark, data_dir)
    resolve_result_folder(spark, out_dir).quarantine(
        "sku_master", catalog.find_rejected_skus(retail.table("sku_master"))
    )
    return retail.coded_catalog


def inventory_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stock on hand, reorder point and safety stock per SKU across all stores."""
    return Retail(spark, data_dir).stock


def anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buyers' inventory flags with exact duplicates removed."""
    return cleaning.dedupe_exact(Retail(spark, data_dir).flags)


def weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eight demand metrics for each week and SKU with sales."""
    return Retail(spark, data_dir).weekly_demand()


def recent_weekly_demand(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the latest 13 weeks of weekly demand, the history shown on the dashboard."""
    retail = Retail(spark, data_dir)
    return resolve_result_folder(spark, out_dir).store(
        "weekly_demand_recent", retail.weekly_demand(retail.recent)
    )


def store_weekly_demand(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write weekly demand per store and SKU, matching the grain of the inventory data."""
    store_demand = demand.clean_and_roll_up(
        Retail(spark, data_dir).sales, demand.store_weekly_demand
    )
    return resolve_result_folder(spark, out_dir, "parquet").store(
        "store_weekly_demand", store_demand
    )


def merge_weekly_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and aggregate each nightly batch independently, then merge the rollups into weekly demand."""

    def aggregate_and_merge_batches(lines: DataFrame) -> DataFrame:
        return demand.merge_weekly_rollups([demand.weekly_demand(lines, "loaded_on")])

    return demand.clean_and_roll_up(
        Retail(spark, data_dir).sales, aggregate_and_merge_batches, per=["loaded_on"]
    )
