"""Queries for exploratory analysis of historical demand."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs.planning import run_exploration
from shelfcast.operators import exploration
from shelfcast.operators.cleaning import dedupe_exact
from shelfcast.plans.retail import Retail, resolve_result_folder


def explore_demand(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write weekly demand and flags, run the exploration stage on them, and return the weekly trend."""
    retail = Retail(spark, data_dir)
    out = resolve_result_folder(spark, out_dir)
    out.write_all(
        {
            "weekly_sku_demand_clean": retail.weekly_demand(),
            "anomaly_flags": dedupe_exact(retail.flags),
        }
    )
    run_exploration(out)
    return out.read("eda_weekly_trend")


def week_of_year_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand by ISO week number across all years."""
    return exploration.seasonality(Retail(spark, data_dir).weekly())


def top_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 SKUs by revenue over the full history."""
    return exploration.top_skus(Retail(spark, data_dir).line_demand())


def sku_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all SKUs by revenue to show sales concentration."""
    return exploration.revenue_ranking(Retail(spark, data_dir).line_demand())


def top_skus_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 best-selling SKUs in each category with their share of category revenue."""
    retail = Retail(spark, data_dir)
    return exploration.top_skus_by_category(retail.line_demand(), retail.catalog)


def slow_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales over the latest 13 weeks for each SKU flagged as a slow mover."""
    retail = Retail(spark, data_dir)
    return exploration.slow_mover_sales(
        dedupe_exact(retail.flags), retail.line_demand(retail.recent)
    )


def category_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's weekly demand year over year."""
    retail = Retail(spark, data_dir)
    return exploration.category_trend(retail.weekly(), retail.catalog, retail.history)


def promotion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each SKU's weekly demand with and without promotions."""
    return exploration.promotion_lift(Retail(spark, data_dir).lines())


def demand_intermittency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure demand intermittency to distinguish forecastable SKUs from slow-moving and discontinued ones."""
    retail = Retail(spark, data_dir)
    return exploration.intermittency(retail.weekly(), retail.catalog, retail.history)
