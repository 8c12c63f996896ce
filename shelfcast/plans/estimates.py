"""Queries for sketch-based approximate aggregates and prediction intervals."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.calendar import HORIZON_WEEKS, WEEKS_PER_YEAR
from shelfcast.operators import sketches
from shelfcast.operators.backtesting import rolling_cutoffs, with_prediction_intervals
from shelfcast.plans.retail import Retail, resolve_result_folder


def approx_weekly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct receipt and customer counts per week and SKU."""
    return sketches.estimate_weekly_distinct_counts(Retail(spark, data_dir).sales)


def approx_customer_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write weekly sketches and use them to estimate distinct customers per category by week and rolling quarter."""
    retail = Retail(spark, data_dir)
    out = resolve_result_folder(spark, out_dir, "parquet")
    weekly_sketches = out.store(
        "customer_sketches",
        sketches.build_customer_sketches(retail.sales, retail.catalog),
    )
    return sketches.estimate_rolling_customers(weekly_sketches)


def approx_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of weekly units per SKU to show typical and peak demand in each category."""
    retail = Retail(spark, data_dir)
    return sketches.estimate_demand_quantiles(retail.weekly(), retail.catalog)


def approx_frequent_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each store, find the SKUs that appear in at least 0.1% of its sales lines."""
    return sketches.find_frequent_skus(Retail(spark, data_dir).lines())


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recursive-mean forecast with 80% prediction intervals from the past year's backtest errors."""
    retail = Retail(spark, data_dir)
    cutoffs = rolling_cutoffs(
        retail.history, range(HORIZON_WEEKS, WEEKS_PER_YEAR, HORIZON_WEEKS)
    )
    return with_prediction_intervals(
        retail.mean_forecast, retail.baseline_backtest(cutoffs)
    )
