"""Inventory risk queries based on the seasonal-naive forecast, which requires no training."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs.planning import write_risk
from shelfcast.jobs.publishing import publish_action_lists
from shelfcast.operators import risk_reports, stock_planning
from shelfcast.operators.backtesting import (
    DEFAULT_CUTOFFS,
    select_holdout_weeks,
    backtest_span,
)
from shelfcast.operators.inventory import aggregate_inventory_by_store
from shelfcast.plans.retail import Retail, resolve_result_folder
from shelfcast.schemas import FORECAST
from shelfcast.sources.inputs import read_projected


def score_inventory_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    forecast_path: str | None = None,
) -> DataFrame:
    """Write and return each SKU's recommended action and financial impact.

    Use the CSV or Parquet forecast at ``forecast_path`` if given; otherwise write and use the seasonal-naive forecast.
    """
    retail = Retail(spark, data_dir)
    out = resolve_result_folder(spark, out_dir)
    if forecast_path is None:
        forecast = out.store("forecast_next_8_weeks", retail.naive_forecast)
    else:
        forecast = read_projected(spark, forecast_path, FORECAST)
    write_risk(out, retail.risk(forecast))
    return out.read("sku_risk_scoring")


def risk_action_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write SKU counts by recommended action."""
    summary = risk_reports.action_summary(Retail(spark, data_dir).risk())
    return resolve_result_folder(spark, out_dir).store("risk_action_summary", summary)


def risk_impact_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write total sales at risk, total capital locked and SKU counts by action."""
    summary = risk_reports.impact_summary(Retail(spark, data_dir).risk())
    return resolve_result_folder(spark, out_dir).store("risk_impact_summary", summary)


def top_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 SKUs by financial impact."""
    return risk_reports.top_priorities(Retail(spark, data_dir).risk())


def action_lists(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the full reorder and markdown lists for buyers, ranked by financial impact."""
    return publish_action_lists(
        resolve_result_folder(spark, out_dir), Retail(spark, data_dir).risk()
    )


def flag_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the computed risk signals and the buyers' flags."""
    return risk_reports.flag_agreement(Retail(spark, data_dir).risk())


def risk_demand_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute actions and financial impact for demand 25% below and above the forecast."""
    return risk_reports.demand_sensitivity(Retail(spark, data_dir).risk())


def stock_runout_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each SKU's inventory over the eight-week horizon and identify its stockout week."""
    retail = Retail(spark, data_dir)
    return stock_planning.project_stockouts(retail.naive_forecast, retail.stock)


def risk_decision_backtest(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = DEFAULT_CUTOFFS
) -> DataFrame:
    """Measure how often forecast error alone would have led to the wrong action."""
    retail = Retail(spark, data_dir)
    return stock_planning.backtest_decisions(
        select_holdout_weeks(retail.panel(backtest_span(cutoffs)), cutoffs),
        retail.stock,
    )


def safety_stock_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each SKU's safety stock would have covered historical eight-week forecast errors."""
    retail = Retail(spark, data_dir)
    return stock_planning.safety_stock_coverage(retail.panel(), retail.stock)


def safety_stock_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the safety stock needed to cover 95% of each SKU's historical forecast errors, and its cost."""
    retail = Retail(spark, data_dir)
    return stock_planning.safety_stock_targets(
        retail.panel(), retail.stock, retail.catalog
    )


def dead_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in-stock SKUs with no sales in the latest 13 weeks, and the capital tied up in them."""
    retail = Retail(spark, data_dir)
    return stock_planning.dead_stock(
        retail.sales, retail.catalog, retail.stock, retail.flags, retail.history
    )


def _build_store_risk(retail: Retail) -> DataFrame:
    store_stock = aggregate_inventory_by_store(retail.table("inventory_snapshot"))
    prior_year_sales = retail.lines(retail.horizon_a_year_ago)
    return stock_planning.score_store_risk(
        prior_year_sales, store_stock, retail.catalog, retail.table("store_master")
    )


def store_risk_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score risk per store and SKU to detect shortages and overstock masked by chain-wide totals."""
    return _build_store_risk(Retail(spark, data_dir))


def stock_rebalancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each SKU's store shortages could be covered by other stores' excess before reordering."""
    retail = Retail(spark, data_dir)
    return stock_planning.plan_rebalancing(_build_store_risk(retail), retail.catalog)


def stock_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the store-to-store transfers needed to rebalance inventory."""
    return stock_planning.plan_transfers(_build_store_risk(Retail(spark, data_dir)))
