"""Inventory risk rules: compare forecast demand with stock, recommend an action and compute the financial impact.

All comparisons are strict, so stock exactly equal to demand or a threshold raises no signal.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, when

from shelfcast import schemas
from shelfcast.functions.numeric import clip_at_zero
from shelfcast.operators.cleaning import coerce_numeric, fill_nulls_with_zero
from shelfcast.operators.flags import with_flag_indicators
from shelfcast.operators.forecasting import aggregate_forecast_totals
from shelfcast.operators.inventory import with_stock_levels

# Recommended action labels shown to buyers.
REORDER = "Reorder now"
MARKDOWN = "Markdown / clear"
WATCH = "Watch / volatile"
HEALTHY = "Healthy"

PRICE_COLUMNS = ("unit_price", "cost_price")


def priority_order() -> list[Column]:
    """Return the sort order: ``priority_value`` descending, rounded to six decimals, with ties broken by SKU."""
    return [F.round("priority_value", 6).desc(), col("sku_id").asc()]


def _with_stock(df: DataFrame, stock: DataFrame) -> DataFrame:
    stock_levels = stock.select(
        "sku_id",
        *schemas.STOCK_LEVEL_FIELDS,
        col("stores_with_inventory").alias("stores")
    )
    return with_stock_levels(df, stock_levels)


def build_risk_inputs(
    forecast_totals: DataFrame, stock: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Join forecast totals to stock and prices. Missing amounts default to 0; names and ``stores`` stay null."""
    inputs = _with_stock(forecast_totals, stock).join(catalog, "sku_id", "left")
    return fill_nulls_with_zero(
        inputs, ["forecast_8w_units", "avg_weekly_forecast", *PRICE_COLUMNS]
    )


def with_stock_gaps(inputs: DataFrame) -> DataFrame:
    """Add the units by which stock falls short of demand, or exceeds demand plus safety stock."""
    demand = col("forecast_8w_units")
    stock = col("stock_on_hand")
    return inputs.withColumns(
        {
            "stockout_gap_units": clip_at_zero(demand - stock),
            "overstock_excess_units": clip_at_zero(
                stock - (demand + col("safety_stock"))
            ),
        }
    )


def _risk_conditions(demand: Column) -> tuple[Column, Column]:
    stock = col("stock_on_hand")
    return (stock < col("reorder_point")) | (demand > stock), stock > demand + col(
        "safety_stock"
    )


def _action_for_signals(stockout: Column, overstock: Column) -> Column:
    return (
        when(stockout & overstock, WATCH)
        .when(stockout, REORDER)
        .when(overstock, MARKDOWN)
        .otherwise(HEALTHY)
    )


def action_for_demand(demand: Column) -> Column:
    """Return the recommended action for a row's stock levels and the expected ``demand``."""
    return _action_for_signals(*_risk_conditions(demand))


def with_risk_signals(inputs: DataFrame) -> DataFrame:
    """Add ``stockout_high`` (below the reorder point or below demand) and ``overstock_high``."""
    stockout, overstock = _risk_conditions(col("forecast_8w_units"))
    return inputs.withColumns({"stockout_high": stockout, "overstock_high": overstock})


def with_risk_ratios(inputs: DataFrame) -> DataFrame:
    """Add demand as a percentage of stock, capped at 100, and stock as a multiple of demand."""
    demand = col("forecast_8w_units")
    stock = col("stock_on_hand")
    min_denominator = lit(1.0)
    return inputs.withColumns(
        {
            "stockout_risk_pct": least(
                lit(100.0), 100 * demand / greatest(stock, min_denominator)
            ),
            "overstock_ratio": stock / greatest(demand, min_denominator),
        }
    )


def recommend_action(signals: DataFrame) -> DataFrame:
    """Add the recommended ``action``. If both signals are set, the reorder point is inconsistent with demand."""
    return signals.withColumn(
        "action", _action_for_signals(col("stockout_high"), col("overstock_high"))
    )


def with_financial_impact(gaps: DataFrame) -> DataFrame:
    """Add the shortfall at selling price, the excess at cost, and their sum as ``priority_value``."""
    shortfall_value = col("stockout_gap_units") * col("unit_price")
    excess_cost = col("overstock_excess_units") * col("cost_price")
    return gaps.withColumns(
        {
            "sales_at_risk": shortfall_value,
            "capital_locked": excess_cost,
            "priority_value": shortfall_value + excess_cost,
        }
    )


def apply_risk_rules(inputs: DataFrame) -> DataFrame:
    """Add or recompute all risk columns derived from demand, stock levels and prices."""
    return with_financial_impact(
        recommend_action(with_risk_ratios(with_risk_signals(with_stock_gaps(inputs))))
    )


def score_inventory_risk(
    forecast: DataFrame, stock: DataFrame, catalog: DataFrame, flags: DataFrame
) -> DataFrame:
    """Build the per-SKU risk table from any forecast with ``week_start``, ``sku_id`` and ``prediction`` columns."""
    inputs = build_risk_inputs(
        aggregate_forecast_totals(coerce_numeric(forecast, ["prediction"])),
        stock,
        catalog,
    )
    return with_flag_indicators(apply_risk_rules(inputs), flags).select(
        *schemas.RISK.names
    )


def rescore(risk: DataFrame, stock: DataFrame) -> DataFrame:
    """Recompute the risk table with updated stock and the same forecast, adding ``old_stock`` and ``old_action``."""
    previous = risk.withColumns(
        {"old_stock": col("stock_on_hand"), "old_action": col("action")}
    )
    rescored = apply_risk_rules(
        _with_stock(previous.drop(*schemas.STOCK_LEVEL_FIELDS, "stores"), stock)
    )
    return rescored.select(*schemas.RISK.names, "old_stock", "old_action")


def get_action_changes(rescored: DataFrame) -> DataFrame:
    """Return each rescored SKU's old and new stock and action, with its updated financial impact."""
    return rescored.select(
        "sku_id",
        "old_stock",
        col("stock_on_hand").alias("new_stock"),
        "old_action",
        col("action").alias("new_action"),
        (col("action") != col("old_action")).alias("action_changed"),
        "sales_at_risk",
        "capital_locked",
    )
