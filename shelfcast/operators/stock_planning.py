"""Inventory planning: stockout projections, decision backtests, safety stock, dead stock and store rebalancing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    element_at,
    isnotnull,
    isnull,
    last,
    lead,
    least,
    lit,
    row_number,
    sort_array,
    when,
)

from shelfcast.functions.calendar import (
    HORIZON_WEEKS,
    RECENT_WEEKS,
    WEEKS_PER_YEAR,
    WeekSpan,
    week_start,
)
from shelfcast.functions.numeric import clip_at_zero, null_to_zero
from shelfcast.operators.cleaning import fill_nulls_with_zero, filter_valid_sales
from shelfcast.operators.features import sku_week_window
from shelfcast.operators.flags import with_flag_indicators
from shelfcast.operators.inventory import with_stock_levels
from shelfcast.operators.risk import PRICE_COLUMNS, action_for_demand, apply_risk_rules
from shelfcast.schemas import STOCK_LEVEL_FIELDS, STORE_SKU_KEYS


def project_stockouts(forecast: DataFrame, stock: DataFrame) -> DataFrame:
    """Project each SKU's weekly closing stock, assuming no deliveries, and find the first week it is negative."""
    closing_stock = col("stock_on_hand") - F.sum("prediction").over(sku_week_window())
    runout_week = F.min(when(col("closing_stock") < 0, col("week_start"))).over(
        Window.partitionBy("sku_id")
    )
    return (
        with_stock_levels(forecast, stock)
        .select(
            "sku_id", "week_start", "prediction", closing_stock.alias("closing_stock")
        )
        .withColumn("runout_week", runout_week)
    )


def backtest_decisions(
    predictions: DataFrame, stock: DataFrame, forecast_col: str = "naive52"
) -> DataFrame:
    """Compare, per fold, the actions recommended from ``forecast_col`` with those from actual demand.

    Historical stock is unavailable, so both use current levels and any difference is due to forecast error.
    """
    demand = predictions.groupBy("fold_cutoff", "sku_id").agg(
        F.sum(forecast_col).alias("planned"), F.sum("units_sold").alias("actual")
    )
    return (
        with_stock_levels(demand, stock)
        .groupBy(
            "fold_cutoff",
            action_for_demand(col("planned")).alias("planned_action"),
            action_for_demand(col("actual")).alias("hindsight_action"),
        )
        .agg(
            count("*").alias("sku_count"),
            F.sum("planned").alias("planned_units"),
            F.sum("actual").alias("actual_units"),
        )
    )


def _compute_past_shortfalls(panel: DataFrame, horizon: int) -> DataFrame:
    """Compute demand in excess of the seasonal-naive forecast over each trailing window of ``horizon`` weeks.

    ``shortfall`` is null until a full year of history precedes the window.
    """
    actual = F.sum("units_sold").over(sku_week_window().rowsBetween(1 - horizon, 0))
    prior_year = F.sum("units_sold").over(
        sku_week_window().rowsBetween(1 - horizon - WEEKS_PER_YEAR, -WEEKS_PER_YEAR)
    )
    has_full_history = row_number().over(sku_week_window()) >= WEEKS_PER_YEAR + horizon
    return panel.select(
        "sku_id",
        when(has_full_history, clip_at_zero(actual - prior_year)).alias("shortfall"),
    )


def safety_stock_coverage(
    panel: DataFrame, stock: DataFrame, horizon: int = HORIZON_WEEKS
) -> DataFrame:
    """Measure how often safety stock would have covered demand above the seasonal-naive forecast.

    Each rolling window of ``horizon`` weeks after the panel's first year is one observation.
    """
    return (
        with_stock_levels(_compute_past_shortfalls(panel, horizon), stock)
        .groupBy("sku_id", "safety_stock")
        .agg(
            count("shortfall").alias("window_count"),
            avg((col("shortfall") <= col("safety_stock")).cast("int")).alias(
                "covered_share"
            ),
            F.max("shortfall").alias("worst_shortfall"),
        )
    )


def safety_stock_targets(
    panel: DataFrame,
    stock: DataFrame,
    catalog: DataFrame,
    service_pct: int = 95,
    horizon: int = HORIZON_WEEKS,
) -> DataFrame:
    """Compute the minimum safety stock that would have covered ``service_pct`` percent of each SKU's past shortfalls.

    ``capital_change`` is the cost of moving from the current level to the target; it is negative if capital is freed.
    """
    sorted_shortfalls = sort_array(collect_list("shortfall"))
    targets = (
        _compute_past_shortfalls(panel, horizon)
        .filter(isnotnull("shortfall"))
        .groupBy("sku_id")
        .agg(
            element_at(
                sorted_shortfalls, ceil(count("*") * service_pct / 100).cast("int")
            ).alias("target_units")
        )
    )
    change_units = col("target_units") - col("safety_stock")
    return with_stock_levels(targets.join(catalog, "sku_id"), stock).select(
        "sku_id",
        "safety_stock",
        "target_units",
        change_units.alias("change_units"),
        (change_units * null_to_zero("cost_price")).alias("capital_change"),
    )


def dead_stock(
    sales: DataFrame,
    catalog: DataFrame,
    stock: DataFrame,
    flags: DataFrame,
    span: WeekSpan,
    weeks: int = RECENT_WEEKS,
) -> DataFrame:
    """Find in-stock SKUs with no sales in the last ``weeks`` weeks of ``span``, with their stock value at cost.

    Duplicates do not affect a SKU's last sale date, so raw sales need no deduplication.
    """
    last_sales = (
        filter_valid_sales(sales)
        .groupBy("sku_id")
        .agg(week_start(F.max("date")).alias("last_sale_week"))
    )
    inactive_skus = (
        catalog.filter(lit(bool(span)))
        .join(stock.filter(col("stock_on_hand") > 0), "sku_id")
        .join(last_sales, "sku_id", "left")
        .filter(isnull("last_sale_week") | ~span.tail(weeks).holds("last_sale_week"))
    )
    return with_flag_indicators(inactive_skus, flags).select(
        "sku_id",
        "category",
        "stock_on_hand",
        "last_sale_week",
        (col("stock_on_hand") * null_to_zero("cost_price")).alias("stock_value"),
        "slow_mover_flag",
    )


def score_store_risk(
    lines: DataFrame, store_stock: DataFrame, catalog: DataFrame, stores: DataFrame
) -> DataFrame:
    """Apply the risk rules per known store and SKU, using the units sold in ``lines`` as the forecast.

    A store-SKU pair is scored if it has a stock record or demand.
    """
    demand = lines.groupBy(*STORE_SKU_KEYS).agg(
        F.sum("quantity").alias("forecast_8w_units")
    )
    inputs = (
        demand.join(store_stock, list(STORE_SKU_KEYS), "full")
        .join(stores.select("store_id"), "store_id", "left_semi")
        .join(catalog, "sku_id")
    )
    return apply_risk_rules(
        fill_nulls_with_zero(
            inputs, ["forecast_8w_units", *STOCK_LEVEL_FIELDS, *PRICE_COLUMNS]
        )
    ).select(
        *STORE_SKU_KEYS,
        "forecast_8w_units",
        *STOCK_LEVEL_FIELDS,
        "stockout_gap_units",
        "overstock_excess_units",
        "action",
        "sales_at_risk",
        "capital_locked",
    )


def plan_rebalancing(store_risks: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each SKU with a store shortage, compute the units to transfer from surplus stores and the rest to reorder."""
    gap = col("stockout_gap_units")
    excess = col("overstock_excess_units")
    sku_totals = store_risks.groupBy("sku_id").agg(
        count_if(gap > 0).alias("short_stores"),
        F.sum(gap).alias("gap_units"),
        count_if(excess > 0).alias("surplus_stores"),
        F.sum(excess).alias("excess_units"),
    )
    movable_units = least("gap_units", "excess_units")
    return (
        sku_totals.filter(col("short_stores") > 0)
        .join(catalog, "sku_id")
        .select(
            *sku_totals.columns,
            movable_units.alias("movable_units"),
            (col("gap_units") - movable_units).alias("reorder_units"),
            (movable_units * null_to_zero("unit_price")).alias("sales_saved"),
        )
    )


def plan_transfers(store_risks: DataFrame) -> DataFrame:
    """Plan store-to-store transfers per SKU, matching the largest surplus to the largest shortage first.

    Running totals of surplus and shortage give each store an interval of units, and each overlap between
    a sender's and a receiver's interval is a transfer. This yields fewer transfers than stores and avoids
    a cross join. The totals use decimals so that floating-point error cannot create tiny spurious transfers.
    """
    has_shortage = col("stockout_gap_units") > 0
    units = when(has_shortage, col("stockout_gap_units")).otherwise(
        col("overstock_excess_units")
    )
    units = units.try_cast("decimal(28,9)")
    cumulative_window = Window.partitionBy("sku_id", has_shortage).orderBy(
        units.desc(), "store_id"
    )
    reverse_window = Window.partitionBy("sku_id").orderBy(desc("mark"))
    return (
        store_risks.filter(units > 0)
        .withColumn("mark", F.sum(units).over(cumulative_window))
        .groupBy("sku_id", "mark")
        .agg(
            F.max(when(~has_shortage, col("store_id"))).alias("sender_ending"),
            F.max(when(has_shortage, col("store_id"))).alias("receiver_ending"),
        )
        .select(
            "sku_id",
            last("sender_ending", ignorenulls=True)
            .over(reverse_window)
            .alias("from_store_id"),
            last("receiver_ending", ignorenulls=True)
            .over(reverse_window)
            .alias("to_store_id"),
            (col("mark") - null_to_zero(lead("mark").over(reverse_window)))
            .cast("double")
            .alias("units"),
        )
        .dropna()
    )
